"""The write-then-publish commit protocol used for all batch outputs.

Each write goes to a new ``load=<number>`` directory and becomes visible only once it has a marker file. An
interrupted job leaves an unpublished directory that readers ignore, and data that readers may be using is
never overwritten. The protocol assumes one writer per output at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from barloom.sources.folders import Folder

_LOAD_PREFIX = "load="
_PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def publishing(root: Folder, ordered: bool = True) -> Iterator[Folder]:
    """Yield a new load directory and publish it if the block completes without an error.

    Append-only outputs can pass ``ordered=False`` to avoid listing earlier loads.
    """
    load = (
        root
        / f"{_LOAD_PREFIX}{_next_load_number(root) if ordered else uuid.uuid4().hex}"
    )
    yield load
    load.mark(_PUBLISHED_MARKER)


def _next_load_number(root: Folder) -> str:
    last_number = next(
        (
            int(load.name.removeprefix(_LOAD_PREFIX))
            for load in root.entries(_LOAD_PREFIX)
        ),
        0,
    )
    return f"{last_number + 1:09d}"


def list_published_loads(root: Folder) -> Iterator[Folder]:
    """List the published loads, newest first for ordered loads."""
    return (
        load
        for load in root.entries(_LOAD_PREFIX)
        if (load / _PUBLISHED_MARKER).exists()
    )


def get_latest_load(root: Folder) -> Folder:
    """Return the latest published load."""
    for load in list_published_loads(root):
        return load
    raise FileNotFoundError(f"Nothing has been published in {root.path}.")
