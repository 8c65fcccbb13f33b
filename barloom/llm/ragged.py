"""Texts as flat arrays with offsets, for operators that work on Arrow batches inside tasks."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from barloom.functions.batches import map_arrow_batches
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)


def map_text_chunks(
    work: Callable[[pa.Array], pa.Array],
    text: Column,
    returns: str,
    piece_bytes: int = 1 << 20,
) -> Column:
    """Apply ``work`` to the texts, about ``piece_bytes`` at a time so that its memory does not follow the batch."""

    def in_pieces(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                work(texts[span])
                for span in spans(pc.binary_length(texts).to_numpy(), piece_bytes)
            ]
        )

    return map_arrow_batches(in_pieces, make_valid_utf8(text), returns)


def spans(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive runs of items that add up to at most ``most``; a larger item is a run of its own."""
    ends, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(ends, ends[start] + most, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each sequence starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item, the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The integer sum of each sequence, 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[offsets])


def to_utf8_buffer(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of strings without nulls, and the offset of each."""
    strings = strings.cast(pa.large_string())
    offsets = np.frombuffer(strings.buffers()[1], np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        strings.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def from_utf8_buffer(utf8: bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(utf8)
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all strings, and how many each string has."""
    utf32 = to_utf8_buffer(strings)[0].decode().encode("utf-32-le")
    return np.frombuffer(utf32, np.uint32), pc.utf8_length(strings).to_numpy().astype(
        np.int64
    )


def build_translation_table(word_pattern: str) -> bytes:
    """A byte table that lower-cases A to Z and turns ASCII characters outside ``word_pattern`` into spaces."""
    lowered = bytes(range(256)).lower()
    return bytes(
        byte if byte > 127 or re.match(word_pattern, chr(byte)) else ord(" ")
        for byte in lowered
    )


def split_words(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts by a ``word_table``, and the offset of each text among them."""
    utf8, offsets = to_utf8_buffer(texts)
    pieces = pc.ascii_split_whitespace(from_utf8_buffer(utf8.translate(table), offsets))
    filled = pc.binary_length(pieces.values).to_numpy() > 0
    return (
        pieces.values.filter(filled),
        lengths_to_offsets(filled)[pieces.offsets.to_numpy()],
    )
