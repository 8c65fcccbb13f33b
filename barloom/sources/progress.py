"""Track completed steps so that a restarted run can skip them."""

import hashlib
from collections.abc import Callable

from pyspark.sql import SparkSession

from barloom.sources.folders import Folder


class RunProgress:
    """Track a run's completed steps. Runs with the same ``run_key`` (inputs and options) share progress."""

    def __init__(self, spark: SparkSession, output_dir: str, *run_key: object):
        run_id = hashlib.sha256(repr(run_key).encode()).hexdigest()[:16]
        self._folder = Folder(spark, output_dir) / "progress" / run_id

    def is_done(self, step: str) -> bool:
        return (self._folder / step).exists()

    def record(self, step: str) -> None:
        self._folder.mark(step)

    def run_once(self, step: str, action: Callable[[], object]) -> None:
        """Run a step unless it is marked complete. It must be idempotent: a failure before marking reruns it."""
        if not self.is_done(step):
            action()
            self.record(step)
