"""Python UDFs that run on size-limited Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
# Records the last batch size set by this module, to distinguish it from a user-configured size.
_LAST_BATCH_BYTES_CONF = "spark.barloom.arrow.lastBytesPerBatch"


def map_arrow_batches(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    batch_bytes: int = _BATCH_BYTES,
) -> Column:
    """Apply ``func`` to Arrow batches of ``values``.

    Batches are held off-heap in both the JVM and Python, and at Spark's default size long texts can use hundreds
    of megabytes per task. This sets the limit to ``batch_bytes`` unless the user has configured one. The setting is
    session-wide, so an action uses the limit of the most recently built column.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) in (None, conf.get(_LAST_BATCH_BYTES_CONF, None)):
        conf.set(_BATCH_SETTING, batch_bytes)
        conf.set(_LAST_BATCH_BYTES_CONF, conf.get(_BATCH_SETTING, None))

    def apply_and_release_memory(batch: pa.Array) -> pa.Array:
        result = func(batch)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(apply_and_release_memory, return_type)(values)
