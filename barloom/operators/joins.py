"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, octet_length, xxhash64

from barloom.session import get_broadcast_threshold

# Broadcast overhead per key, in addition to the size of its text.
_BYTES_PER_KEY = 64


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, letting adaptive query execution (AQE) split skewed keys.

    AQE skips this optimisation if the join shares its partitioning with an upstream or downstream aggregate or
    window. Adding the key's hash to the join keys gives the join its own partitioning. The join key types must
    match on both sides.
    """
    key_hash = {"_key_hash": xxhash64(*on)}
    return (
        df.withColumns(key_hash)
        .join(summary.withColumns(key_hash), [*key_hash, *on], how)
        .drop(*key_hash)
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``df`` at the scan with a semi join on ``keys``, if they fit the session's broadcast threshold.

    Otherwise return ``df`` unchanged. This only reduces shuffle volume, so the caller must still join on the keys.
    """
    estimated_bytes = (
        keys.agg(
            F.sum(octet_length(concat_ws("", *keys.columns)) + _BYTES_PER_KEY)
        ).first()[0]
        or 0
    )
    if estimated_bytes > get_broadcast_threshold(df.sparkSession):
        return df
    return df.join(broadcast(keys), keys.columns, "left_semi")
