"""Mitigate data skew by range-partitioning oversized groups into contiguous slices.

A plain window sends a whole group to one task, which fails when a market, account or stock code holds a
large share of the rows. Order-dependent operations therefore run in parallel within slices, and one summary
row per slice is propagated across the group.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from barloom.session import get_shuffle_partitions

# Column names for a row's slice ID (non-decreasing in its group's sort order) and whether its group was split.
SLICE, SPLIT = "_slice", "_split"

# Sampled boundaries give uneven slices, so keep the mean slice size well below that of a shuffle partition.
SLICES_PER_PARTITION = 8
MIN_ROWS_PER_SLICE = 256
# Bounds the data this module collects and broadcasts, regardless of input size.
MAX_BOUNDARIES = 32_768
# A group with fewer sampled boundaries than this fits in one task and is not split.
_MIN_BOUNDARIES = 4


def assign_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the ``SLICE`` and ``SPLIT`` columns, splitting only skewed groups into ranges of ascending ``order``.

    Boundaries are sampled by key hash, so they follow the data distribution. They are collected eagerly and
    embedded in the plan as literals, so retried tasks use the same ones. They affect only load balancing,
    never results, so ``sample_from`` can supply a cheaper DataFrame with similar keys to sample instead.
    """
    sort_key = struct(xxhash64(*group_cols).alias("group_hash"), *order).alias("_at")
    keys_df = (df if sample_from is None else sample_from).select(sort_key)
    boundaries = _sample_boundaries(keys_df)
    if not boundaries:
        return df.withColumns({SLICE: lit(0), SPLIT: lit(False)})
    boundaries_json = lit(f"[{','.join(boundary.json for boundary in boundaries)}]")
    sorted_boundaries = sort_array(
        from_json(boundaries_json, ArrayType(keys_df.schema["_at"].dataType))
    )
    is_split = col("_at.group_hash").isin(
        sorted({boundary.group_hash for boundary in boundaries})
    )
    slice_id = when(
        is_split, _bisect_right(sorted_boundaries, len(boundaries), col("_at"))
    ).otherwise(0)
    return (
        df.select("*", sort_key)
        .withColumns({SLICE: slice_id, SPLIT: is_split})
        .drop("_at")
    )


def _sample_boundaries(keys_df: DataFrame) -> list[Row]:
    """Sample slice boundaries, keeping only groups with at least ``_MIN_BOUNDARIES`` samples."""
    row_count = keys_df.count()
    if row_count < _MIN_BOUNDARIES * MIN_ROWS_PER_SLICE:
        return []
    num_partitions = get_shuffle_partitions(keys_df.sparkSession)
    rows_per_slice = max(
        row_count // min(SLICES_PER_PARTITION * num_partitions, MAX_BOUNDARIES),
        MIN_ROWS_PER_SLICE,
    )
    key_hash = xxhash64("_at")
    sample = (
        keys_df.filter(pmod(key_hash, rows_per_slice) == 0)
        .distinct()
        .orderBy(key_hash)
        .limit(MAX_BOUNDARIES)
    )
    boundaries = sample.select("_at.group_hash", to_json("_at").alias("json")).collect()
    counts_by_group = Counter(boundary.group_hash for boundary in boundaries)
    return [
        boundary
        for boundary in boundaries
        if counts_by_group[boundary.group_hash] >= _MIN_BOUNDARIES
    ]


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than or equal to ``value`` using binary search."""
    steps = lit([2**bit for bit in reversed(range(length.bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def repartition_by_slice(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Force the shuffle for a window over slices. Spark would skip it for rows already partitioned by group."""
    return df.repartition(*group_cols, SLICE)


def join_slice_summaries(
    df: DataFrame, summaries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Left join slice summaries onto the rows of split groups. All other rows get nulls.

    There is about one summary per boundary, so ``MAX_BOUNDARIES`` bounds the broadcast size.
    """
    join_key = struct(*group_cols, SLICE)
    summaries = summaries.withColumn("_key", join_key).drop(*group_cols, SLICE)
    return (
        df.withColumn("_key", when(col(SPLIT), join_key))
        .join(broadcast(summaries), "_key", "left")
        .drop("_key")
    )
