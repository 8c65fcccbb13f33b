"""As-of joins: match each row with the latest version at or before its time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct, xxhash64

from barloom.operators.ordering import with_running_aggregates
from barloom.session import checkpoint_dataframe


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    row_time_col: str,
    version_time_col: str,
    *,
    strictly_before: bool = False,
    in_slices: bool = False,
) -> DataFrame:
    """Add the columns of the latest version to every row, or nulls if there is none yet.

    ``versions`` must have one row per key and time. Both sides are unioned into one timeline per key and the
    latest version is forward-filled, so the cost is a sort rather than a per-key cross join.

    With one row per day, a timeline's size is bounded by the date range. Otherwise, pass ``in_slices``: the
    timeline is computed once and checkpointed, and hot keys are processed in slices to limit skew.
    """
    version_cols = [
        version_time_col,
        *(name for name in versions.columns if name not in (*on, version_time_col)),
    ]
    # On equal timestamps a row sorts after the version, unless strictly_before excludes that version.
    left = df.withColumns(
        {"_time": col(row_time_col), "_turn": lit(-1 if strictly_before else 1)}
    )
    right = versions.select(
        *on,
        col(version_time_col).alias("_time"),
        lit(0).alias("_turn"),
        struct(*version_cols).alias("_version"),
    )
    timeline = left.unionByName(right, allowMissingColumns=True)
    order_cols = ["_time", "_turn"]
    if in_slices:
        # Left rows with the same timestamp can be in any order, so salt them to allow splitting across slices.
        salted = checkpoint_dataframe(
            timeline.withColumn("_salt", xxhash64(*df.columns))
        )
        matched = with_running_aggregates(
            salted, on, [*order_cols, "_salt"], highs={"_match": col("_version")}
        )
    else:
        running_window = (
            Window.partitionBy(*on)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        matched = timeline.withColumn(
            "_match", last("_version", ignorenulls=True).over(running_window)
        )
    return matched.filter(col("_turn") != 0).select(*df.columns, "_match.*")


def as_of_lookup(
    df: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    row_time_col: str,
    version_time_col: str,
    *,
    strictly_before: bool = False,
) -> DataFrame:
    """Like ``as_of_join``, but optimised for many rows with few distinct keys and dates.

    Each distinct key and time is resolved once and joined back, so ``df`` is never sorted into per-key timelines.
    Adaptive query execution broadcasts the lookup result if it is small, or splits skewed partitions if it is not.
    """
    lookup_cols = [*on, row_time_col]
    distinct_keys = df.select(*lookup_cols).distinct()
    lookup = as_of_join(
        distinct_keys,
        versions,
        on,
        row_time_col,
        version_time_col,
        strictly_before=strictly_before,
    )
    return df.join(lookup, lookup_cols, "left")
