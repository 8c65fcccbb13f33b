"""Top-N selection, row numbering and running aggregates for groups of any size.

These operators handle skew: none of them shuffles an entire large group to a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    monotonically_increasing_id,
    spark_partition_id,
)

from barloom.functions.text import ColumnOrName
from barloom.operators.joins import join_summary
from barloom.operators.slicing import (
    SLICE,
    SPLIT,
    join_slice_summaries,
    repartition_by_slice,
    assign_slices,
)
from barloom.session import checkpoint_dataframe


def top_n_per_group(
    frame: DataFrame,
    group_by: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    output_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle (``WindowGroupLimit``, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return frame.withColumn(output_column, row_number).filter(
        col(output_column) <= limit
    )


def last_per_key(
    frame: DataFrame, key: Sequence[str], arrival: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by the ``arrival`` columns."""
    return top_n_per_group(
        frame, key, [desc(name) for name in arrival], 1, "_place"
    ).drop("_place")


def with_running_aggregates(
    frame: DataFrame,
    group_by: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    lows: Mapping[str, Column] | None = None,
    highs: Mapping[str, Column] | None = None,
    inclusive: bool = True,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add running sums, minima and maxima over each group, including the current row if ``inclusive``.

    Nulls are ignored, as in any aggregate. Skewed groups are split by ``assign_slices``, which receives ``like``;
    a DataFrame that is already sliced keeps its slices.
    """
    agg_types = (
        (sums, F.sum, _null_safe_add),
        (lows, F.min, least),
        (highs, F.max, greatest),
    )
    specs = [
        (name, agg, merge, value)
        for exprs, agg, merge in agg_types
        for name, value in (exprs or {}).items()
    ]
    keys = [*group_by, SLICE]
    prior_slices = (
        Window.partitionBy(*group_by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    window = Window.partitionBy(*keys).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)

    sliced = (
        frame if SLICE in frame.columns else assign_slices(frame, group_by, order, like)
    )
    prefix = (
        sliced.filter(SPLIT)
        .groupBy(*keys)
        .agg(*(agg(value).alias(name) for name, agg, _, value in specs))
        .select(
            *keys,
            *(
                agg(name).over(prior_slices).alias(f"_{name}")
                for name, agg, _, _ in specs
            ),
        )
    )
    results = [
        merge(col(f"_{name}"), agg(value).over(window)).alias(name)
        for name, agg, merge, value in specs
    ]
    return join_slice_summaries(
        repartition_by_slice(sliced, group_by), prefix, group_by
    ).select(*frame.columns, *results)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def number_rows(
    frame: DataFrame,
    group_by: Sequence[str],
    order: Sequence[ColumnOrName],
    output_column: str,
) -> DataFrame:
    """Number each group's rows from 1, as a bigint. ``order`` must have no ties and ``group_by`` no nulls.

    Rows are sorted globally, and each row's position in its partition is offset by its group's row count in
    earlier partitions. Spark chooses range partition boundaries by sampling; the checkpoint pins them, so
    downstream uses and task retries all see the same partitions.
    """
    position_columns = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_rows = checkpoint_dataframe(
        frame.orderBy(*group_by, *order).withColumns(position_columns)
    )
    keys = [*group_by, "_part"]
    cumulative_count = F.sum("_size").over(
        Window.partitionBy(*group_by).orderBy("_part")
    )
    offsets = (
        sorted_rows.groupBy(*keys)
        .agg(count("*").alias("_size"), F.max("_place").alias("_last"))
        .select(*keys, (cumulative_count - col("_last")).alias("_shift"))
    )
    row_number = (col("_place") + col("_shift")).alias(output_column)
    return sorted_rows.join(offsets, keys, "left").select(*frame.columns, row_number)


def rank_distinct_values(
    frame: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its first and last position in ascending order.

    ``first_place`` is the value's competition rank: 1 plus the number of rows with a lower value.
    """
    counts = (
        frame.filter(col(column).isNotNull())
        .groupBy(*group_by, column)
        .agg(count("*").alias("_rows"))
    )
    ranks = with_running_aggregates(
        checkpoint_dataframe(counts),
        group_by,
        [column],
        sums={"last_place": col("_rows")},
    )
    min_rank = col("last_place") - col("_rows") + 1
    return ranks.select(*group_by, column, min_rank.alias("first_place"), "last_place")


def compute_exact_medians(
    frame: DataFrame, group_by: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Compute each group's exact median without collecting the group; even counts average the middle two values."""
    ranks = rank_distinct_values(frame, group_by, column)
    midpoints = ranks.groupBy(*group_by).agg(
        ((F.max("last_place") + 1) / 2).alias("_middle")
    )
    return (
        join_summary(ranks, midpoints, group_by)
        .filter(
            (col("first_place") <= ceil("_middle"))
            & (col("last_place") >= floor("_middle"))
        )
        .groupBy(*group_by)
        .agg(avg(column).alias(output_column))
    )
