"""Approximate feed statistics using mergeable sketches, whose size is independent of tick volume per code or day."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from barloom.functions.clock import interval_number, interval_start, format_timestamp

_HALF_HOUR_SECONDS = 1800
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A theta sketch of 2**14 hashes is exact up to that many codes and has a 0.8% standard error above that.
_SKETCH_BITS = 14
# With this many counters, the error in a code's count is below 0.04% of the day's messages.
_MAX_TRACKED_ITEMS = 10_000
# A single task merges a period's sketches, one per input task. Cap the number of input tasks so that a larger
# feed increases their size rather than their count.
_MAX_SKETCHES = 8192


def estimate_size_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the exact trade count and approximate trade size quantiles for each stock code."""
    quantiles = percentile_approx(
        "quantity", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    quantile_cols = [
        col("sizes")[index].alias(f"size_p{pct}")
        for index, pct in enumerate(percentiles)
    ]
    stats_by_code = trades.groupBy("stock_code").agg(
        count("*").alias("trades"), quantiles.alias("sizes")
    )
    return stats_by_code.select("stock_code", "trades", *quantile_cols)


def active_codes(ticks: DataFrame) -> DataFrame:
    """Estimate the number of distinct stock codes per half hour, per day and overall.

    Sketches are built once per half hour and unioned for the coarser grains. A theta sketch retains the
    smallest hashes, so duplicates and row order do not affect the result.
    """
    start = format_timestamp(interval_start(col("half_hour"), _HALF_HOUR_SECONDS))
    period_keys = {
        "half_hour": substring(start, 1, 12),
        "day": substring(start, 1, 8),
        "all": lit("all"),
    }
    periods = [
        struct(lit(grain).alias("grain"), key.alias("period_key"))
        for grain, key in period_keys.items()
    ]
    return (
        ticks.filter(col("stock_code") != "")
        .coalesce(_MAX_SKETCHES)
        .groupBy(interval_number(col("ts"), _HALF_HOUR_SECONDS).alias("half_hour"))
        .agg(theta_sketch_agg("stock_code", _SKETCH_BITS).alias("codes"))
        .select(inline(array(*periods)), "codes")
        .groupBy("grain", "period_key")
        .agg(
            theta_sketch_estimate(theta_union_agg("codes", _SKETCH_BITS)).alias(
                "active_codes"
            )
        )
    )


def find_heavy_hitters(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find stock codes with at least ``min_share`` of a day's messages, including duplicates.

    The threshold is 75% of ``min_share`` so that an underestimated count cannot exclude a heavy hitter.
    """
    threshold = 0.75 * min_share
    top_codes = expr(
        f"approx_top_k(stock_code, {math.ceil(2 / min_share)}, {_MAX_TRACKED_ITEMS})"
    )
    return (
        ticks.coalesce(_MAX_SKETCHES)
        .groupBy(col("ts").cast("date").alias("tick_date"))
        .agg(top_codes.alias("leaders"), count("*").alias("day_messages"))
        .select(
            "tick_date",
            inline("leaders").alias("stock_code", "messages"),
            "day_messages",
        )
        .filter(col("messages") >= threshold * col("day_messages"))
    )
