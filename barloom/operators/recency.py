"""Rank bars by recency: 1 for a stock code's latest bar, 2 for the previous one, and so on.

The input must have one row per key and time. The calendar then bounds the number of rows per key regardless
of table size, so a plain window is safe from skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number


def recency_rank(key: Sequence[str], time_col: str) -> Column:
    return row_number().over(Window.partitionBy(*key).orderBy(desc(time_col)))


def get_latest_bars(
    bars: DataFrame,
    limit: int,
    key: Sequence[str] = ("stock_code",),
    time_col: str = "dt",
) -> DataFrame:
    """Return the latest ``limit`` bars per key with their ``recency`` rank. A limit of 0 keeps all bars."""
    ranked = bars.withColumn("recency", recency_rank(key, time_col))
    return ranked.filter(col("recency") <= limit) if limit else ranked


def renumber_market(
    bars: DataFrame, market: str, rank_col: str = "day_num", time_col: str = "dt"
) -> DataFrame:
    """Recompute one market's recency ranks and flag those that ``changed``. Other markets skip the shuffle."""
    in_market = col("market_type").eqNullSafe(market)
    reranked = (
        bars.filter(in_market)
        .withColumn("_fresh", recency_rank(["stock_code"], time_col))
        .withColumns(
            {"changed": col("_fresh") != col(rank_col), rank_col: col("_fresh")}
        )
        .drop("_fresh")
    )
    return reranked.unionByName(
        bars.filter(~in_market).withColumn("changed", lit(False))
    )
