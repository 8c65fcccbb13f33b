"""Daily currency and index series. Each symbol has one row per calendar day, so these DataFrames stay small."""

import datetime
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnan, lit

USD_KRW_SYMBOL = "USD/KRW"
MARKET_INDEX_SYMBOL = "KS11"


def get_series_since(series_feed: DataFrame, symbol: str, start_year: int) -> DataFrame:
    """Return a symbol's distinct daily rows from ``start_year`` onwards, dropping ``volume`` for currency pairs."""
    condition = (col("symbol") == symbol) & (
        col("series_date") >= datetime.date(start_year, 1, 1)
    )
    series = series_feed.filter(condition).drop("symbol").distinct()
    return series.drop("volume") if "/" in symbol else series


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "symbol"
) -> DataFrame:
    """Union DataFrames by column name, labelling each with its mapping key. Missing columns are filled with null."""
    labelled_dfs = [
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def get_valid_closes(series_feed: DataFrame) -> DataFrame:
    """Return ``symbol``, ``series_date`` and ``level`` for days with a finite, positive close."""
    close = col("close_price")
    valid_rows = series_feed.filter(
        (close > 0) & (close < float("inf")) & ~isnan(close)
    )
    return valid_rows.select("symbol", "series_date", close.alias("level")).distinct()
