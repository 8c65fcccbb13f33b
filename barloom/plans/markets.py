"""Market and theme analytics, including comparisons with FX and index series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import correlation, market, series
from barloom.operators.snapshots import (
    rank_valuations,
    get_daily_share_counts,
    versions,
)
from barloom.session import resolve_output_dir
from barloom.sources.landed import read_feed, read_feeds
from barloom.sources.tables import TableSpec
from barloom.sources.warehouse import open_table

THEME_TABLE = "stock_day_theme"
THEME_LAYOUT = TableSpec(
    {
        "theme": "string",
        "dt": "string",
        "totcnt": "bigint",
        "upcnt": "bigint",
        "dncnt": "bigint",
        "uprate": "double",
        "volume_ratio": "double",
    },
    key=("theme", "dt"),
    nullable=("volume_ratio",),
)


def stack_fx_and_index(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = (series.USD_KRW_SYMBOL, series.MARKET_INDEX_SYMBOL),
    start_year: int = 2021,
) -> DataFrame:
    """Union the FX and index series from ``start_year`` onward, labelled by symbol."""
    series_feed = read_feed(spark, data_dir, "series_feed")
    return series.union_with_label(
        {
            symbol: series.get_series_since(series_feed, symbol, start_year)
            for symbol in symbols
        }
    )


def closes_in_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each day's close and trading value to USD at the latest exchange rate as of that day."""
    day_bars, series_feed = read_feeds(spark, data_dir, "day_bars", "series_feed")
    return market.convert_to_dollars(
        day_bars, series.get_valid_closes(series_feed), series.USD_KRW_SYMBOL
    )


def index_beta(
    spark: SparkSession, data_dir: str, symbol: str = series.MARKET_INDEX_SYMBOL
) -> DataFrame:
    """Compute each stock's beta by least-squares regression of its returns on the index returns."""
    day_bars, series_feed = read_feeds(spark, data_dir, "day_bars", "series_feed")
    return market.compute_betas(day_bars, series.get_valid_closes(series_feed), symbol)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining stocks per market and day, and compute the advance-decline line."""
    return market.compute_breadth(read_feed(spark, data_dir, "day_bars"))


def top_movers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the top gainers and losers among traded stocks per market and day."""
    return market.find_top_movers(read_feed(spark, data_dir, "day_bars"), places)


def cap_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a capitalisation-weighted index per market using point-in-time share counts."""
    day_bars, snapshots = read_feeds(spark, data_dir, "day_bars", "snapshot_feed")
    return market.compute_cap_weighted_index(
        day_bars, get_daily_share_counts(snapshots)
    )


def valuation_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies within their market by P/E ratio, P/B ratio and return on equity."""
    return rank_valuations(read_feed(spark, data_dir, "snapshot_feed"))


def snapshot_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each stock's share count and earnings, which the snapshot table overwrites."""
    return versions(read_feed(spark, data_dir, "snapshot_feed"))


def theme_daily_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each theme's daily advance and decline counts and volume ratio to the theme table."""
    table = open_table(
        spark, resolve_output_dir(spark, output_dir), THEME_TABLE, THEME_LAYOUT
    )
    table.replace(
        market.compute_theme_daily_stats(
            *read_feeds(spark, data_dir, "day_bars", "instruments")
        )
    )
    return table.read()


def theme_pair_correlations(
    spark: SparkSession, data_dir: str, least_days: int = 30
) -> DataFrame:
    """Compute pairwise correlations of daily returns for stocks that share a theme."""
    return correlation.compute_theme_correlations(
        *read_feeds(spark, data_dir, "day_bars", "instruments"), least_days
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, least_correlation: float = 0.6
) -> DataFrame:
    """Find connected components of stocks linked by a shared theme and correlated returns."""
    return correlation.find_comovement_groups(
        *read_feeds(spark, data_dir, "day_bars", "instruments"), least_correlation
    )
