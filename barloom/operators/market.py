"""Market-wide statistics: breadth, themes, top movers, indices and exposure to external series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    product,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)
from pyspark.sql.window import WindowSpec

from barloom.functions.clock import format_date
from barloom.functions.text import real_date
from barloom.operators.asof import as_of_join
from barloom.operators.history import (
    DAY_BAR_KEY,
    lag_bars,
    get_priced_bars,
    get_trading_days,
    with_returns,
)
from barloom.operators.indicators import compute_daily_changes
from barloom.operators.ordering import top_n_per_group

MARKET_DAY_KEY = ["market_type", "dt"]
WON_PER_VALUE_UNIT = 1_000_000.0


def _cumulative_market_window() -> WindowSpec:
    """Return a cumulative window for DataFrames already aggregated to one row per market and day."""
    return (
        Window.partitionBy("market_type")
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _get_bars_with_prev_close(day_bars: DataFrame, *columns: str) -> DataFrame:
    return compute_daily_changes(day_bars, *columns).filter(
        col("prev_close").isNotNull()
    )


def get_theme_members(instruments: DataFrame) -> DataFrame:
    """Return one row per stock code and distinct theme."""
    return instruments.select(
        "stock_code", explode(array_distinct("themes")).alias("theme")
    ).dropna()


def compute_breadth(day_bars: DataFrame) -> DataFrame:
    """Count advancing, declining and unchanged stocks per market and day, and add the advance-decline line."""
    direction = col("direction")
    return (
        _get_bars_with_prev_close(day_bars, "market_type")
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            count_if(direction > 0).alias("rising"),
            count_if(direction < 0).alias("falling"),
            count_if(direction == 0).alias("flat"),
            F.sum(when(direction > 0, col("volume")).otherwise(0)).alias(
                "rising_volume"
            ),
            F.sum(when(direction < 0, col("volume")).otherwise(0)).alias(
                "falling_volume"
            ),
        )
        .withColumn(
            "advance_line",
            F.sum(col("rising") - col("falling")).over(_cumulative_market_window()),
        )
    )


def compute_theme_daily_stats(day_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count advancing and declining stocks per theme and day, with total volume relative to the previous bars."""
    volume = F.sum("volume")
    prev_volume = F.sum("prev_volume")
    rising_count = count_if(col("direction") > 0)
    return (
        _get_bars_with_prev_close(day_bars)
        .join(get_theme_members(instruments), "stock_code")
        .groupBy("theme", "dt")
        .agg(
            count("*").alias("totcnt"),
            rising_count.alias("upcnt"),
            count_if(col("direction") < 0).alias("dncnt"),
            (100.0 * rising_count / count("*")).alias("uprate"),
            when(prev_volume > 0, 100.0 * volume / prev_volume).alias("volume_ratio"),
        )
    )


def find_top_movers(day_bars: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the top gainers and losers per market and day, among stocks that traded."""
    movers = (
        compute_daily_changes(day_bars, "market_type")
        .filter((col("volume") > 0) & (col("direction") != 0))
        .withColumn("list_name", when(col("direction") > 0, "rise").otherwise("fall"))
    )
    group_by = [*MARKET_DAY_KEY, "list_name"]
    top_movers = top_n_per_group(
        movers, group_by, [F.abs("change_rate").desc(), "stock_code"], top_n, "place"
    )
    return top_movers.select(
        *group_by, "place", "stock_code", "close_price", "change_rate"
    )


def compute_cap_weighted_index(
    day_bars: DataFrame, share_counts: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compute a chain-linked cap-weighted index per market, using only share counts known before each day.

    The current and previous closes use the same share count, so a change in shares alone never moves the index.
    """
    bars = (
        get_priced_bars(day_bars, "market_type")
        .withColumn("day", real_date("dt"))
        .filter(col("day").isNotNull())
        .withColumn("prev_close", lag_bars("close_price"))
        .filter(
            col("prev_close").isNotNull()
            & (col("day") > share_counts.select(F.min("known_on")).scalar())
        )
    )
    shares = col("shares").cast("double")
    market_cap = F.sum(shares * col("close_price"))
    return (
        as_of_join(
            bars, share_counts, ["stock_code"], "day", "known_on", strictly_before=True
        )
        .filter(shares.isNotNull())
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            count("*").alias("members"),
            market_cap.alias("market_value"),
            (market_cap / F.sum(shares * col("prev_close"))).alias("growth"),
        )
        .withColumn(
            "index_level",
            base_level * product("growth").over(_cumulative_market_window()),
        )
    )


def convert_to_dollars(
    day_bars: DataFrame, closes: DataFrame, symbol: str
) -> DataFrame:
    """Convert closes and trading values to USD at the as-of exchange rate of ``symbol``.

    Rates are looked up once per day and joined back to the bars.
    """
    days = get_trading_days(day_bars).withColumn("symbol", lit(symbol))
    rates = closes.filter(col("symbol") == symbol).withColumnsRenamed(
        {"series_date": "rate_date", "level": "rate"}
    )
    day_rates = as_of_join(days, rates, ["symbol"], "day", "rate_date")
    return (
        get_priced_bars(day_bars, "trading_value")
        .join(broadcast(day_rates), "dt")
        .select(
            *DAY_BAR_KEY,
            "rate_date",
            "rate",
            (col("close_price") / col("rate")).alias("close_usd"),
            (col("trading_value") * WON_PER_VALUE_UNIT / col("rate")).alias(
                "value_usd"
            ),
        )
    )


def compute_betas(
    day_bars: DataFrame, closes: DataFrame, symbol: str, min_observations: int = 30
) -> DataFrame:
    """Fit a least-squares regression of each stock's returns on the index returns over the same intervals."""

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    # Safe to broadcast: at most one row per calendar day.
    levels = closes.filter(col("symbol") == symbol).select(
        format_date(col("series_date")).alias("dt"), "level"
    )
    returns = ("day_return", "index_return")
    return (
        with_returns(get_priced_bars(day_bars).join(broadcast(levels), "dt"))
        .withColumn("index_return", col("level") / lag_bars("level") - 1)
        .filter(col("day_return").isNotNull())
        .groupBy("stock_code")
        .agg(
            count("*").alias("observations"),
            regr_slope(*returns).alias("beta"),
            regr_intercept(*returns).alias("alpha"),
            when(
                has_variance("day_return") & has_variance("index_return"),
                regr_r2(*returns),
            ).alias("r_squared"),
            has_variance("index_return").alias("fitted"),
        )
        .filter(col("fitted") & (col("observations") >= min_observations))
        .drop("fitted")
    )
