"""Per-stock technical indicators computed from the stored daily bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.choices import optional_isin
from barloom.operators import indicators
from barloom.operators.backtest import simulate_dip_positions
from barloom.sources.landed import read_feed


def daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's net change, direction, change rate and volume ratio relative to the previous bar."""
    return indicators.compute_daily_changes(
        read_feed(spark, data_dir, "day_bars")
    ).drop("volume", "prev_volume")


def high_low_250(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 250-bar high and low, their dates and the close's percentage distance from each."""
    return indicators.compute_rolling_extremes(
        read_feed(spark, data_dir, "day_bars"), span=250
    )


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-to-date high and low at every bar, flagging new highs and lows."""
    return indicators.compute_ytd_extremes(read_feed(spark, data_dir, "day_bars"))


def volume_surges(
    spark: SparkSession, data_dir: str, heavy_above: int = 10_000_000, multiple: int = 3
) -> DataFrame:
    """Find days with very high volume, in absolute terms or relative to the stock's 20-bar average."""
    return indicators.find_volume_alerts(
        read_feed(spark, data_dir, "day_bars"), heavy_above, multiple=multiple
    )


def moving_average_crossings(
    spark: SparkSession, data_dir: str, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Find days on which the fast moving average of a stock's close crosses the slow one."""
    return indicators.find_moving_average_crossovers(
        read_feed(spark, data_dir, "day_bars"), fast, slow
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and its recovery date."""
    return indicators.compute_max_drawdowns(read_feed(spark, data_dir, "day_bars"))


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages and the 14-bar RSI at every bar."""
    return indicators.compute_ema_and_rsi(read_feed(spark, data_dir, "day_bars"))


def price_trigger_backtest(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = (),
    below_percent: int = 97,
    quantity: int = 20,
    longest_hold: int = 10,
) -> DataFrame:
    """Backtest a buy-the-dip strategy per stock, with one open position at a time and no transaction costs."""
    day_bars = read_feed(spark, data_dir, "day_bars").filter(
        optional_isin("stock_code", codes)
    )
    return simulate_dip_positions(day_bars, below_percent, quantity, longest_hold)
