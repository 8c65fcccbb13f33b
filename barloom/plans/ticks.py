"""Batch jobs over the recorded tick feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.functions.text import magnitude
from barloom.operators import sketches, trades
from barloom.operators.bar_pages import get_latest_day_values
from barloom.operators.decoding import explode_tick_fields
from barloom.operators.universe import with_stock_names
from barloom.sources.landed import read_feed, read_feeds
from barloom.sources.schemas import OHLCV


def _read_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades.get_distinct_trades(read_feed(spark, data_dir, "ticks"))


def decode_tick_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each tick into one row per field, looking up field names in the code book."""
    return explode_tick_fields(*read_feeds(spark, data_dir, "ticks", "code_book"))


def day_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into daily bars with stock names, numbered newest first."""
    bars = with_stock_names(
        trades.day_bars(_read_trades(spark, data_dir)),
        read_feed(spark, data_dir, "instruments"),
    )
    return bars.select("stock_code", "dt", "stock_name", "day_num", *OHLCV, "value_won")


def minute_bars_from_ticks(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (5, 30)
) -> DataFrame:
    """Aggregate raw trades into minute bars for each interval in ``sizes``, numbered newest first."""
    return trades.build_minute_bars(_read_trades(spark, data_dir), sizes)


def tick_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running intraday volume, value, open, high, low and buy/sell volume ratio at every trade."""
    return trades.compute_running_totals(read_feed(spark, data_dir, "ticks"))


def tick_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile captured trades with the broker's daily bars, reporting volume coverage and out-of-range prices."""
    fields = {
        "broker_volume": magnitude("volume"),
        "high": magnitude("high_price"),
        "low": magnitude("low_price"),
    }
    broker_bars = get_latest_day_values(read_feed(spark, data_dir, "bar_pages"), fields)
    return trades.compute_capture_rates(_read_trades(spark, data_dir), broker_bars)


def trades_by_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades by stock, day and the market session state at the time of each trade."""
    return trades.aggregate_by_session_state(read_feed(spark, data_dir, "ticks"))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stock's trade size quantiles, covering typical and block trades."""
    return sketches.estimate_size_quantiles(_read_trades(spark, data_dir))


def approx_active_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct codes with ticks per half hour, per day and overall, to size subscriptions."""
    return sketches.active_codes(read_feed(spark, data_dir, "ticks"))


def approx_busiest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (codes with about 1% or more of a day's messages) and estimate their message counts."""
    return sketches.find_heavy_hitters(read_feed(spark, data_dir, "ticks"))
