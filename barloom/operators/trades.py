"""Parse trades from the tick feed and derive bars, running totals and daily statistics.

A single stock code can account for a large share of all ticks. Aggregations tolerate this skew through
partial aggregation; order-dependent operations split a skewed code's daily trades into slices.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    try_multiply,
    try_sum,
    when,
)

from barloom.functions.clock import (
    format_date,
    interval_number,
    interval_start,
    sequence_key,
    format_timestamp,
)
from barloom.functions.text import integer, magnitude, nonblank
from barloom.functions.ticks import SESSION_SIGNAL, TRADE, Field, tick_field
from barloom.operators.history import ohlcv_aggregates
from barloom.operators.joins import join_summary
from barloom.operators.ordering import with_running_aggregates
from barloom.operators.recency import recency_rank
from barloom.session import checkpoint_dataframe
from barloom.sources.schemas import OHLCV

CODE_DAY_KEY = ["stock_code", "trade_date"]


def with_trade_fields(ticks: DataFrame, *columns: str) -> DataFrame:
    """Parse ``price``, ``quantity`` and the ``sell`` flag from every tick.

    Parsing runs inside a single-row generator to block predicate pushdown. Otherwise Spark would push filters
    on these fields below the projection and parse each field twice.
    """
    parsed = struct(
        magnitude("raw_price").alias("price"), integer("raw_quantity").alias("signed")
    )
    return (
        ticks.withColumns(
            {
                "raw_price": tick_field(Field.PRICE),
                "raw_quantity": tick_field(Field.QUANTITY),
            }
        )
        .select(
            "tick_id", "stock_code", "real_type", "ts", *columns, inline(array(parsed))
        )
        .withColumns({"quantity": F.abs("signed"), "sell": col("signed") < 0})
        .drop("signed")
    )


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Keep trade ticks with a stock code and a non-zero ``price`` and ``quantity``."""
    is_valid = (col("stock_code") != "") & (col("price") != 0) & (col("quantity") != 0)
    return ticks.filter((col("real_type") == TRADE) & is_valid).drop("real_type")


def parse_trades(ticks: DataFrame) -> DataFrame:
    """Parse valid trades from ticks without deduplicating. Supports streaming DataFrames."""
    return filter_valid_trades(with_trade_fields(ticks))


def get_distinct_trades(ticks: DataFrame) -> DataFrame:
    """Return deduplicated trades with their ``trade_date``. Parsing first avoids shuffling the raw field lists."""
    return with_trade_date(parse_trades(ticks).distinct())


def with_trade_date(df: DataFrame) -> DataFrame:
    return df.withColumn("trade_date", col("ts").cast("date"))


def bar_measures() -> list[Column]:
    """Return OHLCV aggregate expressions for a group of trades. Arrival order breaks ties in exchange time."""
    sort_key = sequence_key(col("ts"), col("tick_id"))
    return [
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        try_sum("quantity").alias("volume"),
    ]


def _widen_for_sum(amount: Column) -> Column:
    """Widen a bigint to decimal so that summing it cannot overflow.

    A null input marks an earlier overflow and becomes 2**64. Totals beyond 64 bits are null when cast back.
    """
    return coalesce(amount.cast("decimal(20,0)"), lit(Decimal(2**64)))


def _trade_value() -> Column:
    return _widen_for_sum(try_multiply("price", "quantity"))


def day_bars(trades: DataFrame) -> DataFrame:
    return (
        trades.groupBy(*CODE_DAY_KEY)
        .agg(*bar_measures(), F.sum(_trade_value()).try_cast("long").alias("value_won"))
        .withColumns(
            {
                "dt": format_date(col("trade_date")),
                "day_num": recency_rank(["stock_code"], "trade_date"),
            }
        )
        .drop("trade_date")
    )


def build_minute_bars(trades: DataFrame, bar_sizes: Sequence[int]) -> DataFrame:
    """Build clock-aligned bars for each size in minutes, labelled by start time and ranked by recency.

    Trades are aggregated once into time buckets whose length divides every bar size. The time range bounds
    the buckets per code, so a single shuffle by code serves both the roll-up to each size and the ranking.
    """
    series_key = ["stock_code", "bar_minutes"]
    bucket_minutes = math.gcd(*bar_sizes)
    bar_start = interval_start(col("interval"), col("bar_minutes") * 60)
    return (
        trades.groupBy(
            "stock_code", interval_number(col("ts"), bucket_minutes * 60).alias("slot")
        )
        .agg(*bar_measures())
        .repartition("stock_code")
        .withColumn("bar_minutes", explode(lit(sorted(set(bar_sizes)))))
        .groupBy(
            *series_key,
            floor(col("slot") * bucket_minutes / col("bar_minutes")).alias("interval"),
        )
        .agg(*ohlcv_aggregates("slot"))
        .withColumns(
            {
                "min_num": recency_rank(series_key, "interval"),
                "conclusion_time": format_timestamp(bar_start),
            }
        )
        .select("bar_minutes", "stock_code", "conclusion_time", "min_num", *OHLCV)
    )


def compute_running_totals(ticks: DataFrame) -> DataFrame:
    """Compute the running daily volume, value, open, high, low and buying strength as of each trade."""
    price = col("price")
    quantity = _widen_for_sum(col("quantity"))
    totals = with_running_aggregates(
        checkpoint_dataframe(get_distinct_trades(ticks)),
        CODE_DAY_KEY,
        ["ts", "tick_id"],
        sums={
            "day_volume": quantity,
            "day_value": _trade_value(),
            "sold": when(col("sell"), quantity),
        },
        lows={"day_low": price, "opening": struct("ts", "tick_id", "price")},
        highs={"day_high": price},
    )
    return totals.select(
        "tick_id",
        "stock_code",
        "ts",
        *(col(name).try_cast("long") for name in ("day_volume", "day_value")),
        col("opening.price").alias("day_open"),
        "day_high",
        "day_low",
        (100.0 * (col("day_volume") - col("sold")) / col("sold")).alias("strength"),
    )


def compute_capture_rates(trades: DataFrame, broker_bars: DataFrame) -> DataFrame:
    """Reconcile captured trades against the broker's ``broker_volume``, ``high`` and ``low`` for the same day."""
    join_keys = ["stock_code", "dt"]
    out_of_range = (~col("price").between(col("low"), col("high"))).cast("long")
    return (
        join_summary(
            trades.withColumn("dt", format_date(col("trade_date"))),
            broker_bars,
            join_keys,
            "left",
        )
        .groupBy(*join_keys, "broker_volume")
        .agg(
            count("*").alias("trades"),
            try_sum("quantity").alias("tick_volume"),
            F.sum(out_of_range).alias("outside_range"),
        )
        .withColumn("captured", try_divide("tick_volume", "broker_volume"))
        .select(
            *join_keys,
            "trades",
            "tick_volume",
            "broker_volume",
            "captured",
            "outside_range",
        )
    )


def extract_session_signals(ticks: DataFrame) -> DataFrame:
    """Return the market session state at each signal timestamp. Signals apply to all stock codes."""
    return (
        ticks.filter(col("real_type") == SESSION_SIGNAL)
        .withColumn("state", nonblank(tick_field(Field.SESSION_STATE)))
        .filter(col("state").isNotNull())
        .groupBy("ts")
        .agg(max_by("state", "tick_id").alias("session_state"))
    )


def aggregate_by_session_state(ticks: DataFrame) -> DataFrame:
    """Aggregate trades by stock code, day and session state. The state is ``none`` before the day's first signal.

    The state is forward-filled over distinct timestamps and joined back, which avoids sorting the trades.
    """
    timestamps = checkpoint_dataframe(
        with_trade_date(
            ticks.select("ts")
            .distinct()
            .join(extract_session_signals(ticks), "ts", "left")
        )
    )
    signal = when(col("session_state").isNotNull(), struct("ts", "session_state"))
    states = with_running_aggregates(
        timestamps, ["trade_date"], ["ts"], highs={"latest": signal}
    )
    return (
        get_distinct_trades(ticks)
        .join(states.select("ts", "latest.session_state"), "ts")
        .fillna({"session_state": "none"})
        .groupBy(*CODE_DAY_KEY, "session_state")
        .agg(
            count("*").alias("trades"),
            try_sum("quantity").alias("volume"),
            (
                F.sum(col("price").cast("double") * col("quantity"))
                / try_sum("quantity")
            ).alias("mean_price"),
        )
    )
