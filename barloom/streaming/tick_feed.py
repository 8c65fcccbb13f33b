"""Streaming jobs that process each tick independently: subscriptions, the price trigger and session signals.

Redelivered ticks are deduplicated by ID against the rows stored for their hour, so batches may arrive in any order.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.text import integer, magnitude, nonblank, number
from barloom.functions.ticks import SESSION_SIGNAL, Field, tick_field
from barloom.session import resolve_output_dir
from barloom.sources.logs import HourlyLog, read_log
from barloom.streaming.delivery import (
    FILES_PER_BATCH,
    await_termination,
    for_each_batch,
    read_feed_stream,
)

SUBSCRIPTION_TABLE = "subscribed_ticks"
INTENT_TABLE = "order_intents"
SESSION_TABLE = "session_states"

DEFAULT_WATCHLIST = "096530;252670"
# The broker's price type code for a market order.
MARKET_PRICE = "03"

# Parsers for subscribed fields. Any other field is returned as a string.
_PARSERS = {
    Field.PRICE: magnitude,
    Field.NET_CHANGE: integer,
    Field.CHANGE_RATE: number,
    Field.QUANTITY: integer,
    Field.BEST_ASK: magnitude,
    Field.BEST_BID: magnitude,
}


def _parse_semicolon_list(value: str) -> list[str]:
    return list(
        dict.fromkeys(item.strip() for item in value.split(";") if item.strip())
    )


def filter_subscribed_ticks(ticks: DataFrame, codes: str) -> DataFrame:
    """Filter ticks to the semicolon-separated stock codes. An empty list matches all codes."""
    subscribed_codes = _parse_semicolon_list(codes)
    return (
        ticks.filter(col("stock_code").isin(subscribed_codes))
        if subscribed_codes
        else ticks
    )


def _parse_field(fid: int) -> Column:
    name = Field(fid).name.lower() if fid in set(Field) else f"field_{fid}"
    return _PARSERS.get(fid, nonblank)(tick_field(fid)).alias(name)


def select_subscribed_fields(ticks: DataFrame, codes: str, fields: str) -> DataFrame:
    """Select the semicolon-separated fields as typed columns from subscribed ticks that contain at least one."""
    fids = [int(fid) for fid in _parse_semicolon_list(fields)]
    matching_ticks = filter_subscribed_ticks(ticks, codes).filter(
        arrays_overlap("tick_fields.fid", lit(fids))
    )
    return matching_ticks.select(
        "tick_id", "stock_code", "real_type", "ts", *map(_parse_field, fids)
    )


def generate_buy_intents(
    ticks: DataFrame, codes: str, limit: int, quantity: int
) -> DataFrame:
    """Generate a buy intent for each subscribed tick priced below the limit. No order is ever sent."""
    price = magnitude(tick_field(Field.PRICE))
    triggers = filter_subscribed_ticks(ticks, codes).filter(price < limit)
    return triggers.select(
        "tick_id", "stock_code", "ts", price.alias("tick_price")
    ).withColumns(
        {
            "side": lit("buy"),
            "quantity": lit(quantity).cast("long"),
            "order_price": lit(limit).cast("long"),
            "price_type": lit(MARKET_PRICE),
        }
    )


def session_states(ticks: DataFrame) -> DataFrame:
    """Return all session signals, including those without a state."""
    fields = map(
        _parse_field, (Field.SESSION_STATE, Field.SIGNAL_TIME, Field.TIME_TO_OPEN)
    )
    return ticks.filter(col("real_type") == SESSION_SIGNAL).select(
        "tick_id", "stock_code", "ts", *fields
    )


def _append_idempotently(
    df: DataFrame, output_dir: str, table_name: str, every: str | None
) -> StreamingQuery:
    log = HourlyLog(
        df.sparkSession, output_dir, table_name, df.schema, ["tick_id"], "ts"
    )
    return for_each_batch(df, output_dir, table_name, log.append_new, every)


def start_tick_subscription(
    ticks: DataFrame, output_dir: str, codes: str, fields: str, every: str | None = None
) -> StreamingQuery:
    return _append_idempotently(
        select_subscribed_fields(ticks, codes, fields),
        output_dir,
        SUBSCRIPTION_TABLE,
        every,
    )


def start_price_trigger(
    ticks: DataFrame,
    output_dir: str,
    codes: str,
    limit: int,
    quantity: int,
    every: str | None = None,
) -> StreamingQuery:
    return _append_idempotently(
        generate_buy_intents(ticks, codes, limit, quantity),
        output_dir,
        INTENT_TABLE,
        every,
    )


def start_session_state(
    ticks: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    return _append_idempotently(session_states(ticks), output_dir, SESSION_TABLE, every)


def count_signals_missing_state(spark: SparkSession, output_dir: str) -> int:
    """Count the stored session signals that are missing the state field."""
    return (
        read_log(spark, output_dir, SESSION_TABLE)
        .filter(col("session_state").isNull())
        .count()
    )


def stream_tick_subscription(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes: str = DEFAULT_WATCHLIST,
    fields: str = "10;11;12",
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Filter the tick feed to the subscribed stocks and write the requested fields as typed columns."""
    output_dir = resolve_output_dir(spark, output_dir)
    ticks = read_feed_stream(spark, data_dir, "ticks", files_per_batch)
    await_termination(start_tick_subscription(ticks, output_dir, codes, fields, every))
    return read_log(spark, output_dir, SUBSCRIPTION_TABLE)


def stream_price_trigger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes: str = DEFAULT_WATCHLIST,
    limit: int = 112_800,
    quantity: int = 20,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor a watchlist and record a buy intent for every tick priced below the limit."""
    output_dir = resolve_output_dir(spark, output_dir)
    ticks = read_feed_stream(spark, data_dir, "ticks", files_per_batch)
    await_termination(
        start_price_trigger(ticks, output_dir, codes, limit, quantity, every)
    )
    return read_log(spark, output_dir, INTENT_TABLE)


def stream_session_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream market session signals for all stocks and record each state."""
    output_dir = resolve_output_dir(spark, output_dir)
    ticks = read_feed_stream(spark, data_dir, "ticks", files_per_batch)
    await_termination(start_session_state(ticks, output_dir, every))
    if missing_state_count := count_signals_missing_state(spark, output_dir):
        logging.getLogger(__name__).warning(
            "%d session signals had no state field.", missing_state_count
        )
    return read_log(spark, output_dir, SESSION_TABLE)
