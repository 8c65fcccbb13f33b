"""Market-wide streaming monitors: price drop alerts, the quote board and feed gaps.

Each job aggregates a micro-batch to a few rows per stock and merges them into its output table, which is its only
state. Merges keep a minimum or maximum value, so they are idempotent and independent of batch order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, max_by, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.clock import interval_number, seconds_between
from barloom.functions.text import nonzero_magnitude
from barloom.functions.ticks import Field, tick_field
from barloom.operators.joins import join_summary
from barloom.operators.ordering import top_n_per_group
from barloom.operators.trades import CODE_DAY_KEY, parse_trades, with_trade_date
from barloom.session import cached, checkpoint_dataframe, resolve_output_dir
from barloom.sources.journal import JournalledTable, ConflictResolver
from barloom.sources.landed import read_feed
from barloom.sources.tables import TableSpec, Table
from barloom.sources.warehouse import open_table
from barloom.streaming.delivery import (
    FILES_PER_BATCH,
    await_termination,
    for_each_batch,
    read_feed_stream,
)

# Number of batches for which a superseded table version stays readable.
RETAINED_VERSIONS = 10

ALERT_TABLE = "drop_alerts"
ALERT_SPEC = TableSpec(
    {
        "stock_code": "string",
        "trade_date": "date",
        "tick_id": "bigint",
        "ts": "timestamp_ntz",
        "price": "bigint",
        "reference_close": "bigint",
    },
    key=tuple(CODE_DAY_KEY),
    partition_by=("trade_date",),
)

BOARD_TABLE = "quote_board"
BOARD_FIELDS = {
    "price": Field.PRICE,
    "best_ask": Field.BEST_ASK,
    "best_bid": Field.BEST_BID,
}
BOARD_SPEC = TableSpec(
    {
        "stock_code": "string",
        **dict.fromkeys(
            BOARD_FIELDS, "struct<ts:timestamp_ntz,tick_id:bigint,value:bigint>"
        ),
        "last_ts": "timestamp_ntz",
    },
    key=("stock_code",),
    nullable=tuple(BOARD_FIELDS),
)

ACTIVITY_TABLE = "feed_activity"
ACTIVITY_SPEC = TableSpec(
    {
        "stock_code": "string",
        "tick_date": "date",
        "interval_no": "bigint",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
    },
    key=("stock_code", "tick_date", "interval_no"),
    partition_by=("tick_date",),
)


def _upsert(table: Table, rows: DataFrame, resolve_conflicts: ConflictResolver) -> None:
    """Upsert by rewriting the affected partitions. Best when every batch changes a large share of their rows."""
    table.merge(
        rows, lambda existing, updates: resolve_conflicts(existing.unionByName(updates))
    )
    table.expire_own_loads(RETAINED_VERSIONS)


def get_reference_closes(day_bars: DataFrame) -> DataFrame:
    """Return the latest positive close price for each stock."""
    priced_bars = day_bars.filter(col("close_price") > 0)
    return priced_bars.groupBy("stock_code").agg(
        max_by("close_price", "dt").alias("reference_close")
    )


def start_drop_alerts(
    ticks: DataFrame,
    closes: DataFrame,
    output_dir: str,
    below_percent: int = 97,
    every: str | None = None,
) -> StreamingQuery:
    """Record the first trade to arrive below ``below_percent`` of its ``reference_close``, per stock and day.

    To limit skew, each batch is pre-aggregated to the first trade at each price before joining to ``closes``,
    so a heavily traded stock contributes only one row per day and price.
    """
    table = open_table(ticks.sparkSession, output_dir, ALERT_TABLE, ALERT_SPEC)
    price, close = (
        col(name).cast("decimal(19,0)") for name in ("price", "reference_close")
    )

    def keep_first_per_day(rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, CODE_DAY_KEY, ["tick_id"], 1, "place").drop(
            "place"
        )

    def process_batch(batch: DataFrame) -> None:
        first_at_price = batch.groupBy(*CODE_DAY_KEY, "price").agg(
            F.min("tick_id").alias("tick_id"), min_by("ts", "tick_id").alias("ts")
        )
        triggers = join_summary(first_at_price, closes, ["stock_code"]).filter(
            price * 100 < close * below_percent
        )
        with cached(keep_first_per_day(triggers)) as alerts:
            _upsert(table, alerts, keep_first_per_day)

    return for_each_batch(
        with_trade_date(parse_trades(ticks)),
        output_dir,
        ALERT_TABLE,
        process_batch,
        every,
    )


def stream_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    below_percent: int = 97,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alert once per stock and day when a trade falls below a percentage of the stock's last stored close."""
    output_dir = resolve_output_dir(spark, output_dir)
    ticks = read_feed_stream(spark, data_dir, "ticks", files_per_batch)
    closes = checkpoint_dataframe(
        get_reference_closes(read_feed(spark, data_dir, "day_bars"))
    )
    await_termination(
        start_drop_alerts(ticks, closes, output_dir, below_percent, every)
    )
    return open_table(spark, output_dir, ALERT_TABLE, ALERT_SPEC).read()


def start_quote_board(
    ticks: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each stock's latest prices, versioned by event time and tick ID so late ticks cannot overwrite them."""
    quotes = (
        ticks.filter(col("stock_code") != "")
        .withColumns({name: tick_field(fid) for name, fid in BOARD_FIELDS.items()})
        .withColumns({name: nonzero_magnitude(name) for name in BOARD_FIELDS})
        .withColumns(
            {
                name: when(
                    col(name).isNotNull(),
                    struct("ts", "tick_id", col(name).alias("value")),
                )
                for name in BOARD_FIELDS
            }
        )
        .withColumnRenamed("ts", "last_ts")
    )

    def keep_latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("stock_code").agg(
            *(F.max(name).alias(name) for name in (*BOARD_FIELDS, "last_ts"))
        )

    table = open_table(ticks.sparkSession, output_dir, BOARD_TABLE, BOARD_SPEC)
    quotes = quotes.select(*BOARD_SPEC.columns)
    return for_each_batch(
        quotes,
        output_dir,
        BOARD_TABLE,
        lambda batch: _upsert(table, batch, keep_latest),
        every,
    )


def read_quote_board(spark: SparkSession, output_dir: str) -> DataFrame:
    board = open_table(spark, output_dir, BOARD_TABLE, BOARD_SPEC).read()
    return board.withColumns({name: col(name)["value"] for name in BOARD_FIELDS})


def stream_quote_board(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain a quote board with each stock's latest price, best ask and best bid."""
    output_dir = resolve_output_dir(spark, output_dir)
    ticks = read_feed_stream(spark, data_dir, "ticks", files_per_batch)
    await_termination(start_quote_board(ticks, output_dir, every))
    return read_quote_board(spark, output_dir)


def _merge_activity_ranges(rows: DataFrame) -> DataFrame:
    bounds = F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    return rows.groupBy(*ACTIVITY_SPEC.key).agg(*bounds)


def _open_activity_table(spark: SparkSession, output_dir: str) -> JournalledTable:
    return JournalledTable(
        open_table(spark, output_dir, ACTIVITY_TABLE, ACTIVITY_SPEC),
        _merge_activity_ranges,
    )


def start_feed_activity(
    ticks: DataFrame, output_dir: str, minutes: int = 30, every: str | None = None
) -> StreamingQuery:
    """Track each stock's first and last tick time per interval of ``minutes``.

    A gap longer than ``minutes`` must cross an interval boundary, so these two timestamps are enough to detect it.
    """
    event_time = col("ts")
    activity = ticks.filter(col("stock_code") != "").withColumns(
        {
            "tick_date": event_time.cast("date"),
            "interval_no": interval_number(event_time, minutes * 60),
            "first_ts": event_time,
            "last_ts": event_time,
        }
    )
    table = _open_activity_table(ticks.sparkSession, output_dir)
    activity = activity.select(*ACTIVITY_SPEC.columns)
    return for_each_batch(
        activity,
        output_dir,
        ACTIVITY_TABLE,
        lambda batch: table.upsert(_merge_activity_ranges(batch)),
        every,
    )


def read_feed_gaps(
    spark: SparkSession, output_dir: str, minutes: int = 30
) -> DataFrame:
    """Return each stock's intraday gaps longer than ``minutes``, based on the ticks received so far."""
    window = Window.partitionBy("stock_code", "tick_date").orderBy("interval_no")
    start = col("silent_from")
    end = col("silent_until")
    return (
        _open_activity_table(spark, output_dir)
        .read()
        .withColumns(
            {
                "silent_from": lag("last_ts").over(window),
                "silent_until": col("first_ts"),
            }
        )
        .filter(end - start > expr(f"INTERVAL {minutes} MINUTES"))
        .select(
            "stock_code",
            start,
            end,
            seconds_between(start, end).alias("silent_seconds"),
        )
    )


def stream_feed_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    minutes: int = 30,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Detect gaps in each stock's feed, such as outages and trading halts, that may need a backfill."""
    output_dir = resolve_output_dir(spark, output_dir)
    ticks = read_feed_stream(spark, data_dir, "ticks", files_per_batch)
    await_termination(start_feed_activity(ticks, output_dir, minutes, every))
    return read_feed_gaps(spark, output_dir, minutes)
