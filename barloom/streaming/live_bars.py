"""Streaming jobs that aggregate live trades into minute bars and upsert day bars from the broker's pages."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, substring
from pyspark.sql.streaming import StreamingQuery

from barloom.functions.clock import interval_number, interval_start, format_timestamp
from barloom.operators import bar_pages
from barloom.operators.bar_pages import PAGE_LINEAGE_COLUMNS
from barloom.operators.ordering import last_per_key
from barloom.operators.trades import (
    bar_measures,
    filter_valid_trades,
    with_trade_fields,
)
from barloom.session import cached, run_concurrently, resolve_output_dir
from barloom.sources.journal import JournalledTable
from barloom.sources.logs import HourlyLog, read_log
from barloom.sources.quarantine import quarantine
from barloom.sources.schemas import AMOUNTS, FEED_SCHEMAS
from barloom.sources.tables import TableSpec, create_empty_dataframe
from barloom.sources.warehouse import open_table
from barloom.streaming.delivery import (
    FILES_PER_BATCH,
    await_termination,
    for_each_batch,
    read_feed_stream,
)

MINUTE_TABLE = "live_minute_bars"
LATE_TABLE = "late_trades"
DAY_TABLE = "live_day_bars"
TRADE_TABLE = "live_trades"
OPEN_TABLE = "open_intervals"
OPEN_INTERVALS_SPEC = TableSpec({"conclusion_time": "string"}, key=("conclusion_time",))

# Partitioned by year, so merging recent bars rewrites only recent partitions.
DAY_BARS_SPEC = TableSpec(
    {
        **dict.fromkeys(("year", "market_type", "stock_code", "dt"), "string"),
        "page_id": "bigint",
        "position": "int",
        **dict.fromkeys(AMOUNTS, "bigint"),
    },
    key=("stock_code", "market_type", "dt"),
    partition_by=("year",),
)


def _parse_trade_messages(ticks: DataFrame) -> DataFrame:
    return with_trade_fields(ticks, "received_at").drop("sell")


class MinuteBarAggregator:
    """Stores incoming trades and builds each interval's bars once its allowed lateness has elapsed.

    Lateness depends only on a trade's event time and arrival time, never on batch boundaries. If the feed preserves
    arrival order, each bar is written once. An on-time trade delivered after its bar was written appends a
    corrected version of that bar, so every trade ends up in either a bar or the late trades table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        minutes: int = 5,
        late_after_minutes: int = 10,
    ):
        self._seconds = minutes * 60
        self._allowance = expr(f"INTERVAL {late_after_minutes} MINUTES")
        trades = filter_valid_trades(
            _parse_trade_messages(create_empty_dataframe(spark, FEED_SCHEMAS["ticks"]))
        )
        self._in_time = HourlyLog(
            spark, output_dir, TRADE_TABLE, trades.schema, ["tick_id"], "ts"
        )
        self._late = HourlyLog(
            spark, output_dir, LATE_TABLE, trades.schema, ["tick_id"], "ts"
        )
        version_key = ["conclusion_time", "stock_code", "trades"]
        self._bars = HourlyLog(
            spark,
            output_dir,
            MINUTE_TABLE,
            self._built(trades).schema,
            version_key,
            "conclusion_time",
        )
        self._open = open_table(spark, output_dir, OPEN_TABLE, OPEN_INTERVALS_SPEC)

    def take(self, ticks: DataFrame) -> None:
        """Store a micro-batch's trades and write bars for the intervals closed by its latest arrival time."""
        is_late = col("received_at") > col("ts") + self._allowance
        with cached(_parse_trade_messages(ticks).distinct()) as messages:
            trades = filter_valid_trades(messages)
            # Collects only one value per time interval.
            intervals = (
                trades.filter(~is_late)
                .select(self._interval(col("ts")))
                .union(self._open.read())
                .distinct()
            )
            pending = [row.conclusion_time for row in intervals.collect()]
            first_open = (
                messages.agg(
                    self._interval(F.max("received_at") - self._allowance)
                ).first()[0]
                or ""
            )
            append_on_time = partial(self._in_time.append, trades.filter(~is_late))
            run_concurrently(
                ticks.sparkSession,
                append_on_time,
                partial(self._late.append_new, trades.filter(is_late)),
            )
        self._close([start for start in pending if start < first_open], pending)

    def finish(self) -> None:
        """Flush the bars of all open intervals at the end of the input."""
        pending = [row.conclusion_time for row in self._open.read().collect()]
        self._close(pending, pending)

    def _close(self, to_close: list[str], pending: list[str]) -> None:
        if to_close:
            trades = self._in_time.read({start[:10] for start in to_close}).filter(
                self._interval(col("ts")).isin(to_close)
            )
            self._bars.append_new(self._built(trades))
        still_open = lit(sorted(set(pending) - set(to_close))).cast("array<string>")
        self._open.replace(
            self._open.spark.tvf.explode(still_open).toDF("conclusion_time")
        )
        self._open.expire_own_loads(keep=1)

    def _interval(self, timestamp: Column) -> Column:
        start = interval_start(interval_number(timestamp, self._seconds), self._seconds)
        return format_timestamp(start).alias("conclusion_time")

    def _built(self, trades: DataFrame) -> DataFrame:
        grouped = (
            trades.drop("received_at")
            .distinct()
            .groupBy("stock_code", self._interval(col("ts")))
        )
        return grouped.agg(*bar_measures(), count("*").alias("trades"))


def start_minute_bars(
    ticks: DataFrame,
    output_dir: str,
    minutes: int = 5,
    late_after_minutes: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Append each bar when its interval closes, and route late trades to a separate table."""
    aggregator = MinuteBarAggregator(
        ticks.sparkSession, output_dir, minutes, late_after_minutes
    )
    return for_each_batch(ticks, output_dir, MINUTE_TABLE, aggregator.take, every)


def read_minute_bars(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the completed bars, keeping the version of each with the most trades."""
    return last_per_key(
        read_log(spark, output_dir, MINUTE_TABLE),
        ["stock_code", "conclusion_time"],
        ["trades"],
    )


def stream_minute_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    minutes: int = 5,
    late_after_minutes: int = 10,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate live trades into minute bars, publishing each bar once and flushing open intervals at the end."""
    output_dir = resolve_output_dir(spark, output_dir)
    ticks = read_feed_stream(spark, data_dir, "ticks", files_per_batch)
    await_termination(
        start_minute_bars(ticks, output_dir, minutes, late_after_minutes, every)
    )
    if not every:
        MinuteBarAggregator(spark, output_dir, minutes, late_after_minutes).finish()
    return read_minute_bars(spark, output_dir)


def open_day_table(spark: SparkSession, output_dir: str) -> JournalledTable:
    """Open the live day bar table. Each bar records its source page, so an older page never overwrites it."""
    keep_latest = partial(
        last_per_key, key=DAY_BARS_SPEC.key, arrival=bar_pages.ARRIVAL_ORDER
    )
    return JournalledTable(
        open_table(spark, output_dir, DAY_TABLE, DAY_BARS_SPEC), keep_latest
    )


def start_bar_upsert(
    pages: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the valid bars from each micro-batch of day pages and quarantine the invalid ones."""
    table = open_day_table(pages.sparkSession, output_dir)

    def process_batch(batch: DataFrame) -> None:
        with cached(
            bar_pages.clean_bars(bar_pages.explode_bars(batch))
        ) as cleaned_bars:
            quarantine(
                bar_pages.select_rejected_bars(cleaned_bars), output_dir, DAY_TABLE
            )
            valid_bars = bar_pages.select_valid_bars(cleaned_bars).withColumnRenamed(
                "bar_time", "dt"
            )
            table.upsert(
                valid_bars.withColumn("year", substring("dt", 1, 4)).select(
                    *DAY_BARS_SPEC.columns
                )
            )

    day_pages = bar_pages.filter_pages(pages, "day").select(
        *PAGE_LINEAGE_COLUMNS, "bars"
    )
    return for_each_batch(day_pages, output_dir, DAY_TABLE, process_batch, every)


def stream_bar_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally upsert bar pages into the day bar table as they arrive."""
    output_dir = resolve_output_dir(spark, output_dir)
    await_termination(
        start_bar_upsert(
            read_feed_stream(spark, data_dir, "bar_pages", files_per_batch),
            output_dir,
            every,
        )
    )
    table = open_day_table(spark, output_dir)
    table.fold()
    return table.read().drop("year", "position")
