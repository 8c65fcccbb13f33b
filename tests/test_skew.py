"""Check that tasks stay balanced on skewed feeds: duplicates of one row and a hot key each make up a third."""

import json
import time
from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from barloom.plans import day_history, executions, harvest, markets, ticks, warrants
from barloom.sources.schemas import BAR_FIELDS, FEED_SCHEMAS
from barloom.streaming import live_bars, order_notices, tick_feed

NUM_ROWS = 12_000

_TIMESTAMP_EXPR = "TIMESTAMP_NTZ '2021-03-10 09:00:00' + INTERVAL 1 SECOND * (n % 900)"
_DAY_EXPR = "date_format(DATE '2021-03-09' - CAST(n % 200 AS INT), 'yyyyMMdd')"
_BAR_FIELDS_EXPR = ", ".join(
    f"'{name}', {_DAY_EXPR if name == 'bar_time' else 'string(n + 7)'}"
    for name in BAR_FIELDS
)
# Synthetic column values for all feeds, derived from the row number ``n``. Unlisted columns default to n + 1.
COLUMN_EXPRS = {
    "stock_code": "IF(n % 3 < 2, '096530', concat('C', n % 1000))",
    "stock_name": "concat('name', n)",
    "underlying": "'name0'",
    "codes": "concat('096530;C', n % 1000, ';')",
    "dt": _DAY_EXPR,
    "bars": f"array(named_struct({_BAR_FIELDS_EXPR}))",
    "tick_fields": "array(named_struct('fid', 10, 'val', string(n + 1)), named_struct('fid', 15, 'val', '2'))",
    "side": "IF(n % 5 < 3, '+매수', '-매도')",
    "unfilled": "n % 2",
    "bar_kind": "'day'",
    "real_type": "'주식체결'",
    "right_type": "'콜'",
    **dict.fromkeys(("account_id", "request_id"), "IF(n % 3 < 2, 1, n)"),
    **dict.fromkeys(("market_type", "event_kind"), "'0'"),
    **dict.fromkeys(("ts", "received_at"), _TIMESTAMP_EXPR),
    **dict.fromkeys(("polled_at", "series_date"), "DATE '2021-03-10'"),
    "themes": "NULL",
}

JOBS = [
    harvest.harvest_day_bars,
    day_history.back_adjust_history,
    markets.snapshot_change_history,
    ticks.tick_running_totals,
    ticks.tick_capture_audit,
    warrants.warrant_change_ranking,
    warrants.warrant_moneyness,
    day_history.backfill_day_gaps,
    executions.execution_holdings,
    executions.execution_slippage,
    tick_feed.stream_price_trigger,
    live_bars.stream_minute_bars,
    order_notices.stream_execution_classes,
]


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("lopsided")
    skewed_ids = spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id) AS n"
    )
    lookup_ids = (
        spark.range(1000, numPartitions=1).filter("id = 0 OR id % 3 = 2").toDF("n")
    )
    ids_by_feed = {
        "day_bars": skewed_ids.filter("n < 600 OR n % 3 = 2").selectExpr(
            "IF(n % 3 = 2, n % 3000, 0) AS n"
        ),
        **dict.fromkeys(
            ("bar_pages", "snapshot_feed", "warrant_feed", "ticks", "executions"),
            skewed_ids,
        ),
        **dict.fromkeys(("instruments", "code_lists", "series_feed"), lookup_ids),
    }
    for feed, ids in ids_by_feed.items():
        schema = DataType.fromDDL(FEED_SCHEMAS[feed])
        columns = [
            expr(COLUMN_EXPRS.get(field.name, "n + 1"))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
        ids.select(*columns).write.parquet(str(data_dir / f"{feed}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def miniature(spark):
    """Return a session with automatic broadcasts disabled and AQE skew thresholds scaled down to the test data."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def capture_spark_events(spark, action, event_type: str) -> list[dict]:
    """Run the action and return its events of the given type from the Spark event log."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "local-*"
    )

    def sync_event_log() -> int:
        marker = f"mark-{time.monotonic_ns()}"
        spark.sparkContext.setJobDescription(marker)
        spark.range(1, numPartitions=1).write.format("noop").mode("append").save()
        while (offset := log_path.read_bytes().find(marker.encode())) < 0:
            time.sleep(0.05)
        return offset

    start = sync_event_log()
    action()
    end = sync_event_log()
    return [
        json.loads(line)
        for line in log_path.read_bytes()[start:end].splitlines()
        if event_type.encode() in line[:50]
    ]


def rows_shuffled_per_task(spark, action) -> list[int]:
    metrics = [
        event.get("Task Metrics")
        for event in capture_spark_events(spark, action, "SparkListenerTaskEnd")
    ]
    return [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in metrics if task
    ]


def test_shuffle_metrics_detect_skew_in_window_over_hot_key(miniature, lopsided):
    numbered_df = miniature.read.parquet(f"{lopsided}/ticks.parquet").selectExpr(
        "row_number() OVER (PARTITION BY stock_code ORDER BY tick_id)"
    )
    assert max(rows_shuffled_per_task(miniature, numbered_df.collect)) > NUM_ROWS / 3


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffle_read_per_task_is_bounded_on_skewed_input(miniature, lopsided, job):
    rows_per_task = rows_shuffled_per_task(
        miniature, lambda: job(miniature, lopsided).toArrow()
    )
    assert 0 < max(rows_per_task) < NUM_ROWS / 5


@pytest.mark.parametrize(
    ("job", "feeds"),
    [(ticks.tick_running_totals, 1), (executions.execution_slippage, 2)],
)
def test_hot_key_splitting_scans_each_feed_once(miniature, lopsided, job, feeds):
    stages = capture_spark_events(
        miniature,
        lambda: job(miniature, lopsided).toArrow(),
        "SparkListenerStageCompleted",
    )
    assert (
        sum(
            rdd["Name"] == "FileScanRDD"
            for stage in stages
            for rdd in stage["Stage Info"]["RDD Info"]
        )
        == feeds
    )
