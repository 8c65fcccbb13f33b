"""Stateful classification of live order notices against the holdings they update.

Each micro-batch writes its classifications before its positions. If the job stops in between, the replayed batch
starts from the same positions, computes the same classifications and appends only the missing ones.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, max_by, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType

from barloom.functions.text import text
from barloom.operators import holdings
from barloom.operators.holdings import POSITION_KEY
from barloom.operators.joins import join_summary, prefilter_by_keys
from barloom.session import cached, resolve_output_dir
from barloom.sources.journal import JournalledTable
from barloom.sources.logs import HourlyLog, read_log
from barloom.sources.quarantine import quarantine
from barloom.sources.tables import TableSpec
from barloom.sources.warehouse import open_table
from barloom.streaming.delivery import (
    FILES_PER_BATCH,
    await_termination,
    for_each_batch,
    read_feed_stream,
)

CLASS_TABLE = "execution_classes"
_CLASS_SCHEMA = "event_id bigint, account_id bigint, stock_code string, event_class string, ts timestamp_ntz"

# The state of each position after its latest notice, hash-partitioned by account.
POSITION_TABLE = "positions"
NUM_ACCOUNT_BUCKETS = 64
POSITION_SPEC = TableSpec(
    {
        "account_group": "int",
        "account_id": "bigint",
        "stock_code": "string",
        "event_id": "bigint",
        "held": "boolean",
        "filling": "boolean",
    },
    key=tuple(POSITION_KEY),
    partition_by=("account_group",),
)


def _account_bucket() -> Column:
    return pmod(F.hash("account_id"), NUM_ACCOUNT_BUCKETS)


def _get_latest_positions(versions: DataFrame) -> DataFrame:
    state_aggs = [max_by(name, "event_id").alias(name) for name in ("held", "filling")]
    latest = versions.groupBy(*POSITION_KEY).agg(
        F.max("event_id").alias("event_id"), *state_aggs
    )
    return latest.withColumn("account_group", _account_bucket())


def open_position_table(spark: SparkSession, output_dir: str) -> JournalledTable:
    return JournalledTable(
        open_table(spark, output_dir, POSITION_TABLE, POSITION_SPEC),
        _get_latest_positions,
    )


def read_batch_positions(
    batch: DataFrame, position_table: JournalledTable
) -> DataFrame:
    """Read the current positions of the batch's accounts, scanning only their partitions."""
    buckets = batch.agg(collect_set(_account_bucket())).first()[0]
    versions = position_table.versions().filter(col("account_group").isin(buckets))
    return _get_latest_positions(
        prefilter_by_keys(versions, batch.select("account_id").distinct())
    )


def read_execution_classes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all notices classified so far."""
    return read_log(spark, output_dir, CLASS_TABLE).drop("ts")


def apply_notices_to_positions(notices: DataFrame, positions: DataFrame) -> DataFrame:
    """Classify notices starting from the stored positions, and add the position state after each notice.

    Each stored holding is replayed as a synthetic opening notice. This reuses the batch operator, including
    its skew handling, which spreads a high-volume account across tasks.
    """
    opening_notices = positions.filter("held").select(
        "event_id",
        *POSITION_KEY,
        lit(holdings.BUY).alias("side"),
        (~col("filling")).alias("done"),
    )
    replayed = holdings.replay_notices(
        notices.unionByName(opening_notices, allowMissingColumns=True), like=notices
    )
    return replayed.filter(col("ts").isNotNull())


def start_execution_classes(
    executions: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each notice's classification and upsert positions, deduplicating by ``event_id``.

    A notice that affects no position is classified regardless of arrival order. One that arrives after a later
    notice for the same position was classified is quarantined under ``execution_classes`` as ``out_of_order``.
    """
    spark = executions.sparkSession
    schema = DataType.fromDDL(_CLASS_SCHEMA)
    class_log = HourlyLog(spark, output_dir, CLASS_TABLE, schema, ["event_id"], "ts")
    position_table = open_position_table(spark, output_dir)
    is_stateful = col("event_class").isNull()
    is_stale = coalesce(col("event_id") <= col("seen"), lit(False))

    def quarantine_out_of_order(stale_notices: DataFrame) -> None:
        if not stale_notices.isEmpty():
            quarantine(
                stale_notices.drop("seen").withColumn("reason", lit("out_of_order")),
                output_dir,
                CLASS_TABLE,
            )

    def process_batch(batch: DataFrame) -> None:
        with ExitStack() as stack:
            notices = stack.enter_context(cached(batch.distinct()))
            positions = read_batch_positions(notices, position_table)
            last_seen = positions.select(*POSITION_KEY, col("event_id").alias("seen"))
            stateful = join_summary(
                notices.filter(is_stateful).drop("event_class"),
                last_seen,
                POSITION_KEY,
                "left",
            )
            quarantine_out_of_order(
                class_log.missing(
                    stack.enter_context(cached(stateful)).filter(is_stale)
                )
            )
            classified = stack.enter_context(
                cached(
                    apply_notices_to_positions(stateful.filter(~is_stale), positions)
                )
            )
            class_log.append_new(
                classified.select(schema.names).union(
                    notices.filter(~is_stateful).select(schema.names)
                )
            )
            position_table.upsert(_get_latest_positions(classified))

    parsed = executions.select(
        "event_id",
        *POSITION_KEY,
        "ts",
        text("side").alias("side"),
        holdings.is_done().alias("done"),
        holdings.stateless_event_class().alias("event_class"),
    )
    return for_each_batch(parsed, output_dir, CLASS_TABLE, process_batch, every)


def stream_execution_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Classify each order notice against the account's holdings, for example as a new buy or a closing sell."""
    output_dir = resolve_output_dir(spark, output_dir)
    await_termination(
        start_execution_classes(
            read_feed_stream(spark, data_dir, "executions", files_per_batch),
            output_dir,
            every,
        )
    )
    return read_execution_classes(spark, output_dir)
