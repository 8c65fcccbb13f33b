"""Tests for table storage, landing files, the JDBC source and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barloom.plans.landing import (
    assemble_bar_files,
    export_bar_files,
    land_database_table,
)
from barloom.session import CHECKPOINT_SETTING, resolve_output_dir, get_shared_dir
from barloom.sources import database, journal
from barloom.sources.folders import Folder
from barloom.sources.landed import read_feed
from barloom.sources.logs import HourlyLog, read_log
from barloom.sources.quarantine import read_quarantine
from barloom.sources.reports import CSV_OPTIONS
from barloom.sources.tables import (
    ConstraintError,
    TableSpec,
    Table,
    list_superseded_folders,
)
from tests.rows import make_bar, make_day_bar, make_notice, page, tick
from tests.support import assert_rows_equal

TABLE_SPEC = TableSpec(
    {"market": "string", "code": "string", "volume": "bigint"},
    ("market", "code"),
    ("market",),
)


@pytest.fixture
def table(spark, out):
    return Table(spark, out, TABLE_SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), TABLE_SPEC.schema)


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == list(TABLE_SPEC.columns.items())
    assert table.read().isEmpty()


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    table, rows
):
    table.replace(rows(("08", "A", 1), ("10", "B", 2)))
    snapshot_df = table.read()
    table.replace(rows(("10", "C", 3)))
    assert_rows_equal(table.read(), [("08", "A", 1), ("10", "C", 3)])
    assert_rows_equal(snapshot_df, [("08", "A", 1), ("10", "B", 2)])


def test_merge_rewrites_only_affected_partitions(table, rows, out):
    table.replace(rows(("0", "A", 1), ("10", "B", 2)))
    table.merge(rows(("10", "C", 3)), DataFrame.union)
    assert_rows_equal(table.read(), [("0", "A", 1), ("10", "B", 2), ("10", "C", 3)])
    assert [path.name for path in Path(out, "load=000000002").glob("market=*")] == [
        "market=10"
    ]


@pytest.mark.parametrize(
    ("bad", "message"),
    [
        ([("0", "A", 2), ("0", "A", 3)], "Repeated key"),
        ([("0", "A", None)], "Null volume"),
    ],
)
def test_load_that_fails_audit_is_not_committed(table, rows, bad, message):
    table.replace(rows(("0", "A", 1)), audit=True)
    with pytest.raises(ConstraintError, match=message):
        table.replace(rows(*bad), audit=True)
    assert_rows_equal(table.read(), [("0", "A", 1)])


def test_columns_resolve_by_name_and_missing_numeric_columns_default_to_zero(
    spark, table
):
    table.replace(spark.createDataFrame([("A", "0")], "code string, market string"))
    assert_rows_equal(table.read(), [("0", "A", 0)])
    with pytest.raises(ConstraintError, match="code should be string but is int"):
        table.replace(spark.createDataFrame([(1, "0")], "code int, market string"))


def test_writer_expires_only_its_own_superseded_loads(spark, table, rows, out):
    Table(spark, out, TABLE_SPEC).replace(rows(("0", "A", 0)))
    table.replace(rows(("10", "B", 0)))
    for volume in (1, 2, 3):
        table.replace(rows(("0", "A", volume)))
    table.expire_own_loads(keep=2)
    assert sorted(int(path.name[-1]) for path in Path(out).iterdir()) == [1, 2, 4, 5]
    assert_rows_equal(table.read(), [("0", "A", 3), ("10", "B", 0)])
    assert [load.name for load in list_superseded_folders(table.root)] == [
        "load=000000004",
        "load=000000001",
    ]


def test_journalled_upserts_are_visible_immediately_and_rewrite_table_only_on_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr(journal, "ENTRIES_PER_FOLD", 3)
    journalled_table = journal.JournalledTable(
        table,
        lambda df: df.groupBy(*TABLE_SPEC.key).agg(F.max("volume").alias("volume")),
    )
    assert journalled_table.read().isEmpty()
    journalled_table.upsert(rows(("0", "A", 5), ("10", "B", 1)))
    journalled_table.upsert(rows(("0", "A", 2), ("10", "B", 3)))
    assert_rows_equal(journalled_table.read(), [("0", "A", 5), ("10", "B", 3)])
    assert not table.exists()
    for volume in (6, 7):
        journalled_table.upsert(rows(("0", "A", volume)))
    assert_rows_equal(table.read(), [("0", "A", 6), ("10", "B", 3)])
    assert_rows_equal(journalled_table.read(), [("0", "A", 7), ("10", "B", 3)])
    assert journalled_table.versions().count() == 3


def test_journal_expires_old_compacted_entries(table, rows, out, monkeypatch):
    monkeypatch.setattr(journal, "ENTRIES_PER_FOLD", 1)
    journalled_table = journal.JournalledTable(table, DataFrame.distinct)
    for code in "ABCD":
        journalled_table.upsert(rows(("0", code, 1)))
    assert len(list(Path(out, "journal").iterdir())) == journal.RETAINED_COMPACTIONS
    assert journalled_table.read().count() == 4


def test_log_recovers_from_interrupted_append_and_prunes_hour_partitions(
    spark, feed_frame, out, monkeypatch
):
    ticks = feed_frame(
        "ticks", [tick(hour, f"{hour}:00", {}) for hour in (10, 11, 12)]
    ).select("tick_id", "ts")
    log = HourlyLog(spark, out, "ticks", ticks.schema, ["tick_id"], "ts")
    original_move_to = Folder.move_to

    def move_then_fail(folder: Folder, destination: Folder) -> None:
        original_move_to(folder, destination)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_then_fail)
        log.append_new(ticks)
    assert read_log(spark, out, "ticks").count() == 1
    log.append_new(ticks)
    assert_rows_equal(read_log(spark, out, "ticks"), ticks)
    scanned_files = log.missing(ticks.filter("tick_id = 11")).inputFiles()
    assert {Path(path).parts[-3] for path in scanned_files} == {"hour=2021031011"}


@pytest.mark.parametrize(
    ("feed", "file_format", "landed"),
    [
        (
            "ticks",
            "json",
            [
                tick(1, "09:00:00.5", {10: " +5", 15: None}),
                tick(2, "09:01", {}, stock_code=""),
            ],
        ),
        (
            "executions",
            "csv",
            [
                make_notice(1, 'a,"b"\n', "007"),
                make_notice(2, None, " 0 ", stock_code=""),
            ],
        ),
    ],
)
def test_read_feed_supports_json_and_csv(
    spark, feed_frame, tmp_path, feed, file_format, landed
):
    writer = feed_frame(feed, landed).write.options(
        **(CSV_OPTIONS if file_format == "csv" else {})
    )
    writer.save(f"{tmp_path}/{feed}.{file_format}", file_format)
    assert_rows_equal(read_feed(spark, str(tmp_path), feed), feed_frame(feed, landed))


def test_bars_round_trip_through_text_files(spark, feed_frame, out):
    # The malformed close prices are synthetic test data.
    closes = ["1,200", 'q"\r\nq', "\\", " +007 ", None]
    pages = [
        page(9, "A", [make_bar("x", "last")], request_id=1),
        page(1, "A", [make_bar("x", close) for close in closes]),
    ]
    bars = assemble_bar_files(
        spark, export_bar_files(feed_frame("bar_pages", pages * 2), out), out
    )
    assert_rows_equal(
        bars.select("arrival_no", "close_price"),
        enumerate([*closes[:3], "+007", "", "last"], 1),
    )


def test_bar_files_resolve_columns_by_header_and_quarantine_malformed_lines(
    spark, tmp_path, out
):
    # The malformed lines are synthetic test data.
    header = "position,page_id,request_id,stock_code,close_price\n"
    files = {
        "kind=day/a.csv": f'{header}0,9,1,A,"1,200"\nnot a bar\n0,,1,A,5\n',
        "kind=day/b.csv": f'{header}1,3,1,A,"two\nlines"\n0,3,1, A ,+007\n',
        "kind=min5/a.csv": "request_id,page_id,position,close_price\n2,4,0,-5\n",
    }
    for name, content in files.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    bars = assemble_bar_files(spark, str(tmp_path / "files"), out)
    assert_rows_equal(
        bars.select("request_id", "arrival_no", "stock_code", "close_price"),
        [
            (1, 1, "A", "+007"),
            (1, 2, "A", "two\nlines"),
            (1, 3, "A", "1,200"),
            (2, 1, "", "-5"),
        ],
    )
    assert read_quarantine(spark, out, "bar_files").count() == 2


def test_partitioned_jdbc_read_returns_all_rows(spark):
    session = spark.newSession()
    url = "jdbc:derby:memory:bars;create=true"
    source_df = session.range(100).selectExpr(
        "nullif(id, 7) AS DAY_NUM", "concat('가', id % 3) AS NAME"
    )
    source_df.write.jdbc(url, "bars")
    source_df.limit(0).write.jdbc(url, "no_bars")
    with pytest.raises(ValueError, match=database.URL_SETTING):
        database.read_database_table(session, "bars", "DAY_NUM")
    session.conf.set(database.URL_SETTING, url)
    actual_df = database.read_database_table(session, "bars", "DAY_NUM", connections=4)
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() == 4
    assert_rows_equal(actual_df, source_df)
    assert database.read_database_table(session, "no_bars", "DAY_NUM").isEmpty()


def test_jdbc_ingestion_creates_feed_and_refuses_to_overwrite(
    spark, feed_frame, tmp_path
):
    session = spark.newSession()
    url = "jdbc:derby:memory:history;create=true"
    session.conf.set(database.URL_SETTING, url)
    source_df = feed_frame(
        "day_bars",
        [
            make_day_bar("007", "20200102", day_num=1),
            make_day_bar("007", "20200101", -5, day_num=2),
        ],
    )
    downcast_df = source_df.withColumn("volume", col("volume").cast("int"))
    downcast_df.select(
        *(col(name).alias(name.upper()) for name in reversed(source_df.columns))
    ).write.jdbc(url, "history")
    assert_rows_equal(land_database_table(session, str(tmp_path), "history"), source_df)
    with pytest.raises(AnalysisException, match="already exists"):
        land_database_table(session, str(tmp_path), "history")


def test_password_is_read_from_environment_and_hidden_in_repr(spark, monkeypatch):
    # The URL and password are dummy values.
    session = spark.newSession()
    session.conf.set(database.URL_SETTING, "jdbc:none:")
    monkeypatch.setenv(database.PASSWORD_ENV_VAR, "made-up")
    db = database.Database.configured(session)
    assert db.options["password"] == "made-up"
    assert "made-up" not in repr(db)


def test_output_defaults_to_shared_dir(spark):
    assert resolve_output_dir(spark).startswith(spark.conf.get(CHECKPOINT_SETTING))
    assert resolve_output_dir(spark) != resolve_output_dir(spark)


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(cluster_session)
