"""Tests for the ingestion jobs: cleaning, filtering, reruns and failure recovery. Malformed values are synthetic."""

import shutil
from pathlib import Path

import pytest

from barloom.plans import day_history, harvest, landing, listings
from barloom.plans.bar_store import BarStore
from barloom.sources.folders import Folder
from barloom.sources.quarantine import read_quarantine
from barloom.sources.reports import get_latest_report_path
from barloom.sources.retention import list_superseded_paths
from barloom.sources.warehouse import SNAPSHOT_TABLE, open_table
from tests.rows import (
    make_bar,
    make_code_list,
    make_day_bar,
    make_notice,
    page,
    make_snapshot,
)
from tests.support import assert_rows_equal, make_timestamp, read_report_lines


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def stop_before_publishing(monkeypatch):
    """Return a function that makes publishing fail for any load whose path ends with the given suffix."""
    original_mark = Folder.mark

    def inject_failure(path_suffix: str) -> None:
        def mark_or_fail(folder: Folder, name: str) -> None:
            if folder.path.endswith(path_suffix):
                raise SimulatedInterruption
            original_mark(folder, name)

        monkeypatch.setattr(Folder, "mark", mark_or_fail)

    return inject_failure


def count_published_loads(output_dir: str, table_name: str) -> int:
    return len(list(Path(output_dir, "tables", table_name).glob("load=*/_PUBLISHED")))


def test_day_bars_are_capped_cleaned_upserted_and_renumbered(spark, land, out):
    first_page_bars = [
        make_bar("20210310", "-105"),
        make_bar("20210309", "0"),
        make_bar("20210308", "00"),
        make_bar("20210230"),
    ]
    second_page_bars = [
        make_bar("20210305", "1,200"),
        make_bar("20210304", " "),
        make_bar("20210303"),
    ]
    data_dir = land(
        code_lists=[make_code_list(1, "0", "A;B")],
        instruments=[{"stock_code": "A", "stock_name": "fresh"}],
        day_bars=[
            make_day_bar("A", "20210309", 1),
            *[make_day_bar("A", "20200101", -3)] * 2,
        ],
        bar_pages=[
            *[page(1, " A ", first_page_bars)] * 2,
            page(2, "A", second_page_bars, request_id=1),
            page(3, "A", [make_bar("20210310", "+106"), make_bar("20210310", "N/A")]),
            page(4, "B", [make_bar("20210310")]),
        ],
    )
    expected = [
        (1, "20210310", "fresh", 106, 7),
        (2, "20210309", "fresh", 0, 0),
        (3, "20210308", "fresh", 0, 7),
        (4, "20210304", "fresh", 0, 7),
        (5, "20200101", "stored", -3, 10),
    ]
    for _ in range(2):
        stored_df = harvest.harvest_day_bars(spark, data_dir, out, cap=6)
        assert_rows_equal(
            stored_df.select("day_num", "dt", "stock_name", "close_price", "volume"),
            expected,
        )
    assert_rows_equal(
        read_quarantine(spark, out, "stock_day").select(
            "page_id", "reason", "close_price"
        ),
        [
            (1, "bar_time: bad_time", "100"),
            (2, "close_price: not_integer", "1,200"),
            (3, "close_price: not_integer", "N/A"),
        ],
    )


@pytest.mark.parametrize(
    ("scope", "expected"),
    [
        ({}, ["0A", "0B", "8A", "8B"]),
        ({"markets": ["8"]}, ["8A", "8B"]),
        ({"codes": ["A"]}, ["0A", "8A"]),
        ({"markets": ["8", "0"], "start_ordinal": 3}, ["0A", "0B", "8B"]),
    ],
)
def test_filters_by_scope_and_applies_start_ordinal_to_first_market_only(
    spark, land, scope, expected
):
    indexed_listings = enumerate((market, code) for market in "08" for code in "AB")
    pages = [
        page(n, code, [make_bar("20210301")], bar_kind="month", market_type=market)
        for n, (market, code) in indexed_listings
    ]
    data_dir = land(
        code_lists=[make_code_list(1, "0", "A;B;"), make_code_list(2, "8", "A;;B;")],
        bar_pages=pages,
    )
    result_df = harvest.harvest_month_bars(spark, data_dir, **scope)
    assert (
        sorted(row.market_type + row.stock_code for row in result_df.collect())
        == expected
    )


def test_incremental_load_skips_pages_received_on_earlier_days(spark, land):
    received_at_by_dt = {
        "20210201": make_timestamp("23:59:59", day=10),
        "20210301": make_timestamp("00:00", day=11),
    }
    pages = [
        page(
            n, "A", [make_bar(dt)], bar_kind="month", received_at=received_at_by_dt[dt]
        )
        for n, dt in enumerate(received_at_by_dt)
    ]
    data_dir = land(code_lists=[make_code_list(1, "0", "A;")], bar_pages=pages)
    assert_rows_equal(
        harvest.harvest_month_bars(spark, data_dir, received_from="20210311").select(
            "dt"
        ),
        [("20210301",)],
    )


def test_warrant_minute_bars_are_filtered_by_instrument_name(spark, land):
    names = {
        "W1": "한국G188KOSPI200콜",
        "W2": "한국G100KOSPI200콜",
        "W3": "한국G188KOSDAQ150콜",
    }
    data_dir = land(
        code_lists=[make_code_list(1, "3", "W1;W2;W3;W4;")],
        instruments=[
            {"stock_code": code, "stock_name": name} for code, name in names.items()
        ],
        bar_pages=[
            page(
                n,
                f"W{n}",
                [make_bar("20210310090000")],
                bar_kind="min10",
                market_type="3",
            )
            for n in range(1, 5)
        ],
    )
    result_df = harvest.harvest_minute_bars(spark, data_dir, sizes=[10])
    assert_rows_equal(
        result_df.select("bar_minutes", "target", "stock_code"), [(10, "elw", "W1")]
    )


def test_incremental_loads_match_full_load_after_failure_and_retry(
    spark, land, out, stop_before_publishing
):
    code_lists = [make_code_list(1, "0", "A;"), make_code_list(2, "10", "B;")]
    monday_pages = [
        page(
            1, "A", [make_bar("20210301", "1"), make_bar("20210222")], bar_kind="week"
        ),
        page(2, "B", [make_bar("20210301")], bar_kind="week", market_type="10"),
    ]
    tuesday_pages = [
        page(3, "A", [make_bar("20210308"), make_bar("20210301", "2")], bar_kind="week")
    ]
    monday_rows = harvest.harvest_week_bars(
        spark, land(code_lists=code_lists, bar_pages=monday_pages), out
    ).collect()
    stop_before_publishing("tables/stock_week/load=000000002")
    with pytest.raises(SimulatedInterruption):
        harvest.harvest_week_bars(
            spark, land(code_lists=code_lists, bar_pages=tuesday_pages), out
        )
    assert_rows_equal(BarStore(spark, out, harvest.WEEK_BARS).read(), monday_rows)
    assert_rows_equal(
        harvest.harvest_week_bars(
            spark, land(code_lists=code_lists, bar_pages=tuesday_pages), out
        ),
        harvest.harvest_week_bars(
            spark, land(code_lists=code_lists, bar_pages=monday_pages + tuesday_pages)
        ),
    )


def test_reloading_older_batch_does_not_overwrite_newer_data(spark, land, out):
    older_dir, newer_dir = (
        land(
            code_lists=[make_code_list(1, "0", "A;")],
            bar_pages=[page(n, "A", [make_bar("20210301", str(n))], bar_kind="week")],
        )
        for n in (1, 2)
    )
    closes = [
        harvest.harvest_week_bars(spark, data_dir, out).first().close_price
        for data_dir in (older_dir, newer_dir, older_dir)
    ]
    assert closes == [1, 2, 2]


def test_market_split_before_or_after_ingestion_matches_fresh_load(spark, land, out):
    existing_bars = [
        make_day_bar("A", "20200730"),
        make_day_bar("A", "20200731"),
        make_day_bar("F", "20200730", market_type="8"),
    ]
    data_dir = land(
        code_lists=[make_code_list(1, "0", "A;")],
        day_bars=existing_bars,
        bar_pages=[page(1, "A", [make_bar("20200730", "7")])],
    )
    expected = harvest.harvest_day_bars(spark, data_dir).collect()
    assert sorted(row.close_price for row in expected) == [7, 100, 100]
    day_history.split_day_bars_by_market(spark, data_dir, out)
    assert_rows_equal(harvest.harvest_day_bars(spark, data_dir, out), expected)
    day_history.split_day_bars_by_market(spark, data_dir, out)
    assert_rows_equal(BarStore(spark, out, harvest.DAY_BARS).read(), expected)


def test_new_day_rewrites_and_supersedes_only_its_month_partition(spark, land, out):
    existing_bars = [
        make_day_bar("A", dt) for dt in ("", "20210129", "20210226", "20210309")
    ]
    data_dir = land(code_lists=[make_code_list(1, "0", "A;")], day_bars=existing_bars)
    harvest.harvest_day_bars(spark, data_dir, out)
    shutil.copy(
        Path(
            land(bar_pages=[page(1, "A", [make_bar("20210310")])]), "bar_pages.parquet"
        ),
        data_dir,
    )
    numbered_df = harvest.harvest_day_bars(spark, data_dir, out).select("day_num", "dt")
    assert_rows_equal(
        numbered_df, enumerate(["20210310", "20210309", "20210226", "20210129", ""], 1)
    )
    table_dir = Path(out, "tables", "stock_day")
    assert [
        path.name for path in table_dir.glob("load=000000002/target=*/period=*")
    ] == ["period=202103"]
    assert list(list_superseded_paths(spark, out)) == [
        f"{table_dir}/load=000000001/target=kospi/period=202103"
    ]


def test_cap_counts_back_from_base_date_and_end_date_is_lower_bound(spark, land, out):
    month_bars = [make_bar(f"2021{month:02d}01") for month in range(9, 0, -1)]
    data_dir = land(
        code_lists=[make_code_list(1, "0", "A;")],
        bar_pages=[page(1, "A", [*month_bars, make_bar("x")], bar_kind="month")],
    )
    assert_rows_equal(
        harvest.harvest_month_bars(spark, data_dir, base_dt="20210615", cap=1).select(
            "dt"
        ),
        [("20210601",)],
    )
    in_range_df = harvest.harvest_month_bars(
        spark, data_dir, out, base_dt="20210601", end_dt="20210501"
    )
    assert_rows_equal(in_range_df.select("dt"), [("20210601",), ("20210501",)])
    assert_rows_equal(
        read_quarantine(spark, out, "stock_month").select("bar_time"), [("x",)]
    )


def test_renumbering_second_market_preserves_first(spark, land, out):
    data_dir = land(
        day_bars=[
            make_day_bar(market, "20200730", market_type=market, day_num=9)
            for market in ("0", "10", "8")
        ]
    )
    day_history.renumber_one_market(spark, data_dir, out, "0")
    second_run_df = day_history.renumber_one_market(spark, data_dir, out, "10").select(
        "market_type", "day_num", "changed"
    )
    assert_rows_equal(
        second_run_df, [("0", 1, False), ("10", 1, True), ("8", 9, False)]
    )
    written_partitions = Path(
        out, "tables", day_history.RENUMBERED_TABLE, "load=000000002"
    ).glob("target=*")
    assert [path.name for path in written_partitions] == ["target=kosdaq"]


def test_backfills_accumulate_without_overwriting_existing_bars(spark, land, out):
    dates = [f"2021030{day}" for day in range(1, 7)]
    existing_bars = [
        *(make_day_bar("full", dt) for dt in dates),
        make_day_bar("A", dates[0], stock_name="old"),
        make_day_bar("A", dates[5]),
    ]
    landed_bars = [
        make_bar(dates[5], "1"),
        make_bar(dates[4], "5"),
        make_bar(dates[3], "junk"),
        make_bar(dates[1], "2"),
    ]
    data_dir = land(
        day_bars=existing_bars, bar_pages=[page(7, " A", landed_bars, market_type="8")]
    )
    columns = ["dt", "outcome", "stock_name", "day_num", "close_price"]
    newer_df = day_history.backfill_day_gaps(
        spark, data_dir, out, end_dt=dates[3]
    ).select(*columns)
    assert_rows_equal(
        newer_df,
        [(dates[4], "filled", "old", 2, 5), (dates[3], "rejected", None, None, None)],
    )
    older_df = day_history.backfill_day_gaps(
        spark, data_dir, out, base_dt=dates[2], codes=["A"]
    ).select(*columns)
    assert_rows_equal(
        older_df,
        [(dates[2], "not_landed", None, None, None), (dates[1], "filled", "old", 3, 2)],
    )
    repaired_df = (
        BarStore(spark, out, day_history.REPAIRED_BARS)
        .read()
        .filter("stock_code = 'A'")
    )
    assert_rows_equal(
        repaired_df.select("day_num", "close_price"),
        [(1, 100), (2, 5), (3, 2), (4, 100)],
    )
    assert_rows_equal(
        read_quarantine(spark, out, "day_bars_repaired").select("reason"),
        [("close_price: not_integer",)],
    )


def test_lookups_and_snapshots_filter_by_stock_code(spark, land):
    data_dir = land(
        instruments=[{"stock_code": code} for code in "AB"],
        bar_pages=[
            page(n, f" {code}", [make_bar("20210310")]) for n, code in enumerate("AB")
        ],
        snapshot_feed=[make_snapshot(n, f"{code} ") for n, code in enumerate("AB")],
    )
    for job in (
        day_history.ohlcv_value_as_of,
        landing.ohlcv_first_page,
        harvest.harvest_snapshots,
    ):
        assert {
            row.stock_code for row in job(spark, data_dir, codes=["B"]).collect()
        } == {"B"}


def test_traded_plan_is_unfiltered_when_all_notice_codes_are_empty(spark, land):
    data_dir = land(
        code_lists=[make_code_list(1, "0", "A;")],
        executions=[make_notice(1, None, "0", stock_code="")],
    )
    assert (
        listings.harvest_work_list(spark, data_dir)
        .filter("plan_name = 'traded'")
        .count()
        == 1
    )


def test_snapshots_strip_signs_and_keep_latest_valid_row(spark, land, out):
    rows = [
        make_snapshot(1, "A", net_profit="-40", standard_price="-9"),
        make_snapshot(2, "A", capital="1.5"),
        make_snapshot(3, "B", standard_price=""),
        make_snapshot(4, " "),
    ]
    data_dir = land(snapshot_feed=rows)
    columns = ["stock_code", "net_profit", "standard_price", "capital", "dt"]
    assert_rows_equal(
        harvest.harvest_snapshots(spark, data_dir, out).select(*columns),
        [("A", 40, -9, 0, "20210310")],
    )
    assert_rows_equal(
        read_quarantine(spark, out, SNAPSHOT_TABLE).select(
            "row_id", "failing_field", "capital"
        ),
        [(2, "capital", "1.5"), (3, "standard_price", None), (4, "stock_code", None)],
    )
    assert (
        harvest.harvest_snapshots(spark, data_dir, out, batches=1, keep_signs=True)
        .first()
        .net_profit
        == -40
    )


def test_snapshots_resume_from_failed_batch(spark, land, out, stop_before_publishing):
    data_dir = land(
        snapshot_feed=[
            make_snapshot(n, f"C{n}", market_type="8" if n == 5 else "0")
            for n in range(7)
        ]
    )
    options = {"markets": ["0"], "start_row_id": 1, "batches": 3}
    stop_before_publishing(f"tables/{SNAPSHOT_TABLE}/load=000000002")
    with pytest.raises(SimulatedInterruption):
        harvest.harvest_snapshots(spark, data_dir, out, **options)
    stored_df = harvest.harvest_snapshots(spark, data_dir, out, **options)
    assert sorted(row.stock_code for row in stored_df.collect()) == [
        "C1",
        "C2",
        "C3",
        "C4",
        "C6",
    ]
    assert count_published_loads(out, SNAPSHOT_TABLE) == 3


def test_restart_reruns_only_unfinished_job(spark, land, out, stop_before_publishing):
    pages = [
        page(n, "A", [make_bar("20210301")], bar_kind=kind)
        for n, kind in enumerate(["week", "month"])
    ]
    data_dir = land(code_lists=[make_code_list(1, "0", "A;")], bar_pages=pages)
    stop_before_publishing("tables/stock_month/load=000000001")
    with pytest.raises(SimulatedInterruption):
        harvest.run_all_harvests(spark, data_dir, out, ["week", "month"])
    assert_rows_equal(
        harvest.run_all_harvests(spark, data_dir, out, ["month", "week"]),
        [
            ("stock_week_kospi", 1, 1, "20210301"),
            ("stock_month_kospi", 1, 1, "20210301"),
        ],
    )
    assert (
        count_published_loads(out, "stock_week")
        == count_published_loads(out, "stock_month")
        == 1
    )


def test_rejects_unknown_job_before_writing_output(spark, land, out):
    with pytest.raises(ValueError, match="yearly"):
        harvest.run_all_harvests(spark, land(), out, ["day", "yearly"])
    assert not Path(out).exists()


def test_stored_resume_positions_include_completed_markets(spark, land, out):
    data_dir = land(
        code_lists=[make_code_list(1, "0", "A;B;C;"), make_code_list(2, "8", "F;")],
        bar_pages=[
            page(1, "C", [], received_at=make_timestamp("18:00", day=9)),
            page(2, "F", [], market_type="8"),
            page(3, "A", []),
            page(4, "B", [], prev_next="2"),
        ],
    )
    assert_rows_equal(
        listings.harvest_restart_list(spark, data_dir, out),
        [("0", 2, "B", True, 2), ("0", 3, "C", False, 2)],
    )
    assert_rows_equal(
        open_table(spark, out, "resume_positions_day", listings.RESUME_LAYOUT).read(),
        [("0", 2), ("8", 2)],
    )


def test_rerunning_market_split_inserts_only_missing_rows(spark, land, out):
    fund_bar = make_day_bar("F", "20200730", market_type="8")
    data_dir = land(
        day_bars=[
            make_day_bar("A", "20200730"),
            make_day_bar("A", "20200731"),
            fund_bar,
        ]
    )
    day_history.split_day_bars_by_market(spark, data_dir, out)
    stored_df = day_history.split_day_bars_by_market(
        spark, data_dir, out, until_dt="20200731"
    )
    assert_rows_equal(
        stored_df.select("target", "dt", "day_num"),
        [("kospi", "20200731", 1), ("kospi", "20200730", 2)],
    )


def test_constraint_report_raises_on_nulls(spark, land):
    with pytest.raises(ValueError, match="Null volume"):
        day_history.bar_constraint_report(
            spark, land(day_bars=[make_day_bar("A", "20200730", volume=None)])
        )


def test_day_summary_writes_report_and_quarantines_invalid_rows(spark, land, out):
    pages = [
        page(
            1,
            "A",
            [make_bar("20210310", "0", change_rate="-1.5"), make_bar("20210309")],
            bar_kind="summary",
        ),
        page(
            2,
            "A",
            [make_bar("20210310", "abc"), make_bar("20210309")],
            bar_kind="summary",
        ),
    ]
    landing.day_summary_report(
        spark, land(code_lists=[make_code_list(1, "0", ";A;A;")], bar_pages=pages), out
    )
    assert read_report_lines(get_latest_report_path(spark, out, "day_summary"))[1:] == [
        "1,2,A,,20210310,100,100,100,0,7,-1.5"
    ]
    assert_rows_equal(
        read_quarantine(spark, out, "day_summary").select("request_id"), [(2,)]
    )


def test_audits_quarantine_invalid_rows(spark, land, out):
    data_dir = land(
        code_book=[{"book": "status", "code_no": 0, "code_name": "OK"}],
        bar_pages=[
            page(1, "A", [make_bar("20210310", ""), make_bar("x", "-5")]),
            page(2, "A", None, status_code=-999),
        ],
    )
    assert_rows_equal(
        landing.ohlcv_first_page(spark, data_dir, out).select(
            "row_no", "dt", "close_price"
        ),
        [(1, "x", -5)],
    )
    landing.decode_status_codes(spark, data_dir, out)
    landing.bar_reject_report(spark, data_dir, out)
    assert_rows_equal(
        read_quarantine(spark, out, "first_page").select("position"), [(0,)]
    )
    assert_rows_equal(read_quarantine(spark, out, "unknown_status"), [(2, 2, -999)])
    assert_rows_equal(
        read_quarantine(spark, out, "bar_fields"),
        [(1, 2, "bar_time", "A", "bad_time", "x")],
    )
