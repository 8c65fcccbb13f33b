"""Check that Python worker memory stays bounded while a task parses pages. All test pages are synthetic."""

import sys
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from barloom.functions.batches import map_arrow_batches
from barloom.functions.markup import parse_table_layout
from barloom.plans import disclosures
from tests.rows import make_fetched_page, history
from tests.support import assert_rows_equal
from tests.test_pages import (
    make_annual_report_pages,
    table,
    make_viewer_page,
    land_viewer_pages,
)

LONG_PAGES, PAGE_BYTES = 800, 30_000
MAX_MEMORY_BYTES = LONG_PAGES * PAGE_BYTES // 2
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def long_pages(feed_frame, tmp_path):
    """Write the annual reports and many large balance sheets to one file. Each sheet's cash amount is its index."""
    pages = make_annual_report_pages()
    for n in range(LONG_PAGES):
        sheet = table(("과목", "제 1 기", "주석"), ("현금", str(n), "x" * PAGE_BYTES))
        pages.append(
            make_fetched_page(100 + n, "viewer", f"long{n}", make_viewer_page(sheet))
        )
    for feed, rows in {
        "fetched_pages": pages,
        "day_bars": history("007", [10] * 3),
        "snapshot_feed": [],
    }.items():
        feed_frame(feed, rows).coalesce(1).write.parquet(
            str(tmp_path / f"{feed}.parquet")
        )
    return str(tmp_path)


@pytest.fixture
def most_held(monkeypatch, tmp_path):
    """Return a callable that reports peak worker memory in bytes: a batch plus the Python objects built from it."""
    log_path = tmp_path / "held"
    original_arrow_udf = arrow_udf

    def make_profiled_udf(func, return_type):
        def profile_batch(batch):
            # Warm up first so that module imports are excluded from the measurement.
            func(batch[:1])
            tracemalloc.start()
            values = func(batch)
            with log_path.open("a") as log_file:
                print(batch.nbytes + tracemalloc.get_traced_memory()[1], file=log_file)
            tracemalloc.stop()
            return values

        return original_arrow_udf(profile_batch, return_type)

    monkeypatch.setattr(F, "arrow_udf", make_profiled_udf)
    return lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture
def most_copied(monkeypatch, tmp_path):
    """Return a callable that reports the peak bytes a worker allocated for Arrow arrays built from a batch."""
    log_path = tmp_path / "copied"
    original_arrow_udf = arrow_udf

    def make_profiled_udf(func, return_type):
        def profile_batch(batch):
            baseline_bytes = pa.total_allocated_bytes()
            memory_samples = set()
            sys.setprofile(lambda *_: memory_samples.add(pa.total_allocated_bytes()))
            values = func(batch)
            sys.setprofile(None)
            with log_path.open("a") as log_file:
                print(max(memory_samples) - baseline_bytes, file=log_file)
            return values

        return original_arrow_udf(profile_batch, return_type)

    monkeypatch.setattr(F, "arrow_udf", make_profiled_udf)
    return lambda: max(map(int, log_path.read_text().split()))


@pytest.fixture
def settings(spark):
    """Yield the session config and reset the Arrow batch size after the test."""
    yield spark.conf
    spark.conf.unset(BATCH_SETTING)


def test_statement_headings_use_bounded_memory(spark, long_pages, most_held):
    headings_df = disclosures.statement_headings(spark, long_pages).filter(
        "url LIKE 'long%'"
    )
    assert_rows_equal(
        headings_df,
        [
            (f"long{n}", "ok", "재무상태표", "(단위 : 천원)", 2)
            for n in range(LONG_PAGES)
        ],
    )
    assert most_held() < MAX_MEMORY_BYTES


def test_company_year_financials_use_bounded_memory(spark, long_pages, most_held, out):
    financials_df = disclosures.company_year_financials(spark, long_pages, out).select(
        "rcp_no", "equity"
    )
    assert_rows_equal(
        financials_df,
        [("1", 50_000), ("3", 100_000), ("4", -40_000), ("5", 250_000), ("7", 25_000)],
    )
    assert most_held() < MAX_MEMORY_BYTES


def test_fundamentals_panel_uses_bounded_memory(spark, long_pages, most_held, out):
    panel_df = disclosures.daily_fundamentals_panel(spark, long_pages, out).select(
        "dt", "equity"
    )
    assert_rows_equal(
        panel_df, [("20200101", 50_000), ("20200102", 50_000), ("20200103", 100_000)]
    )
    assert most_held() < MAX_MEMORY_BYTES


def test_account_mapping_uses_bounded_memory_and_preserves_source_url(
    spark, long_pages, most_held
):
    cash_df = disclosures.statement_account_mapping(spark, long_pages).filter(
        "account = 'cash'"
    )
    assert_rows_equal(
        cash_df.select("url", "amount_won"),
        [(f"long{n}", n * 1000) for n in range(LONG_PAGES)],
    )
    assert most_held() < MAX_MEMORY_BYTES


def test_company_year_financials_stay_under_two_megabytes_after_larger_batch_udf(
    spark, long_pages, most_held, out
):
    map_arrow_batches(lambda batch: batch, lit("text"), "string")
    financials_df = disclosures.company_year_financials(spark, long_pages, out).select(
        "rcp_no", "equity"
    )
    assert_rows_equal(
        financials_df,
        [("1", 50_000), ("3", 100_000), ("4", -40_000), ("5", 250_000), ("7", 25_000)],
    )
    assert most_held() < 2 << 20


def test_page_batch_size_is_overridden_by_later_udfs_and_session_config(settings):
    parse_table_layout(lit("page"))
    map_arrow_batches(lambda batch: batch, lit("text"), "string")
    assert settings.get(BATCH_SETTING) == str(8 << 20)
    settings.set(BATCH_SETTING, "64m")
    parse_table_layout(lit("page"))
    assert settings.get(BATCH_SETTING) == "64m"


def test_fundamentals_panel_does_not_copy_large_page_batch(
    spark, settings, long_pages, most_copied, out
):
    settings.set(BATCH_SETTING, "64m")
    panel_df = disclosures.daily_fundamentals_panel(spark, long_pages, out).select(
        "dt", "equity"
    )
    assert_rows_equal(
        panel_df, [("20200101", 50_000), ("20200102", 50_000), ("20200103", 100_000)]
    )
    # The cells are as large as the pages and are in memory twice: as chunks and as the concatenated result.
    assert most_copied() < 2.5 * LONG_PAGES * PAGE_BYTES


def test_account_mapping_parses_very_large_pages_one_at_a_time(
    spark, settings, land, most_held
):
    settings.set(BATCH_SETTING, "64m")
    num_pages, padding = 30, "x" * 500_000
    pages = {
        f"long{n}": make_viewer_page(
            table(("과목", "제 1 기"), ("현금", str(n))) + padding
        )
        for n in range(num_pages)
    }
    lines_df = disclosures.statement_account_mapping(
        spark, land_viewer_pages(land, null=None, **pages)
    )
    assert_rows_equal(
        lines_df.select("url", "amount_won"),
        [(f"long{n}", n * 1000) for n in range(num_pages)],
    )
    assert most_held() < 1.5 * num_pages * len(padding)


@pytest.mark.parametrize(("page", "layout"), [(None, None), ("", (None, 0, []))])
def test_parses_batch_of_null_or_empty_pages(spark, page, layout):
    pages_df = spark.createDataFrame([(page,)] * 40, "page string").coalesce(1)
    assert (
        pages_df.select(parse_table_layout(col("page"))).collect() == [(layout,)] * 40
    )
