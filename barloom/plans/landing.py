"""Jobs that ingest bars and audit the broker's responses to bar requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from barloom.functions.choices import optional_isin
from barloom.functions.text import text
from barloom.operators import bar_pages, universe
from barloom.operators.decoding import decode_status
from barloom.operators.history import PERIODS
from barloom.operators.joins import join_summary
from barloom.operators.upsert import build_change_log, compare_periods
from barloom.session import checkpoint_dataframe, resolve_output_dir
from barloom.sources.bar_files import (
    CORRUPT_RECORD_COLUMN,
    read_bar_files,
    write_bar_files,
)
from barloom.sources.database import read_database_table
from barloom.sources.folders import Folder
from barloom.sources.landed import Feed, read_feed, read_feeds
from barloom.sources.loads import publishing
from barloom.sources.quarantine import quarantine
from barloom.sources.reports import write_csv_report
from barloom.sources.schemas import BAR_FIELDS, FEED_SCHEMAS, OHLCV


def land_database_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "stock_day_info",
    feed: str = "day_bars",
    split_by: str = "day_num",
    connections: int = 8,
) -> DataFrame:
    """Copy a table from the configured external database to a feed in ``data_dir``. The feed must not exist yet."""
    target_feed = Feed.find(spark, data_dir, feed)
    schema = DataType.fromDDL(FEED_SCHEMAS[feed])
    rows = read_database_table(spark, table, split_by, connections)
    typed_rows = rows.select(
        *(col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )
    typed_rows.write.parquet(target_feed.folder.path)
    return target_feed.read()


def export_bar_files(pages: DataFrame, output_dir: str) -> str:
    """Write the pages' raw bars as text landing files and return the directory path."""
    with publishing(
        Folder(pages.sparkSession, output_dir) / "bar_files"
    ) as landing_dir:
        write_bar_files(
            bar_pages.explode_bars(bar_pages.deduplicate_pages(pages)), landing_dir.path
        )
    return landing_dir.path


def assemble_bar_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read a directory of bar files, quarantine corrupt records and restore the order of paginated responses."""
    lines = checkpoint_dataframe(read_bar_files(spark, data_dir))
    is_parsed = col(CORRUPT_RECORD_COLUMN).isNull()
    quarantine(
        lines.filter(~is_parsed).select(CORRUPT_RECORD_COLUMN),
        resolve_output_dir(spark, output_dir),
        "bar_files",
    )
    fields = [text(name).alias(name) for name in ("stock_code", *BAR_FIELDS)]
    bars = bar_pages.with_arrival_number(
        lines.filter(is_parsed).fillna({"bar_kind": ""})
    )
    return bars.select("request_id", "arrival_no", "page_id", "bar_kind", *fields)


def request_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request's pages for completeness to identify the requests that need a retry."""
    return bar_pages.get_request_outcomes(read_feed(spark, data_dir, "bar_pages"))


def bar_reject_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List and quarantine every invalid field in the landed bars, with its raw value."""
    invalid_fields = checkpoint_dataframe(
        bar_pages.find_invalid_fields(read_feed(spark, data_dir, "bar_pages"))
    )
    quarantine(invalid_fields, resolve_output_dir(spark, output_dir), "bar_fields")
    return invalid_fields


def decode_status_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode each page's status code. Pages with no match in the ``code_book`` lookup table are also quarantined."""
    pages, code_book = read_feeds(spark, data_dir, "bar_pages", "code_book")
    statuses = pages.select("page_id", "request_id", "status_code")
    unknown_statuses = (
        decode_status(statuses, code_book)
        .filter(~col("known"))
        .select(*statuses.columns)
    )
    quarantine(
        unknown_statuses, resolve_output_dir(spark, output_dir), "unknown_status"
    )
    return decode_status(statuses.distinct(), code_book)


def collection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion progress: bar counts per code, and collected versus listed codes per market."""
    pages, code_lists = read_feeds(spark, data_dir, "bar_pages", "code_lists")
    return bar_pages.summarise_collection_by_code(
        pages, universe.count_list_entries(code_lists)
    )


def day_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest summary for each requested code, with its stock name and ordinal in the market's code list."""
    output_dir = resolve_output_dir(spark, output_dir)
    pages, code_lists, instruments = read_feeds(
        spark, data_dir, "bar_pages", "code_lists", "instruments"
    )
    ordinals = universe.HarvestScope().select(
        universe.explode_with_ordinals(code_lists)
    )
    ordinals = ordinals.groupBy(*bar_pages.LISTING_KEY).agg(
        F.min("ordinal").alias("ordinal")
    )
    summaries = join_summary(
        bar_pages.get_latest_summaries(pages), ordinals, bar_pages.LISTING_KEY, "left"
    )
    summaries = checkpoint_dataframe(
        universe.with_stock_names(summaries, instruments, missing="")
    )
    quarantine(bar_pages.select_rejected_bars(summaries), output_dir, "day_summary")
    report = bar_pages.select_valid_bars(summaries).withColumnRenamed("bar_time", "dt")
    report = report.select(
        "request_id", "ordinal", "stock_code", "stock_name", "dt", *OHLCV, "change_rate"
    )
    write_csv_report(
        report, output_dir, "day_summary", report.columns, order=["request_id"]
    )
    return report


def ohlcv_first_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes: Sequence[str] = (),
) -> DataFrame:
    """Return strictly typed daily bars from each selected code's latest first page. Invalid bars are quarantined."""
    pages = read_feed(spark, data_dir, "bar_pages").filter(
        optional_isin(text("stock_code"), codes)
    )
    typed_bars = checkpoint_dataframe(bar_pages.get_first_page_bars(pages))
    quarantine(
        bar_pages.select_rejected_bars(typed_bars),
        resolve_output_dir(spark, output_dir),
        "first_page",
    )
    bars = bar_pages.select_valid_bars(typed_bars).withColumnsRenamed(
        {"position": "row_no", "bar_time": "dt"}
    )
    return bars.select("stock_code", "row_no", "page_id", "dt", *OHLCV)


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily bar upsert, classifying each landed bar as an insert, an update or unchanged."""
    pages, day_bars = read_feeds(spark, data_dir, "bar_pages", "day_bars")
    bars = bar_pages.explode_bars(
        bar_pages.deduplicate_pages(bar_pages.filter_pages(pages, "day"))
    )
    incoming = bar_pages.select_valid_bars(bar_pages.clean_bars(bars))
    return build_change_log(day_bars, incoming.withColumnRenamed("bar_time", "dt"))


def period_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the broker's weekly and monthly bars with the stored daily bars for the same periods."""
    pages, day_bars = read_feeds(spark, data_dir, "bar_pages", "day_bars")
    bars = bar_pages.explode_bars(bar_pages.filter_pages(pages, *PERIODS))
    return compare_periods(
        day_bars, bar_pages.select_valid_bars(bar_pages.clean_bars(bars))
    )
