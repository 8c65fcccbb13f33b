"""Jobs that query, validate and maintain the mixed-market table of stored day bars."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from barloom.functions.choices import optional_isin, in_range
from barloom.functions.markets import target_of
from barloom.functions.text import nonzero_magnitude
from barloom.operators import bar_pages, history
from barloom.operators.recency import get_latest_bars, renumber_market
from barloom.plans.bar_store import BarStore, with_default_lineage
from barloom.session import checkpoint_dataframe, run_concurrently, resolve_output_dir
from barloom.sources.landed import Feed, read_feed, read_feeds
from barloom.sources.quarantine import quarantine
from barloom.sources.schemas import AMOUNTS, OHLCV
from barloom.sources.tables import TableSpec
from barloom.sources.warehouse import DAY_BARS, open_table

DAY_LAYOUT = DAY_BARS.shown
RENUMBERED_TABLE = "day_bars_renumbered"
RENUMBERED_LAYOUT = TableSpec(
    {**DAY_LAYOUT.columns, "changed": "boolean"},
    DAY_LAYOUT.key,
    partition_by=("target",),
)
REPAIRED_BARS = replace(DAY_BARS, table_name="day_bars_repaired")


def ohlcv_history(
    spark: SparkSession,
    data_dir: str,
    base_dt: str = "20200424",
    codes: Sequence[str] = (),
) -> DataFrame:
    """Return each stock code's OHLCV history up to ``base_dt``, numbered from the latest bar."""
    return history.get_history_until(
        read_feed(spark, data_dir, "day_bars"), base_dt, codes
    )


def ohlcv_value_as_of(
    spark: SparkSession,
    data_dir: str,
    base_dts: Sequence[str] = ("20200424", "20200730", "20210101"),
    field_names: Sequence[str] = (*history.FIELD_COLUMNS, "amount"),
    codes: Sequence[str] = (),
) -> DataFrame:
    """Look up fields for some or all instruments as of the given dates. Unknown field names return nulls."""
    feeds = read_feeds(spark, data_dir, "instruments", "day_bars")
    instruments, day_bars = (
        feed.filter(optional_isin("stock_code", codes)) for feed in feeds
    )
    return history.get_values_as_of(
        instruments.select("stock_code"), day_bars, base_dts, field_names
    )


def latest_bars_per_code(
    spark: SparkSession, data_dir: str, cap: int = 60
) -> DataFrame:
    """Return the latest ``cap`` day bars per stock code, or all bars if ``cap`` is 0."""
    bars = history.deduplicate_bars(read_feed(spark, data_dir, "day_bars"), *OHLCV)
    return get_latest_bars(bars, cap).select(*history.DAY_BAR_KEY, "recency", *OHLCV)


def week_bars_from_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored day bars into Monday-to-Sunday weeks."""
    return history.resample_bars(read_feed(spark, data_dir, "day_bars"), "week")


def month_bars_from_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored day bars into calendar months."""
    return history.resample_bars(read_feed(spark, data_dir, "day_bars"), "month")


def bar_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate the per-market table constraints. Type mismatches or nulls fail the job."""
    day_bars = Feed.find(spark, data_dir, "day_bars").read_as_stored()
    routed = day_bars.withColumn("target", lit(""))
    DAY_LAYOUT.check_types(routed)
    DAY_LAYOUT.check_not_null(routed)
    return history.count_constraint_violations(day_bars)


def split_day_bars_by_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: Sequence[str] = ("0", "10"),
    until_dt: str = "20200730",
) -> DataFrame:
    """Copy the mixed-market history up to ``until_dt`` into the per-market tables.

    Existing bars are left unchanged, so the job is idempotent. Returns the tables' contents up to
    ``until_dt``, with recency ranks recomputed as of that date.
    """
    predicate = col("market_type").isin(*markets) & (col("dt") <= until_dt)
    store = BarStore(spark, resolve_output_dir(spark, output_dir), DAY_BARS)
    store.load(
        with_default_lineage(read_feed(spark, data_dir, "day_bars").filter(predicate))
    )
    return store.read(predicate)


def renumber_one_market(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, market: str = "0"
) -> DataFrame:
    """Recompute one market's recency ranks in a stored copy of the mixed-market table and flag changed rows.

    The first run creates the copy. Later runs overwrite only the given market's partition.
    """
    table = open_table(
        spark,
        resolve_output_dir(spark, output_dir),
        RENUMBERED_TABLE,
        RENUMBERED_LAYOUT,
    )
    if table.exists():
        bars = table.read().filter(col("target") == target_of(lit(market)))
    else:
        bars = (
            read_feed(spark, data_dir, "day_bars")
            .distinct()
            .withColumn("target", target_of("market_type"))
        )
    table.replace(renumber_market(bars, market))
    changed = col("changed") & (col("market_type") == market)
    return table.read().select(
        *history.DAY_BAR_KEY, "market_type", "day_num", changed.alias("changed")
    )


def missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading days missing from each stock code's history so they can be refetched."""
    return history.find_gaps(read_feed(spark, data_dir, "day_bars"))


def backfill_day_gaps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    base_dt: str | None = None,
    end_dt: str | None = None,
    codes: Sequence[str] = (),
) -> DataFrame:
    """Backfill missing days in a stored copy of the day history from landed pages and report each outcome.

    The outcome is ``filled``, ``rejected`` (only invalid bars landed) or ``not_landed``. Covers missing days from
    ``base_dt`` back to ``end_dt``. Stored bars are never overwritten, so backfills from other runs are preserved.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    code_filter = optional_isin("stock_code", codes)
    history_feed = Feed.find(spark, data_dir, "day_bars")
    store = BarStore(spark, output_dir, REPAIRED_BARS)
    missing_days = checkpoint_dataframe(
        history.find_missing_days(history_feed.read()).filter(
            code_filter & in_range("dt", end_dt, base_dt)
        )
    )
    pages = bar_pages.filter_pages(
        read_feed(spark, data_dir, "bar_pages"), "day"
    ).filter(code_filter)
    candidates = checkpoint_dataframe(bar_pages.get_bars_for_days(missing_days, pages))
    run_concurrently(
        spark,
        partial(
            store.load,
            bar_pages.select_valid_bars(candidates),
            history_feed,
            revise=False,
        ),
        partial(
            quarantine,
            bar_pages.select_rejected_bars(candidates),
            output_dir,
            REPAIRED_BARS.table_name,
        ),
    )

    filled = store.read(code_filter, "page_id").filter(col("page_id").isNotNull())
    landed = candidates.select(
        *history.DAY_BAR_KEY, lit(True).alias("landed")
    ).distinct()
    outcome = (
        when(col("page_id").isNotNull(), "filled")
        .when(col("landed"), "rejected")
        .otherwise("not_landed")
    )
    return (
        missing_days.select(*history.DAY_BAR_KEY)
        .join(filled, history.DAY_BAR_KEY, "left")
        .join(landed, history.DAY_BAR_KEY, "left")
        .select(
            *history.DAY_BAR_KEY,
            outcome.alias("outcome"),
            "page_id",
            "stock_name",
            "market_type",
            "day_num",
            *AMOUNTS
        )
    )


def back_adjust_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust the history of codes whose newly landed closes differ from stored ones, e.g. after a stock split."""
    pages, day_bars = read_feeds(spark, data_dir, "bar_pages", "day_bars")
    latest_closes = bar_pages.get_latest_day_values(
        pages, {"fresh_close": nonzero_magnitude("close_price")}
    )
    return history.back_adjust(day_bars, latest_closes)
