"""Harvest (ingestion) jobs that clean landed bar pages and snapshots and upsert them into the warehouse.

Every load is atomic and idempotent, so an interrupted job can safely be rerun.

The bar jobs share their options. ``markets``, ``codes`` and ``start_ordinal`` filter the market code lists,
``cap`` is the maximum number of bars per request (0 for no limit), and ``received_from`` (yyyyMMdd) skips pages
received on earlier days, so that daily loads are incremental. ``base_dt`` and ``end_dt`` are the latest and the
earliest bar dates to load, respectively; the cap counts from the base date.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit

from barloom.functions.choices import optional_isin, in_range
from barloom.functions.text import trimmed
from barloom.operators import bar_pages
from barloom.operators.ordering import last_per_key
from barloom.operators.snapshots import clean_snapshots
from barloom.operators.universe import (
    HarvestScope,
    WarrantNameFilter,
    select_codes_to_harvest,
)
from barloom.plans.bar_store import BarStore
from barloom.session import cached, run_concurrently, resolve_output_dir
from barloom.sources.landed import Feed, read_feed, read_feeds
from barloom.sources.progress import RunProgress
from barloom.sources.quarantine import quarantine
from barloom.sources.schemas import MINUTE_INTERVALS
from barloom.sources.warehouse import (
    DAY_BARS,
    MONTH_BARS,
    SNAPSHOT_SPEC,
    SNAPSHOT_TABLE,
    WEEK_BARS,
    BarFamily,
    minute_family,
    open_table,
)

# Name prefixes (issuer and series) of the index warrants whose bars are loaded.
DAY_WARRANTS = WarrantNameFilter(("한국G1", "한국FP"))
MINUTE_WARRANTS = WarrantNameFilter(("한국G166", "한국G188", "한국G194"))


def load_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    family: BarFamily,
    scope: HarvestScope,
    cap: int,
    warrant_names: WarrantNameFilter | None = None,
    history: Feed | None = None,
) -> DataFrame:
    """Load one bar family and return its stored rows with recomputed row numbers.

    The first ``cap`` bars of each request for a listed code are cleaned, and invalid bars are quarantined. Valid
    bars overwrite stored versions that arrived earlier, and each affected period is validated and published.
    """
    pages, code_lists, instruments = read_feeds(
        spark, data_dir, "bar_pages", "code_lists", "instruments"
    )
    selected_codes = select_codes_to_harvest(
        code_lists, instruments, scope, warrant_names
    )
    pages = bar_pages.select_pages_to_load(
        bar_pages.filter_pages(scope.covered(pages), family.bar_kind),
        selected_codes,
        cap,
    )
    store = BarStore(spark, output_dir, family)
    with cached(
        bar_pages.clean_bars(bar_pages.explode_bars(pages), family.intraday)
    ) as cleaned_bars:
        run_concurrently(
            spark,
            partial(
                store.load,
                bar_pages.select_valid_bars(cleaned_bars).withColumnRenamed(
                    "bar_time", family.time
                ),
                history,
            ),
            partial(
                quarantine,
                bar_pages.select_rejected_bars(cleaned_bars),
                output_dir,
                family.table_name,
            ),
        )
    return store.read()


def harvest_day_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: Sequence[str] = (),
    codes: Sequence[str] = (),
    cap: int = 60,
    start_ordinal: int = 1,
    received_from: str | None = None,
    base_dt: str | None = None,
    end_dt: str | None = None,
) -> DataFrame:
    """Upsert the latest daily bars of every listed code into the per-market daily tables.

    Bars missing from those tables are backfilled unchanged from the combined ``day_bars`` table, if it exists.
    """
    history = Feed.find(spark, data_dir, "day_bars")
    scope = HarvestScope(markets, codes, start_ordinal, received_from, base_dt, end_dt)
    return load_bars(
        spark,
        data_dir,
        resolve_output_dir(spark, output_dir),
        DAY_BARS,
        scope,
        cap,
        DAY_WARRANTS,
        history,
    )


def harvest_minute_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: Sequence[str] = (),
    codes: Sequence[str] = (),
    cap: int = 78,
    start_ordinal: int = 1,
    received_from: str | None = None,
    base_dt: str | None = None,
    end_dt: str | None = None,
    sizes: Sequence[int] = MINUTE_INTERVALS,
) -> DataFrame:
    """Upsert the latest minute bars of every listed code into tables per bar interval and market.

    The default cap is one trading session of five-minute bars.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    scope = HarvestScope(markets, codes, start_ordinal, received_from, base_dt, end_dt)

    def load_interval(minutes: int) -> DataFrame:
        stored = load_bars(
            spark,
            data_dir,
            output_dir,
            minute_family(minutes),
            scope,
            cap,
            MINUTE_WARRANTS,
        )
        return stored.select(lit(minutes).alias("bar_minutes"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(load_interval, size) for size in set(sizes))),
    )


def harvest_week_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: Sequence[str] = (),
    codes: Sequence[str] = (),
    cap: int = 0,
    start_ordinal: int = 1,
    received_from: str | None = None,
    base_dt: str | None = None,
    end_dt: str | None = None,
) -> DataFrame:
    """Upsert the weekly bars of every listed code into per-market tables. Loads the full history by default."""
    scope = HarvestScope(markets, codes, start_ordinal, received_from, base_dt, end_dt)
    return load_bars(
        spark, data_dir, resolve_output_dir(spark, output_dir), WEEK_BARS, scope, cap
    )


def harvest_month_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: Sequence[str] = (),
    codes: Sequence[str] = (),
    cap: int = 0,
    start_ordinal: int = 1,
    received_from: str | None = None,
    base_dt: str | None = None,
    end_dt: str | None = None,
) -> DataFrame:
    """Upsert the monthly bars of every listed code into per-market tables. Loads the full history by default."""
    scope = HarvestScope(markets, codes, start_ordinal, received_from, base_dt, end_dt)
    return load_bars(
        spark, data_dir, resolve_output_dir(spark, output_dir), MONTH_BARS, scope, cap
    )


def harvest_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: Sequence[str] = (),
    codes: Sequence[str] = (),
    start_row_id: int | None = None,
    batches: int = 2,
    keep_signs: bool = False,
) -> DataFrame:
    """Upsert the latest valid fundamentals snapshot for each stock code.

    The feed is split into ``batches`` row ID ranges, starting at ``start_row_id``. Each completed batch is
    recorded, so a restart resumes from the first incomplete one.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    table = open_table(spark, output_dir, SNAPSHOT_TABLE, SNAPSHOT_SPEC)
    in_scope = (
        optional_isin("market_type", markets)
        & optional_isin(trimmed("stock_code"), codes)
        & in_range("row_id", start_row_id)
    )
    raw_snapshots = read_feed(spark, data_dir, "snapshot_feed").filter(in_scope)
    cleaned_snapshots = clean_snapshots(raw_snapshots, keep_signs)
    is_invalid = col("failing_field").isNotNull()

    def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = stored.withColumn("fresh", lit(False)).unionByName(
            incoming.withColumn("fresh", lit(True))
        )
        return last_per_key(combined, ["stock_code"], ["row_id", "fresh"])

    def load_batch(first_id: int, last_id: int) -> None:
        with cached(
            cleaned_snapshots.filter(col("row_id").between(first_id, last_id))
        ) as batch:
            rejects = batch.filter(is_invalid).select(
                "row_id", "received_at", "market_type", "failing_field", "raw.*"
            )
            run_concurrently(
                spark,
                partial(
                    table.merge,
                    batch.filter(~is_invalid).select(*SNAPSHOT_SPEC.columns),
                    merge_latest,
                ),
                partial(quarantine, rejects, output_dir, SNAPSHOT_TABLE),
            )

    fingerprints = _get_feed_fingerprints(spark, data_dir, ["snapshot_feed"])
    progress = RunProgress(
        spark, output_dir, fingerprints, [*markets], [*codes], keep_signs
    )
    for first_id, last_id in _split_id_ranges(raw_snapshots, batches):
        progress.run_once(
            f"rows-{first_id}-{last_id}", partial(load_batch, first_id, last_id)
        )
    return table.read().drop("row_id")


def _split_id_ranges(df: DataFrame, num_ranges: int) -> list[tuple[int, int]]:
    min_id, max_id = df.agg(F.min("row_id"), F.max("row_id")).first()
    if min_id is None:
        return []
    boundaries = sorted(
        {
            min_id + (max_id + 1 - min_id) * i // num_ranges
            for i in range(num_ranges + 1)
        }
    )
    return [(start, end - 1) for start, end in pairwise(boundaries)]


def _get_feed_fingerprints(
    spark: SparkSession, data_dir: str, feeds: Sequence[str]
) -> list[str]:
    return [Feed.find(spark, data_dir, feed).folder.fingerprint() for feed in feeds]


_BAR_FEEDS = ("bar_pages", "code_lists", "instruments")

# Maps each job name to its function and the input feeds that require a rerun when they change.
HARVESTS = {
    "day": (harvest_day_bars, (*_BAR_FEEDS, "day_bars")),
    "minute": (harvest_minute_bars, _BAR_FEEDS),
    "week": (harvest_week_bars, _BAR_FEEDS),
    "month": (harvest_month_bars, _BAR_FEEDS),
    "snapshots": (harvest_snapshots, ("snapshot_feed",)),
}


def run_all_harvests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jobs: Sequence[str] = tuple(HARVESTS),
) -> DataFrame:
    """Run the selected harvest jobs against one warehouse and return a summary of each table.

    The jobs write to separate tables, so they run concurrently. A completed job is recorded, and skipped on
    restart unless its input has changed.
    """
    unknown_jobs = sorted(set(jobs) - set(HARVESTS))
    if unknown_jobs:
        raise ValueError(f"Unknown jobs {unknown_jobs}; choose from {list(HARVESTS)}.")
    output_dir = resolve_output_dir(spark, output_dir)

    def run_job(name: str) -> None:
        job, feeds = HARVESTS[name]
        progress = RunProgress(
            spark, output_dir, _get_feed_fingerprints(spark, data_dir, feeds)
        )
        progress.run_once(name, partial(job, spark, data_dir, output_dir))

    run_concurrently(spark, *(partial(run_job, name) for name in dict.fromkeys(jobs)))
    return warehouse_contents(spark, output_dir)


def warehouse_contents(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the row count, distinct code count and latest date or time of each non-empty harvest table."""
    snapshots = open_table(spark, output_dir, SNAPSHOT_TABLE, SNAPSHOT_SPEC).read()
    rows = snapshots.select(lit(SNAPSHOT_TABLE).alias("table_name"), "stock_code", "dt")
    for family in (
        DAY_BARS,
        WEEK_BARS,
        MONTH_BARS,
        *map(minute_family, MINUTE_INTERVALS),
    ):
        table_name = concat(lit(f"{family.table_name}_"), "target")
        rows = rows.union(
            family.table(spark, output_dir)
            .read()
            .select(table_name, "stock_code", family.time)
        )
    return rows.groupBy("table_name").agg(
        count("*").alias("row_count"),
        count_distinct("stock_code").alias("code_count"),
        F.max("dt").alias("newest"),
    )
