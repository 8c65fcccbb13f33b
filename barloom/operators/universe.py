"""Build the stock code universe and select the codes to fetch in a harvest run."""

import datetime
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    bool_or,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    octet_length,
    posexplode,
    replace,
    split,
    substring,
    when,
)

from barloom.functions.choices import optional_isin, in_range
from barloom.functions.markets import WARRANT_MARKET
from barloom.functions.text import is_blank, is_valid_date, text, trimmed
from barloom.operators.bar_pages import LISTING_KEY, MORE_PAGES
from barloom.operators.joins import join_summary
from barloom.operators.ordering import number_rows, with_running_aggregates


@dataclass(frozen=True)
class WarrantNameFilter:
    """Filter for warrants whose name starts with one of ``prefixes`` and contains ``underlying``."""

    prefixes: tuple[str, ...]
    underlying: str = "KOSPI200"

    def passes(self) -> Column:
        """Return a predicate that is true for matching warrants and for all codes in other markets."""
        name = col("stock_name")
        is_match = name.rlike(
            f"^(?:{'|'.join(map(re.escape, self.prefixes))})"
        ) & name.contains(self.underlying)
        return (col("market_type") != WARRANT_MARKET) | is_match


@dataclass(frozen=True)
class HarvestScope:
    """The subset of the market code lists that a run covers. Empty ``markets`` or ``codes`` apply no filter.

    ``start_ordinal`` resumes an interrupted run by skipping earlier entries in the first market only.
    ``received_from`` is the earliest page receipt date to include. Bars are kept from ``base_dt`` back to
    ``end_dt``, inclusive. All three dates use the yyyyMMdd format.
    """

    markets: Sequence[str] = ()
    codes: Sequence[str] = ()
    start_ordinal: int = 1
    received_from: str | None = None
    base_dt: str | None = None
    end_dt: str | None = None

    def __post_init__(self):
        if self.start_ordinal > 1 and not self.markets:
            raise ValueError(
                "A start ordinal applies to the first market, so markets must be named."
            )

    def select(self, entries: DataFrame) -> DataFrame:
        """Return the non-empty code list entries that are in scope."""
        entries = entries.filter(col("stock_code") != "")
        entries = entries.filter(
            optional_isin("market_type", self.markets)
            & optional_isin("stock_code", self.codes)
        )
        if self.start_ordinal > 1:
            is_later_market = col("market_type") != self.markets[0]
            entries = entries.filter(
                is_later_market | (col("ordinal") >= self.start_ordinal)
            )
        return entries

    def covered(self, pages: DataFrame) -> DataFrame:
        """Filter pages by ``codes`` and ``received_from``, and drop bars outside the scope's date range."""
        pages = pages.filter(optional_isin(trimmed("stock_code"), self.codes))
        if self.received_from:
            start_date = lit(datetime.date.fromisoformat(self.received_from))
            pages = pages.filter(col("received_at") >= start_date.cast("timestamp_ntz"))
        if self.base_dt or self.end_dt:
            pages = pages.withColumn("bars", F.filter("bars", self._wants))
        return pages

    def _wants(self, bar: Column) -> Column:
        """Match bars in the date range. Bars with an invalid date also match so that they can be quarantined."""
        dt = substring(text(bar["bar_time"]), 1, 8)
        return in_range(dt, self.end_dt, self.base_dt) | ~is_valid_date(dt)


def _entry_count() -> Column:
    """Count the ';'-terminated entries in a code list chunk, ignoring any incomplete entry after the last ';'."""
    return octet_length("codes") - octet_length(replace("codes", lit(";")))


def _split_entries() -> Column:
    return F.slice(split("codes", ";"), 1, _entry_count())


def explode_code_lists(code_lists: DataFrame) -> DataFrame:
    """Explode each market's code list into one row per entry, including empty and duplicate entries."""
    return code_lists.select(
        "market_type", explode(_split_entries()).alias("stock_code")
    )


def count_list_entries(code_lists: DataFrame) -> DataFrame:
    return code_lists.groupBy("market_type").agg(
        F.sum(_entry_count()).alias("listed_codes")
    )


def explode_with_ordinals(code_lists: DataFrame) -> DataFrame:
    """Explode entries like ``explode_code_lists``, adding a 1-based ``ordinal`` within each market.

    Only the list chunks are sorted; each entry's ordinal is derived from its chunk's cumulative entry count.
    """
    chunks = with_running_aggregates(
        code_lists, ["market_type"], ["list_id"], sums={"through": _entry_count()}
    )
    return (
        chunks.withColumn("before", col("through") - _entry_count())
        .select(
            "market_type",
            "before",
            posexplode(_split_entries()).alias("position", "stock_code"),
        )
        .select(
            "market_type",
            (col("before") + col("position") + 1).alias("ordinal"),
            "stock_code",
        )
    )


def with_stock_names(
    df: DataFrame, instruments: DataFrame, missing: str | None = None
) -> DataFrame:
    """Add ``stock_name``. The lookup table grows with the market, so Spark decides whether to broadcast it."""
    joined = df.join(
        instruments.select("stock_code", "stock_name"), "stock_code", "left"
    )
    return joined.select(
        *df.columns, coalesce("stock_name", lit(missing)).alias("stock_name")
    )


def select_codes_to_harvest(
    code_lists: DataFrame,
    instruments: DataFrame,
    scope: HarvestScope,
    warrant_filter: WarrantNameFilter | None = None,
) -> DataFrame:
    """Return the distinct market and stock code pairs in scope, with the stock name to store."""
    entries = (
        explode_with_ordinals(code_lists)
        if scope.start_ordinal > 1
        else explode_code_lists(code_lists)
    )
    listings = with_stock_names(
        scope.select(entries).select(*LISTING_KEY).distinct(), instruments, missing=""
    )
    return listings.filter(warrant_filter.passes()) if warrant_filter else listings


def build_work_lists(
    code_lists: DataFrame,
    instruments: DataFrame,
    scope: HarvestScope,
    warrant_filter: WarrantNameFilter,
    plans: dict[str, DataFrame | None],
) -> DataFrame:
    """Return the entries each plan will fetch, numbered by the scope's market order and then by ordinal.

    ``plans`` maps each plan name to a DataFrame of targets with a ``stock_code`` column. A plan whose targets
    are ``None`` or empty includes every code.
    """
    entries = with_stock_names(
        scope.select(explode_with_ordinals(code_lists)), instruments
    ).filter(warrant_filter.passes())
    plan_labels = []
    for name, targets in plans.items():
        codes = (
            None
            if targets is None
            else targets.select("stock_code").filter(col("stock_code") != "")
        )
        if codes is None or codes.isEmpty():
            plan_labels.append(lit(name))
        else:
            label_col = f"_plan_{len(plan_labels)}"
            entries = join_summary(
                entries,
                codes.distinct().withColumn(label_col, lit(name)),
                ["stock_code"],
                "left",
            )
            plan_labels.append(col(label_col))
    work_items = entries.select(
        explode(array_compact(array(*plan_labels))).alias("plan_name"),
        array_position(
            lit(list(scope.markets)).cast("array<string>"), col("market_type")
        ).alias("turn"),
        "market_type",
        "ordinal",
        "stock_code",
    )
    numbered = number_rows(
        work_items, ["plan_name"], ["turn", "market_type", "ordinal"], "work_no"
    )
    return numbered.select(
        "plan_name", "work_no", "market_type", "ordinal", "stock_code"
    )


def get_last_run_progress(code_lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Flag whether each non-empty list entry was ``attempted`` and ``finished``, based on the latest day's pages."""
    run_date = col("received_at").cast("date")
    is_final_page = (col("status_code") == 0) & (col("prev_next") != MORE_PAGES)
    attempted_listings = (
        pages.filter(run_date == pages.select(F.max(run_date)).scalar())
        .groupBy("market_type", trimmed("stock_code").alias("stock_code"))
        .agg(bool_or(is_final_page).alias("finished"))
    )
    entries = HarvestScope().select(explode_with_ordinals(code_lists))
    return (
        join_summary(entries, attempted_listings, LISTING_KEY, "left")
        .withColumn("attempted", col("finished").isNotNull())
        .fillna({"finished": False})
    )


def get_resume_positions(progress: DataFrame) -> DataFrame:
    """Return the ordinal to resume from in each market: the highest finished ordinal plus one."""
    max_finished_ordinal = F.max(when(col("finished"), col("ordinal")).otherwise(0))
    return progress.groupBy("market_type").agg(
        (max_finished_ordinal + 1).alias("resume_at")
    )


def coverage(
    code_lists: DataFrame, instruments: DataFrame, day_bars: DataFrame
) -> DataFrame:
    """Report whether each stock code found in any input has a name, is listed and has up-to-date daily bars."""
    name_flags = instruments.select(
        "stock_code", (~is_blank("stock_name")).alias("named")
    )
    listing_counts = (
        explode_code_lists(code_lists)
        .groupBy("stock_code")
        .agg(count_distinct("market_type").cast("int").alias("listed_markets"))
    )
    bar_stats = day_bars.groupBy("stock_code").agg(
        count_distinct("dt").alias("stored_days"), F.max("dt").alias("last_dt")
    )
    coverage_status = (
        when(col("listed_markets") == 0, "unlisted")
        .when(col("stored_days") == 0, "never_stored")
        .when(col("last_dt") < day_bars.select(F.max("dt")).scalar(), "behind")
        .otherwise("current")
    )
    return (
        bar_stats.unionByName(name_flags, allowMissingColumns=True)
        .unionByName(listing_counts, allowMissingColumns=True)
        .filter(col("stock_code") != "")
        .groupBy("stock_code")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("named", "listed_markets", "stored_days", "last_dt")
            )
        )
        .fillna({"named": False, "listed_markets": 0, "stored_days": 0})
        .withColumn("coverage", coverage_status)
    )
