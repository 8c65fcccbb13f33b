"""Screen, sort and rank warrant polls.

A poll covers every listed warrant, so polls are few and very large. To avoid a window over an entire poll,
top-N lists are pruned before the shuffle and full rankings are numbered within range partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    map_from_arrays,
    substring,
    when,
)

from barloom.functions.text import (
    integer,
    is_blank,
    magnitude,
    nonblank,
    number,
    real_date,
    text,
    trimmed,
)
from barloom.operators.joins import join_summary
from barloom.operators.ordering import (
    last_per_key,
    number_rows,
    with_running_aggregates,
    top_n_per_group,
)
from barloom.session import checkpoint_dataframe
from barloom.sources.schemas import RANKING_FIELDS, WARRANT_FIELDS

QUOTE_KEY = ["polled_at", "stock_code"]

# Broker sort code -> (sort field, descending).
SORT_ORDERS = {
    1: ("change_rate", True),
    2: ("net_change", True),
    3: ("change_rate", False),
    4: ("net_change", False),
    5: ("volume", True),
    6: ("trading_value", True),
    7: ("days_left", False),
}
CHANGE_SORT_CODES = (1, 2, 3, 4)
BY_VOLUME, BY_TRADING_VALUE = 5, 6

# Fields whose sign only indicates the direction of the last price move.
_SIGNED_PRICE_FIELDS = ("price", "ask", "bid")


class ScreenResult(NamedTuple):
    """Report rows and rejected rows that could not be evaluated, both from a single pass over the feed."""

    kept: DataFrame
    rejected: DataFrame


@dataclass(frozen=True)
class Screen:
    """Exact-match filters on a warrant's trimmed fields. Unset filters match every row."""

    underlying: str | None = None
    issuers: Sequence[str] = ()
    right_type: str | None = None
    provider: str | None = None
    maturity: str | None = None
    maturity_months: Sequence[str] = ()

    def passes(self) -> Column:
        equality_filters = {
            "underlying": self.underlying,
            "right_type": self.right_type,
            "maturity": self.maturity,
        }
        predicates = [
            text(name) == value
            for name, value in equality_filters.items()
            if value is not None
        ]
        if self.issuers:
            predicates.append(text("issuer").isin(*self.issuers))
        if self.provider is not None:
            predicates.append(
                lit(self.provider).isin(text("lp"), text("lp1"), text("lp2"))
            )
        if self.maturity_months:
            predicates.append(maturity_month().isin(*self.maturity_months))
        return reduce(lambda acc, predicate: acc & predicate, predicates, lit(True))


def maturity_month() -> Column:
    return substring(text("maturity"), 1, 6)


def get_latest_quotes(feed: DataFrame) -> DataFrame:
    """Return the latest row per poll and warrant, with the stock code trimmed and the other fields unparsed."""
    quotes = feed.withColumn("stock_code", trimmed("stock_code")).filter(
        col("stock_code") != ""
    )
    return last_per_key(quotes, QUOTE_KEY, ["row_id"])


def _parse_field(name: str, data_type: str) -> Column:
    if name in _SIGNED_PRICE_FIELDS:
        return magnitude(name)
    if data_type == "date":
        return real_date(trimmed(name))
    return {"string": nonblank, "bigint": integer, "double": number}[data_type](name)


def parse_quotes(quotes: DataFrame) -> DataFrame:
    """Parse all fields to their schema types. Malformed values become null and are counted in ``bad_fields``."""
    non_string_fields = [
        name for name, data_type in WARRANT_FIELDS.items() if data_type != "string"
    ]
    blank_count = sum(is_blank(name).cast("int") for name in non_string_fields)
    null_count = sum(col(name).isNull().cast("int") for name in non_string_fields)
    fields = {
        name: _parse_field(name, data_type)
        for name, data_type in WARRANT_FIELDS.items()
    }
    return quotes.withColumns({**fields, "bad_fields": -blank_count}).withColumn(
        "bad_fields", col("bad_fields") + null_count
    )


def run_screens(quotes: DataFrame, screens: Mapping[str, Screen]) -> DataFrame:
    """Apply all screens in a single pass and return one row per screen and matching quote."""
    matched_screens = array(
        *(when(screen.passes(), name) for name, screen in screens.items())
    )
    return quotes.select(explode(matched_screens).alias("screen_name"), "*").filter(
        col("screen_name").isNotNull()
    )


def _fault(field: str) -> Column:
    """Return the rejection reason for an integer field, or an empty string if it is valid."""
    return (
        when(integer(field).isNull(), f"{field}: not_integer")
        .otherwise("")
        .alias("reason")
    )


def _check_sort_codes(*sort_codes: int) -> None:
    if unknown := set(sort_codes) - set(SORT_ORDERS):
        raise ValueError(f"Unknown sort codes: {sorted(unknown)}")


def _rank_traded_quotes(
    quotes: DataFrame,
    volume_threshold: int,
    sort_value: Column,
    descending: bool,
    tiebreaker: str,
    *fields: Column,
) -> DataFrame:
    """Rank quotes above the volume threshold per poll as ``place``. Rows with unparseable volume get a ``reason``."""
    candidates = (
        quotes.filter(coalesce(integer("volume") > volume_threshold, lit(True)))
        .select(
            "row_id",
            "polled_at",
            _fault("volume"),
            (-sort_value if descending else sort_value).alias("weight"),
            *fields,
        )
        .distinct()
    )
    return number_rows(
        candidates,
        ["polled_at", "reason"],
        [asc_nulls_last("weight"), tiebreaker],
        "place",
    )


def build_screen_lines(
    quotes: DataFrame, volume_threshold: int, sort_code: int, columns: Sequence[str]
) -> ScreenResult:
    """Return traded quotes as trimmed report columns, ranked per poll as ``line_no``. Unparseable values sort last."""
    _check_sort_codes(sort_code)
    field, descending = SORT_ORDERS[sort_code]
    fields = [
        (maturity_month() if name == "maturity_month" else text(name)).alias(name)
        for name in columns
    ]
    sort_value = _parse_field(field, WARRANT_FIELDS[field])
    ranked = _rank_traded_quotes(
        quotes, volume_threshold, sort_value, descending, "row_id", *fields
    )
    return ScreenResult(
        ranked.filter(col("reason") == "").select(
            "row_id", "polled_at", col("place").alias("line_no"), *columns
        ),
        ranked.filter(col("reason") != "").select(
            "row_id", "polled_at", "reason", *columns
        ),
    )


def get_screen_members(quotes: DataFrame, sort_code: int) -> ScreenResult:
    """Rank traded quotes per poll as ``place``. Non-numeric values sort last; ties are broken by stock code."""
    _check_sort_codes(sort_code)
    field, descending = SORT_ORDERS[sort_code]
    passthrough_columns = col("stock_code"), col("volume")
    ranked = _rank_traded_quotes(
        quotes, 0, number(field), descending, "stock_code", *passthrough_columns
    )
    return ScreenResult(
        ranked.filter(col("reason") == "").select(*QUOTE_KEY, "place"),
        ranked.filter(col("reason") != "").select(
            "row_id", *QUOTE_KEY, "reason", "volume"
        ),
    )


def compute_membership_changes(members: DataFrame, feed: DataFrame) -> DataFrame:
    """Label each code's screen membership as ``entered``, ``stayed`` or ``left`` since the feed's previous poll."""
    polls = number_rows(
        feed.select("polled_at").distinct(), [], ["polled_at"], "poll_no"
    )
    next_polls = polls.select(
        (col("poll_no") - 1).alias("poll_no"), col("polled_at").alias("next_poll")
    )
    previous = join_summary(members, polls.join(next_polls, "poll_no"), ["polled_at"])
    previous = previous.select("next_poll", "stock_code", "place").toDF(
        *QUOTE_KEY, "previous_place"
    )
    movement = (
        when(isnull("previous_place"), "entered")
        .when(isnull("place"), "left")
        .otherwise("stayed")
    )
    return members.join(previous, QUOTE_KEY, "full").select(
        *QUOTE_KEY, movement.alias("movement"), "place", "previous_place"
    )


def build_ranking_lines(rankings: DataFrame) -> ScreenResult:
    """Format each broker ranking row with a positive trading value as a comma-separated ``line``."""
    candidates = checkpoint_dataframe(
        rankings.filter(coalesce(integer("trading_value") > 0, lit(True)))
        .select(
            "row_id",
            "ranking_id",
            text("rank_no").alias("rank_no"),
            text("stock_code").alias("stock_code"),
            integer("trading_value").alias("trading_value"),
            concat_ws(",", *map(text, RANKING_FIELDS)).alias("line"),
            _fault("trading_value"),
        )
        .distinct()
    )
    return ScreenResult(
        candidates.filter(col("reason") == "").drop("reason"),
        candidates.filter(col("reason") != ""),
    )


def _explode_sort_orders(
    quotes: DataFrame, sort_codes: Sequence[int], *columns: Column
) -> DataFrame:
    """Return one row per quote and sort order with a non-null ``sort_value``. ``sort_key`` always sorts ascending."""
    _check_sort_codes(*sort_codes)
    values = map_from_arrays(
        lit(list(sort_codes)), array(*(SORT_ORDERS[code][0] for code in sort_codes))
    )
    descending = col("sort_code").isin(
        [code for code in sort_codes if SORT_ORDERS[code][1]]
    )
    return (
        quotes.withColumns(
            {field: number(field) for field, _ in map(SORT_ORDERS.get, sort_codes)}
        )
        .select(*QUOTE_KEY, *columns, explode(values).alias("sort_code", "sort_value"))
        .filter(col("sort_value").isNotNull())
        .withColumn(
            "sort_key",
            when(descending, -col("sort_value")).otherwise(col("sort_value")),
        )
    )


def top_n_per_sort_order(
    quotes: DataFrame, n: int, sort_codes: Sequence[int] = tuple(SORT_ORDERS)
) -> DataFrame:
    """Return the top ``n`` warrants per poll and sort order, breaking ties by ascending stock code."""
    group_key = ["polled_at", "sort_code"]
    top = top_n_per_group(
        _explode_sort_orders(quotes, sort_codes),
        group_key,
        ["sort_key", "stock_code"],
        n,
        "place",
    )
    return top.select(*group_key, "place", "stock_code", "sort_value")


def rank_by_change(
    quotes: DataFrame,
    sort_codes: Sequence[int] = CHANGE_SORT_CODES,
    right_type: str | None = None,
    exclude_closed: bool = True,
) -> DataFrame:
    """Rank the warrants in each poll, overall (``rank_no``) and within their right type (``right_rank``)."""
    quotes = quotes.filter(Screen(right_type=right_type).passes())
    if exclude_closed:
        is_closed = real_date(trimmed("last_trade_date")) < col("polled_at").cast(
            "date"
        )
        quotes = quotes.filter(~is_closed.eqNullSafe(True))
    group_key = ["polled_at", "sort_code"]
    entries = _explode_sort_orders(
        quotes, sort_codes, text("right_type").alias("right_type")
    )
    ranked = number_rows(entries, group_key, ["sort_key", "stock_code"], "rank_no")
    ranked = with_running_aggregates(
        ranked, [*group_key, "right_type"], ["rank_no"], sums={"right_rank": lit(1)}
    )
    return ranked.select(
        *group_key, "stock_code", "right_type", "sort_value", "rank_no", "right_rank"
    )
