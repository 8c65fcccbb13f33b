"""Warrant (ELW) reports, rankings and valuations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnull, lit

from barloom.functions.choices import in_range
from barloom.functions.clock import format_timestamp
from barloom.functions.text import is_blank
from barloom.operators import warrant_screens as screens
from barloom.operators import warrant_values as values
from barloom.operators.warrant_screens import QUOTE_KEY, Screen
from barloom.session import checkpoint_dataframe, run_concurrently, resolve_output_dir
from barloom.sources.landed import read_feed, read_feeds
from barloom.sources.quarantine import quarantine
from barloom.sources.reports import write_csv_report, write_text_report
from barloom.sources.schemas import RANKING_FIELDS, WARRANT_FIELDS
from barloom.sources.tables import TableSpec
from barloom.sources.warehouse import open_table

INDEX_UNDERLYING = "KOSPI200"
# The two issuers the trading desk tracks, spelled as in the feed.
KOREA_INVESTMENT = "한국투자증"
MIRAE_DAEWOO = "미래대우"

STANDARD_SCREENS = {
    "all": Screen(),
    "index": Screen(underlying=INDEX_UNDERLYING),
    "issuer_calls": Screen(issuers=[KOREA_INVESTMENT], right_type=values.CALL),
    "provider_puts": Screen(provider=MIRAE_DAEWOO, right_type=values.PUT),
    "narrow": Screen(
        INDEX_UNDERLYING, [KOREA_INVESTMENT], values.CALL, provider=KOREA_INVESTMENT
    ),
}

QUOTE_TABLE = "warrant_quotes"
QUOTE_LAYOUT = TableSpec(
    {
        "poll": "string",
        "polled_at": "timestamp_ntz",
        "stock_code": "string",
        "row_id": "bigint",
        **WARRANT_FIELDS,
        "bad_fields": "int",
    },
    key=tuple(QUOTE_KEY),
    partition_by=("poll",),
    nullable=tuple(name for name in WARRANT_FIELDS if name != "stock_code"),
)


def _report_columns(maturity: str) -> list[str]:
    id_columns = [
        "stock_code",
        "stock_name",
        "issuer",
        "series_no",
        "underlying",
        "right_type",
    ]
    quote_columns = [
        "strike",
        "price",
        "theoretical",
        "change_sign",
        "net_change",
        "change_rate",
        "volume",
    ]
    return [*id_columns, maturity, *quote_columns]


def _with_poll_partition(df: DataFrame) -> DataFrame:
    """Add the ``poll`` partition column: the poll timestamp as a path-safe string."""
    return df.withColumn("poll", format_timestamp(col("polled_at")))


def _read_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.get_latest_quotes(read_feed(spark, data_dir, "warrant_feed"))


def warrant_screen_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    underlying: str = INDEX_UNDERLYING,
    issuers: Sequence[str] = (KOREA_INVESTMENT, MIRAE_DAEWOO),
    months: Sequence[str] = ("202104", "202105", "202106"),
    right_type: str | None = None,
    provider: str | None = None,
    sort_code: int = screens.BY_TRADING_VALUE,
    limit: int | None = None,
) -> DataFrame:
    """Screen every poll for traded warrants with the given issuers and maturity months, and write a CSV report.

    Sort codes 1 to 7 order by percentage gain, gain, percentage loss, loss, volume, trading value and days to expiry.
    ``limit`` caps the number of rows per poll. Matching rows with unparseable volume are quarantined.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    name = "warrant_screen"
    screen = Screen(
        underlying or None, issuers, right_type, provider, maturity_months=months
    )
    matching_quotes = read_feed(spark, data_dir, "warrant_feed").filter(screen.passes())
    columns = _report_columns("maturity_month")
    report, rejected = screens.build_screen_lines(
        matching_quotes, 0, sort_code, columns
    )
    report = report.filter(in_range("line_no", highest=limit))
    run_concurrently(
        spark,
        partial(
            write_csv_report,
            _with_poll_partition(report),
            output_dir,
            name,
            columns,
            order=["line_no"],
            sections=["poll"],
        ),
        partial(quarantine, rejected, output_dir, name),
    )
    return report


def warrant_maturity_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    underlying: str = INDEX_UNDERLYING,
    maturity: str = "20201214",
    volume_above: int = 10_000,
    limit: int | None = None,
) -> DataFrame:
    """Write the high-volume warrants for one maturity date as lines of ``column:value`` pairs, ordered by volume."""
    output_dir = resolve_output_dir(spark, output_dir)
    name = "warrant_maturity"
    matching_quotes = read_feed(spark, data_dir, "warrant_feed").filter(
        Screen(underlying, maturity=maturity).passes()
    )
    columns = _report_columns("maturity")
    report, rejected = screens.build_screen_lines(
        matching_quotes, volume_above, screens.BY_VOLUME, columns
    )
    report = report.filter(in_range("line_no", highest=limit))
    line_expr = format_string(", ".join(f"{column}:%s" for column in columns), *columns)
    lines = _with_poll_partition(report).withColumn("line", line_expr)
    run_concurrently(
        spark,
        partial(
            write_text_report,
            lines,
            output_dir,
            name,
            order=["line_no"],
            sections=["poll"],
        ),
        partial(quarantine, rejected, output_dir, name),
    )
    return report


def warrant_rank_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each of the broker's rankings with a header row, keeping only warrants with trading value."""
    output_dir = resolve_output_dir(spark, output_dir)
    name = "warrant_rank"
    rankings = read_feed(spark, data_dir, "warrant_rank_feed")
    report, rejected = screens.build_ranking_lines(rankings)
    # Header rows have a null row_id, so they sort first within each ranking.
    headers = rankings.select(
        "ranking_id", lit(",".join(RANKING_FIELDS)).alias("line")
    ).distinct()
    lines = report.unionByName(headers, allowMissingColumns=True)
    run_concurrently(
        spark,
        partial(
            write_text_report,
            lines,
            output_dir,
            name,
            order=["row_id"],
            sections=["ranking_id"],
        ),
        partial(quarantine, rejected, output_dir, name),
    )
    return report


def load_warrant_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load parsed quotes into the quote history table, overwriting only the partitions of the loaded polls."""
    output_dir = resolve_output_dir(spark, output_dir)
    feed = read_feed(spark, data_dir, "warrant_feed")
    table = open_table(spark, output_dir, QUOTE_TABLE, QUOTE_LAYOUT)
    run_concurrently(
        spark,
        partial(
            quarantine, feed.filter(is_blank("stock_code")), output_dir, QUOTE_TABLE
        ),
        partial(
            table.replace,
            _with_poll_partition(screens.parse_quotes(screens.get_latest_quotes(feed))),
        ),
    )
    return table.read().drop("poll")


def warrant_parameter_screens(
    spark: SparkSession,
    data_dir: str,
    underlying: str | None = None,
    issuers: Sequence[str] = (),
    right_type: str | None = None,
    provider: str | None = None,
) -> DataFrame:
    """Screen every poll by issuer, underlying, right type and liquidity provider.

    If any of the four filters is set, runs a single screen named ``chosen``. Otherwise runs the standard screens.
    """
    custom_screen = Screen(underlying, tuple(issuers), right_type, provider)
    active_screens = (
        STANDARD_SCREENS if custom_screen == Screen() else {"chosen": custom_screen}
    )
    return screens.run_screens(
        _read_latest_quotes(spark, data_dir), active_screens
    ).select("screen_name", *QUOTE_KEY, "row_id")


def warrant_screen_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    underlying: str | None = INDEX_UNDERLYING,
    issuers: Sequence[str] = (),
    right_type: str | None = None,
    provider: str | None = None,
    sort_code: int = screens.BY_TRADING_VALUE,
    limit: int | None = None,
) -> DataFrame:
    """Report which warrants entered, stayed in or left a screen between consecutive polls, and their rank changes.

    Members are the matching traded quotes, capped at the top ``limit`` if set. An empty underlying matches all.
    Matching quotes with unparseable volume are quarantined.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    name = "warrant_screen_changes"
    feed = read_feed(spark, data_dir, "warrant_feed")
    screen = Screen(underlying or None, issuers, right_type, provider)
    members, rejected = screens.get_screen_members(
        screens.get_latest_quotes(feed).filter(screen.passes()), sort_code
    )
    changes = checkpoint_dataframe(
        screens.compute_membership_changes(
            members.filter(in_range("place", highest=limit)), feed
        )
    )
    lines = _with_poll_partition(changes).withColumn("gone", isnull("place"))
    sort_columns = ["gone", "place", "previous_place"]
    run_concurrently(
        spark,
        partial(
            write_csv_report,
            lines,
            output_dir,
            name,
            changes.columns[1:],
            sort_columns,
            sections=["poll"],
        ),
        partial(quarantine, rejected, output_dir, name),
    )
    return changes


def warrant_top_by_order(
    spark: SparkSession,
    data_dir: str,
    places: int = 20,
    sort_codes: Sequence[int] = tuple(screens.SORT_ORDERS),
) -> DataFrame:
    """Return the top ``places`` warrants per poll for each sort order (all seven by default)."""
    return screens.top_n_per_sort_order(
        _read_latest_quotes(spark, data_dir), places, sort_codes
    )


def warrant_change_ranking(
    spark: SparkSession,
    data_dir: str,
    right_type: str | None = None,
    exclude_closed: bool = True,
    sort_codes: Sequence[int] = screens.CHANGE_SORT_CODES,
    limit: int | None = None,
) -> DataFrame:
    """Rank warrants per poll by percentage gain (1), gain (2), percentage loss (3) and loss (4), up to ``limit``."""
    ranked = screens.rank_by_change(
        _read_latest_quotes(spark, data_dir), sort_codes, right_type, exclude_closed
    )
    return ranked.filter(in_range("rank_no", highest=limit))


def warrant_put_call_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the put/call volume ratio per poll, underlying and maturity month."""
    return values.compute_put_call_ratios(_read_latest_quotes(spark, data_dir))


def warrant_issuer_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare issuers in every poll by share of volume and median bid-ask spread."""
    return values.compute_issuer_liquidity(_read_latest_quotes(spark, data_dir))


def _read_vanilla_warrants_with_spots(
    spark: SparkSession, data_dir: str, *broker_figures: str
) -> DataFrame:
    series_feed, instruments, day_bars = read_feeds(
        spark, data_dir, "series_feed", "instruments", "day_bars"
    )
    warrants = checkpoint_dataframe(
        values.get_vanilla_warrants(
            _read_latest_quotes(spark, data_dir), *broker_figures
        )
    )
    stock_spots = values.get_stock_spots(warrants, series_feed, instruments, day_bars)
    return values.with_spots(
        warrants, values.get_index_spots(series_feed).unionByName(stock_spots)
    )


def warrant_moneyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vanilla warrant's moneyness from the last close of its underlying index or stock."""
    return values.with_moneyness(_read_vanilla_warrants_with_spots(spark, data_dir))


def warrant_key_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vanilla warrant's parity, gearing and break-even point to cross-check the broker's values."""
    return values.compute_key_ratios(
        _read_vanilla_warrants_with_spots(spark, data_dir, *values.KEY_RATIOS)
    )


def warrant_implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index warrant's implied volatility from its price to cross-check the broker's value."""
    index_spots = values.get_index_spots(read_feed(spark, data_dir, "series_feed"))
    warrants = values.with_spots(
        checkpoint_dataframe(
            values.get_vanilla_warrants(_read_latest_quotes(spark, data_dir))
        ),
        index_spots,
    )
    return values.with_implied_volatility(warrants).select(
        *QUOTE_KEY, "spot", "premium", "volatility"
    )
