"""Annual balance-sheet metrics per company, and a daily panel that joins them to prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, regexp_extract, struct, when

from barloom.functions.clock import format_date
from barloom.functions.text import integer, is_valid_date, trimmed
from barloom.operators.asof import as_of_join
from barloom.operators.history import DAY_BAR_KEY, get_priced_bars
from barloom.operators.ordering import last_per_key
from barloom.operators.statements import TOTAL_LABELS

COMPANY_YEAR_KEY = ["crp_cd", "fiscal_year"]

# A report's title ends with the year and month of its fiscal year end, as in "사업보고서 (2019.12)".
_TITLE_YEAR_PATTERN = r"\(([0-9]{4})\.[0-9]{2}\)"
# Titles of consolidated statements start with this character.
_CONSOLIDATED_MARKER = "연"
# Snapshots report listed shares in thousands.
_SHARES_PER_UNIT = 1000.0


def with_fiscal_year(filings: DataFrame) -> DataFrame:
    """Add ``fiscal_year``, and an exclusion ``reason`` for filings that are unusable as a company's annual report."""
    reason = (
        when(col("status") != "ok", col("status"))
        .when(col("fiscal_year").isNull(), "no_fiscal_year")
        .when(col("crp_cd") == "", "no_company")
    )
    year = regexp_extract("rpt_nm", _TITLE_YEAR_PATTERN, 1).try_cast("int")
    return filings.withColumn("fiscal_year", year).withColumn("reason", reason)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest valid filing for each company and fiscal year."""
    return last_per_key(
        reports.filter(col("reason").isNull()), COMPANY_YEAR_KEY, ["rcp_dt", "rcp_no"]
    )


def get_excluded_reports(reports: DataFrame) -> DataFrame:
    """Return invalid or superseded filings with their exclusion reason."""
    excluded = reports.join(
        get_latest_reports(reports).select("rcp_no"), "rcp_no", "left_anti"
    )
    return excluded.select(
        "crp_cd",
        "rcp_no",
        "rpt_nm",
        coalesce("reason", lit("superseded")).alias("reason"),
    )


def _positive_or_null(value: Column) -> Column:
    return when(value > 0, value)


def compute_annual_metrics(totals: DataFrame) -> DataFrame:
    """Compute debt ratio and asset growth in percent. Growth requires the prior year on the same consolidation basis.

    There is one row per company and year, so each window partition is bounded by the number of years.
    """
    assets = col("assets")
    is_consolidated = col("consolidated")
    previous = lag(struct("fiscal_year", is_consolidated, assets)).over(
        Window.partitionBy("crp_cd").orderBy("fiscal_year")
    )
    is_comparable = (previous["fiscal_year"] == col("fiscal_year") - 1) & (
        previous["consolidated"] == is_consolidated
    )
    asset_change = (assets.cast("decimal(20,0)") - previous["assets"]).cast("double")
    return totals.withColumn(
        "consolidated", col("section_marker").startswith(_CONSOLIDATED_MARKER)
    ).select(
        *COMPANY_YEAR_KEY,
        "rcp_no",
        "rcp_dt",
        is_consolidated,
        *TOTAL_LABELS,
        (100.0 * col("liabilities") / _positive_or_null(col("equity"))).alias(
            "debt_ratio"
        ),
        when(
            is_comparable, 100 * asset_change / _positive_or_null(previous["assets"])
        ).alias("asset_growth"),
    )


def build_fundamentals_panel(
    day_bars: DataFrame, snapshots: DataFrame, financials: DataFrame
) -> DataFrame:
    """As-of join each daily close to the latest snapshot and latest fiscal year known strictly before that day.

    Both are first reduced to one row per stock and day, so the rows per stock are bounded by the number of days.
    """
    share_columns = ("listed_stock", "earnings_per_share", "bookvalue_per_share")
    daily_snapshots = snapshots.select(
        trimmed("stock_code").alias("stock_code"),
        format_date(col("received_at")).alias("taken_dt"),
        "received_at",
        col("row_id").alias("snapshot_id"),
        *(_positive_or_null(integer(name)).alias(name) for name in share_columns),
    )
    daily_snapshots = last_per_key(
        daily_snapshots, ["stock_code", "taken_dt"], ["received_at", "snapshot_id"]
    ).drop("received_at")

    # Take a running max by fiscal year so that a late filing for an old year cannot replace a newer year.
    report_columns = ["fiscal_year", "rcp_no", "equity", "debt_ratio"]
    latest_reports = (
        financials.groupBy(col("crp_cd").alias("stock_code"), "rcp_dt")
        .agg(F.max(struct(*report_columns)).alias("report"))
        .withColumn(
            "report",
            F.max("report").over(Window.partitionBy("stock_code").orderBy("rcp_dt")),
        )
    )

    closes = get_priced_bars(day_bars).filter(is_valid_date("dt"))
    close = col("close_price")
    panel = as_of_join(
        closes, daily_snapshots, ["stock_code"], "dt", "taken_dt", strictly_before=True
    )
    return as_of_join(
        panel, latest_reports, ["stock_code"], "dt", "rcp_dt", strictly_before=True
    ).select(
        *DAY_BAR_KEY,
        close,
        "snapshot_id",
        (_SHARES_PER_UNIT * col("listed_stock") * close).alias("market_value"),
        (close / col("earnings_per_share")).alias("per"),
        (close / col("bookvalue_per_share")).alias("pbr"),
        "report.*",
    )
