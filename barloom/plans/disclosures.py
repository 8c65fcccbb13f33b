"""Jobs over fetched web pages: filing lists, balance sheets, yearly ratios and company financials."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, substring

from barloom.functions.choices import optional_isin, in_range
from barloom.functions.text import trimmed
from barloom.operators import filings, financials, ratios, statements
from barloom.operators.accounts import map_accounts
from barloom.session import checkpoint_dataframe, run_concurrently, resolve_output_dir
from barloom.sources.landed import read_feed, read_feeds
from barloom.sources.quarantine import quarantine
from barloom.sources.reports import format_csv, write_csv_report, write_documents
from barloom.sources.tables import TableSpec, Table
from barloom.sources.warehouse import open_table

STATEMENT_TABLE = "statement_files"
STATEMENT_LAYOUT = TableSpec(
    dict.fromkeys(("crp_cd", "file_name", "document"), "string"),
    key=("crp_cd", "file_name"),
)

FINANCIALS_TABLE = "company_financials"
_METRIC_COLUMNS = {
    **dict.fromkeys(statements.TOTAL_LABELS, "bigint"),
    "debt_ratio": "double",
    "asset_growth": "double",
}
FINANCIALS_LAYOUT = TableSpec(
    {
        "crp_cd": "string",
        "fiscal_year": "int",
        "rcp_no": "string",
        "rcp_dt": "string",
        "consolidated": "boolean",
        **_METRIC_COLUMNS,
    },
    key=tuple(financials.COMPANY_YEAR_KEY),
    nullable=tuple(_METRIC_COLUMNS),
)

PANEL_TABLE = "fundamentals_panel"
_POINT_IN_TIME_COLUMNS = {
    "snapshot_id": "bigint",
    **dict.fromkeys(("market_value", "per", "pbr"), "double"),
    **{
        name: FINANCIALS_LAYOUT.columns[name]
        for name in ("fiscal_year", "rcp_no", "equity", "debt_ratio")
    },
}
PANEL_LAYOUT = TableSpec(
    {
        "stock_code": "string",
        "dt": "string",
        "close_price": "bigint",
        **_POINT_IN_TIME_COLUMNS,
        "year": "string",
    },
    key=("stock_code", "dt"),
    partition_by=("year",),
    nullable=tuple(_POINT_IN_TIME_COLUMNS),
)


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "fetched_pages")


def filing_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one row per filing in the latest search results. Malformed pages are quarantined."""
    results = checkpoint_dataframe(
        filings.get_latest_fetches(
            filings.parse_search_results(_read_pages(spark, data_dir))
        )
    )
    malformed = results.filter(col("filings").isNull()).select("url", "fetch_id")
    quarantine(
        malformed.withColumn("reason", lit("not_well_formed")),
        resolve_output_dir(spark, output_dir),
        "search_pages",
    )
    return filings.explode_filings(results).select(
        "url", "row_no", *filings.LISTED_FIELDS
    )


def filing_search(
    spark: SparkSession,
    data_dir: str,
    companies: Sequence[str] = (),
    since: str = "19990101",
    report_type: str = filings.ANNUAL_REPORT,
    final_only: bool = True,
) -> DataFrame:
    """Find filings by company, start date and report type, numbered newest first within each company."""
    search = filings.FilingSearch(companies, since, report_type, final_only)
    return filings.find_filings(
        filings.parse_search_results(_read_pages(spark, data_dir)), search
    )


def filing_section_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL of the financial statements section from each filing's contents page."""
    return filings.extract_section_links(_read_pages(spark, data_dir))


def statement_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance sheet heading, unit and table extraction status for each viewer page."""
    return statements.extract_balance_sheets(_read_pages(spark, data_dir)).drop(
        "stock_code", "grid"
    )


def statement_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each balance sheet into one row per cell, with its row key and column name."""
    return statements.cells(
        statements.extract_balance_sheets(_read_pages(spark, data_dir))
    )


def balance_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each balance sheet's total assets, liabilities and equity in KRW, and whether they balance."""
    return statements.extract_totals(
        statements.extract_balance_sheets(_read_pages(spark, data_dir)), "url"
    )


def statement_account_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map balance sheet line items to a common chart of accounts for comparison across companies and years."""
    return map_accounts(
        checkpoint_dataframe(
            statements.extract_balance_sheets(_read_pages(spark, data_dir))
        )
    )


def _read_annual_reports(
    spark: SparkSession, data_dir: str, companies: Sequence[str], *columns: str
) -> DataFrame:
    """Read the final annual reports and join each to its balance sheet."""
    pages = _read_pages(spark, data_dir)
    annual_filings = filing_search(spark, data_dir, companies)
    return statements.join_filings_to_sheets(
        annual_filings,
        filings.extract_section_links(pages),
        statements.extract_balance_sheets(pages),
        *columns,
    )


def _overwrite_company_rows(
    table: Table, rows: DataFrame, companies: Sequence[str]
) -> None:
    """Overwrite the given companies' rows, or the whole table if ``companies`` is empty. Output is sorted by key."""
    retained_rows = table.read().filter(~optional_isin("crp_cd", companies))
    table.replace(retained_rows.unionByName(rows).orderBy(*table.layout.key))


def filing_statement_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Sequence[str] = (),
    loose_files: bool = False,
) -> DataFrame:
    """Export the balance sheet of every final annual report as CSV, and report the failures.

    To avoid the small files problem when exporting a whole market, sheets are stored in a table sorted by company
    and file name. Use ``exported_statement`` to look one up. With ``loose_files``, each sheet is also written to
    the ``statements`` report under ``crp_cd=<company>/file_name=<name>``. Each run overwrites the previous run's
    reports and the table rows of the selected companies.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    reports = checkpoint_dataframe(_read_annual_reports(spark, data_dir, companies))
    is_ok = col("status") == "ok"
    key_columns = STATEMENT_LAYOUT.key
    failure_columns = ["crp_cd", "rcp_no", "status"]
    sheets = reports.filter(is_ok).select(
        *key_columns, format_csv(col("grid")).alias("document")
    )
    table = open_table(spark, output_dir, STATEMENT_TABLE, STATEMENT_LAYOUT)
    run_concurrently(
        spark,
        partial(_overwrite_company_rows, table, sheets, companies),
        partial(
            write_documents,
            sheets.filter(lit(loose_files)),
            output_dir,
            "statements",
            key_columns,
        ),
        partial(
            write_csv_report,
            reports.filter(~is_ok),
            output_dir,
            "failed_filings",
            failure_columns,
            order=failure_columns,
        ),
    )
    return reports.drop("grid")


def exported_statement(
    spark: SparkSession, output_dir: str, company: str, file_name: str
) -> str:
    """Return the CSV text of one exported balance sheet."""
    sheets = open_table(spark, output_dir, STATEMENT_TABLE, STATEMENT_LAYOUT).read()
    sheet = sheets.filter(
        (col("crp_cd") == company) & (col("file_name") == file_name)
    ).first()
    if sheet is None:
        raise FileNotFoundError(f"The export has no {file_name} for company {company}.")
    return sheet.document


def ratio_row_scrape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    element_id: str = "p_grid1_10",
) -> DataFrame:
    """Extract one row of yearly ratios from each company's ratio page. Pages without the row are quarantined."""
    rows = checkpoint_dataframe(
        ratios.extract_ratio_rows(_read_pages(spark, data_dir), element_id)
    )
    rejects = (
        rows.filter(col("cells").isNull())
        .drop("cells")
        .withColumn("reason", lit("no_row"))
    )
    quarantine(rejects, resolve_output_dir(spark, output_dir), "ratio_pages")
    cells = rows.select(
        "url", "stock_code", posexplode("cells").alias("cell_no", "cell")
    )
    return cells.withColumn("cell_no", col("cell_no") + 1)


def yearly_ratios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all tables on each company's ratio page into numeric values with their ratio name and fiscal year.

    Pages without a table of periods, or with a table too large to expand into a grid, are quarantined.
    """
    pages = checkpoint_dataframe(ratios.ratio_tables(_read_pages(spark, data_dir)))
    quarantine(
        pages.dropna(subset="reason").drop("tables"),
        resolve_output_dir(spark, output_dir),
        "ratio_tables",
    )
    return ratios.parse_ratio_values(pages)


def company_year_financials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    companies: Sequence[str] = (),
) -> DataFrame:
    """Store each company's balance sheet totals, debt ratio and asset growth per fiscal year.

    A year's metrics come from its latest parseable final annual report. The ``unused_reports`` report lists the
    excluded reports with the reason. If ``companies`` is given, only their rows are overwritten and returned.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    reports = checkpoint_dataframe(
        financials.with_fiscal_year(
            _read_annual_reports(spark, data_dir, companies, "rpt_nm", "rcp_dt")
        )
    )
    filing_columns = [
        *financials.COMPANY_YEAR_KEY,
        "rcp_no",
        "rcp_dt",
        "section_marker",
    ]
    metrics = financials.compute_annual_metrics(
        statements.extract_totals(
            financials.get_latest_reports(reports), *filing_columns
        )
    )
    table = open_table(spark, output_dir, FINANCIALS_TABLE, FINANCIALS_LAYOUT)
    excluded = financials.get_excluded_reports(reports)
    run_concurrently(
        spark,
        partial(_overwrite_company_rows, table, metrics, companies),
        partial(
            write_csv_report,
            excluded,
            output_dir,
            "unused_reports",
            excluded.columns,
            order=["crp_cd", "rcp_no"],
        ),
    )
    return table.read().filter(optional_isin("crp_cd", companies))


def daily_fundamentals_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codes: Sequence[str] = (),
    base_dt: str | None = None,
) -> DataFrame:
    """Store a point-in-time panel of daily closes with the valuation and annual report known before each day.

    Fundamentals from the same day or later are excluded to avoid look-ahead bias. If ``codes`` or the cutoff date
    ``base_dt`` is given, only matching rows are overwritten and returned.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    in_scope = optional_isin("stock_code", codes) & in_range("dt", highest=base_dt)
    day_bars, snapshots = read_feeds(spark, data_dir, "day_bars", "snapshot_feed")
    panel = financials.build_fundamentals_panel(
        day_bars.filter(in_scope),
        snapshots.filter(optional_isin(trimmed("stock_code"), codes)),
        company_year_financials(spark, data_dir, output_dir, codes),
    )
    table = open_table(spark, output_dir, PANEL_TABLE, PANEL_LAYOUT)
    table.merge(
        panel.withColumn("year", substring("dt", 1, 4)),
        lambda stored, incoming: stored.filter(~in_scope).unionByName(incoming),
    )
    return table.read().filter(in_scope).drop("year")


def filing_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's share price change one and five bars after a filing."""
    results = checkpoint_dataframe(
        filings.parse_search_results(_read_pages(spark, data_dir))
    )
    return filings.compute_price_reactions(
        results, read_feed(spark, data_dir, "day_bars")
    )
