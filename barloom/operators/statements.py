"""Extract balance sheets from viewer pages and parse their tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    format_string,
    get,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    try_multiply,
    when,
)

from barloom.functions.markup import (
    extract_after_marker,
    extract_inner_html,
    find_first_marker,
    parse_table_layout,
)
from barloom.functions.text import trimmed, remove_whitespace
from barloom.operators.filings import MAIN_URL, get_latest_fetches, filter_by_page_kind
from barloom.operators.joins import join_summary

# Balance sheet headings, with the space-separated variant first.
STATEMENT_MARKERS = ("재 무 상 태 표", "재무상태표")
# Unit label keywords and their multipliers in won, most specific first.
UNIT_MULTIPLIERS = {"백만원": 1_000_000, "천원": 1_000, "원": 1}
# Prefix of reporting period column headers, e.g. "제 15 기".
TERM_PREFIX = "제"
# Row labels for total assets, liabilities and equity.
TOTAL_LABELS = {"assets": "자산총계", "liabilities": "부채총계", "equity": "자본총계"}


def extract_balance_sheets(pages: DataFrame) -> DataFrame:
    """Return one row per viewer page with its heading, unit label, ``status`` and balance sheet ``grid``.

    A statement section has more tables after the balance sheet, so a section with only one table is treated
    as unreliable and gets a null grid.
    """
    body = col("body")
    parsed = (
        filter_by_page_kind(pages, "viewer")
        .withColumn("body", extract_inner_html(col("page_text"), "body"))
        .select(
            "url",
            "fetch_id",
            "stock_code",
            find_first_marker(body, STATEMENT_MARKERS).alias("statement_marker"),
            parse_table_layout(extract_after_marker(body, STATEMENT_MARKERS)).alias(
                "layout"
            ),
        )
    )
    has_multiple_tables = col("layout.table_count") >= 2
    status = (
        when(col("statement_marker").isNull(), "no_statement")
        .when(col("layout.label").isNull(), "no_unit")
        .when(~has_multiple_tables, "no_table")
        .when(col("layout.grid").isNull(), "too_large")
        .otherwise("ok")
    )
    return get_latest_fetches(parsed).select(
        "url",
        "stock_code",
        status.alias("status"),
        "statement_marker",
        trimmed("layout.label").alias("unit_label"),
        "layout.table_count",
        when(
            has_multiple_tables,
            transform("layout.grid", lambda row: transform(row, trimmed)),
        ).alias("grid"),
    )


def cells(sheets: DataFrame, *columns: str | Column) -> DataFrame:
    """Explode each grid into one row per non-null data cell, with its row label (first cell) and column header."""
    rows = sheets.select(
        "url",
        *columns,
        get("grid", 0).alias("header"),
        posexplode("grid").alias("row_no", "row"),
    )
    id_cols = rows.columns[: len(columns) + 1]
    return (
        rows.select("*", get("row", 0).alias("row_key"))
        .select(
            *id_cols,
            "header",
            "row_no",
            "row_key",
            posexplode("row").alias("col_no", "cell"),
        )
        .filter((col("row_no") > 0) & (col("col_no") > 0) & col("cell").isNotNull())
        .select(
            *id_cols,
            "row_no",
            "col_no",
            "row_key",
            get("header", "col_no").alias("col_name"),
            "cell",
        )
    )


def unit_multiplier() -> Column:
    """Return the multiplier that converts a balance sheet's amounts to won, or null for other currencies."""
    label = col("unit_label")
    return coalesce(
        *(
            when(label.contains(unit), factor)
            for unit, factor in UNIT_MULTIPLIERS.items()
        )
    ).cast("long")


def parse_amount(cell: Column) -> Column:
    """Parse an integer with optional commas, or return null. Parentheses or a leading minus mark a negative."""
    normalised = regexp_replace(replace(cell, lit(",")), r"\A\(([0-9]+)\)\z", "-$1")
    return regexp_substr(normalised, lit(r"\A-?[0-9]+\z")).try_cast("long")


def _array_tail(items: Column) -> Column:
    return F.slice(items, 2, array_size(items))


def _count_non_null_cells(row: Column) -> Column:
    return array_size(array_compact(_array_tail(row)))


def extract_totals(sheets: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` with the current period's assets, liabilities and equity in won, and whether they balance."""
    rows = col("rows")

    def is_term_column(header: Column, col_index: Column) -> Column:
        has_values = exists(rows, lambda row: get(row, col_index).isNotNull())
        return (col_index > 0) & header.startswith(TERM_PREFIX) & has_values

    def get_total(row_key: str) -> Column:
        row = get(rows, array_position("row_keys", row_key).cast("int") - 1)
        return try_multiply(parse_amount(get(row, "term")), col("multiplier"))

    assets, liabilities, equity = (
        col(name).cast("decimal(20,0)") for name in TOTAL_LABELS
    )
    return (
        sheets.filter(col("status") == "ok")
        .withColumn(
            "rows",
            F.filter(
                _array_tail(col("grid")), lambda row: _count_non_null_cells(row) > 0
            ),
        )
        .withColumns(
            {
                "multiplier": unit_multiplier(),
                "term": array_position(
                    transform(get("grid", 0), is_term_column), True
                ).cast("int")
                - 1,
                "row_keys": transform(rows, lambda row: remove_whitespace(get(row, 0))),
            }
        )
        .select(
            *columns,
            "multiplier",
            *(get_total(row_key).alias(name) for name, row_key in TOTAL_LABELS.items()),
        )
        .withColumn("balanced", assets == liabilities + equity)
    )


def join_filings_to_sheets(
    filings: DataFrame, links: DataFrame, sheets: DataFrame, *columns: str
) -> DataFrame:
    """Join each filing to its balance sheet via its contents page. ``status`` reports which step failed, if any.

    Contents and viewer pages are joined first to avoid skew: filings without a contents page would otherwise
    all share a null ``viewer_url`` join key.
    """
    viewers = sheets.withColumnsRenamed(
        {"url": "viewer_url", "status": "viewer_status"}
    )
    links = links.withColumn(
        "viewer_url", coalesce("viewer_url", concat(lit("no link in "), "url"))
    )
    contents = join_summary(links, viewers, ["viewer_url"], "left").withColumn(
        "status",
        coalesce(nullif("status", lit("ok")), "viewer_status", lit("no_viewer")),
    )
    is_ok = col("status") == "ok"
    cell_count = aggregate(
        _array_tail(col("grid")),
        lit(0).cast("long"),
        lambda acc, row: acc + _count_non_null_cells(row),
    )
    file_name = format_string(
        "%s_%s_%d.csv", "section_marker", "statement_marker", "doc_no"
    )
    return (
        filings.withColumn("url", format_string(MAIN_URL, "rcp_no"))
        .join(contents, "url", "left")
        .select(
            "rcp_no",
            "crp_cd",
            coalesce("status", lit("no_main")).alias("status"),
            "section_marker",
            "statement_marker",
            "unit_label",
            when(is_ok, cell_count).alias("cell_count"),
            when(is_ok, file_name).alias("file_name"),
            when(is_ok, col("grid")).alias("grid"),
            *columns,
        )
    )
