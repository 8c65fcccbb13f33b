"""Parse annual financial ratios from company ratio pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    get,
    inline,
    isnull,
    lit,
    regexp_extract,
    replace,
    struct,
    transform,
    when,
)

from barloom.functions.markup import extract_row_cells, parse_table_grids
from barloom.functions.text import size_or_zero, number, trimmed
from barloom.operators.filings import get_latest_fetches, filter_by_page_kind
from barloom.operators.statements import cells

# Fiscal year column headers start with the year and month of the period end, e.g. "2020/12".
_PERIOD_PATTERN = r"\A([0-9]{4})/([0-9]{2})"


def extract_ratio_rows(pages: DataFrame, element_id: str) -> DataFrame:
    """Extract the ``cells`` of the row with ``element_id`` from each ratio page, or null if the row is missing."""
    row = extract_row_cells(col("page_text"), element_id)
    return get_latest_fetches(
        filter_by_page_kind(pages, "ratio").select(
            "url", "fetch_id", "stock_code", row.alias("cells")
        )
    )


def ratio_tables(pages: DataFrame) -> DataFrame:
    """Extract each ratio page's ``tables`` with period headers, setting ``reason`` if parsing was incomplete."""

    def has_period_header(table: Column) -> Column:
        return exists(
            get(table["grid"], 0), lambda header: trimmed(header).rlike(_PERIOD_PATTERN)
        )

    indexed_tables = transform(
        "grids", lambda grid, index: struct(index.alias("table_no"), grid.alias("grid"))
    )
    reason = when(exists("grids", isnull), "too_large").when(
        size_or_zero("tables") == 0, "no_ratio_table"
    )
    return get_latest_fetches(
        filter_by_page_kind(pages, "ratio")
        .withColumn("grids", parse_table_grids(col("page_text")))
        .withColumn("tables", F.filter(indexed_tables, has_period_header))
        .select("url", "fetch_id", "stock_code", "tables", reason.alias("reason"))
    )


def parse_ratio_values(pages: DataFrame) -> DataFrame:
    """Unpivot ``tables`` to one row per ratio and fiscal year. ``value`` is null for non-numeric cells."""
    header = trimmed("col_name")
    return (
        cells(
            pages.select("url", "stock_code", inline("tables")),
            "stock_code",
            "table_no",
        )
        .filter(header.rlike(_PERIOD_PATTERN))
        .select(
            "url",
            "stock_code",
            "table_no",
            "row_no",
            "col_no",
            trimmed("row_key").alias("ratio_name"),
            regexp_extract(header, _PERIOD_PATTERN, 1).cast("int").alias("fiscal_year"),
            regexp_extract(header, _PERIOD_PATTERN, 2)
            .cast("int")
            .alias("fiscal_month"),
            number(replace("cell", lit(","))).alias("value"),
        )
    )
