"""Parse company filing search results and table-of-contents pages.

Pages are parsed before deduplicating to the latest fetch of each URL. Few pages are fetched twice,
and parsing first means that only the extracted values are shuffled, not the page source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    format_string,
    get,
    lead,
    length,
    posexplode,
    regexp_extract,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from barloom.functions.markup import (
    extract_after_marker,
    extract_inner_html,
    find_first_marker,
    parse_xml_records,
)
from barloom.functions.text import is_valid_date, text
from barloom.operators.asof import as_of_lookup
from barloom.operators.history import day_order_window, get_priced_bars
from barloom.operators.ordering import last_per_key, number_rows

# XML child elements of a filing in a search result, and the subset shown in the filing list.
FILING_FIELDS = (
    "crp_cls",
    "crp_nm",
    "crp_cd",
    "rpt_nm",
    "rcp_no",
    "flr_nm",
    "rcp_dt",
    "rmk",
)
LISTED_FIELDS = ("crp_nm", "rpt_nm", "rcp_no", "flr_nm", "rcp_dt", "rmk")
# The title of an annual report, and the remark on a filing that was corrected later.
ANNUAL_REPORT = "사업보고서"
CORRECTION_MARKER = "정"

# Titles of the financial statements section, consolidated ones first.
SECTION_MARKERS = ("연결재무제표", "연 결 재 무 제 표", "재무제표", "재 무 제 표")
# URL templates for a filing's table of contents and for a single section.
MAIN_URL = "http://filings.example/main.do?rcpNo=%s"
VIEWER_URL = "http://filings.example/report/viewer.do?rcpNo=%s&dcmNo=%s&eleId=%s&offset=%s&length=%s&dtd=dart3.xsd"


@dataclass(frozen=True)
class FilingSearch:
    """Filing search criteria. An empty ``companies`` matches all companies."""

    companies: Sequence[str] = ()
    since: str = "19990101"
    report_type: str = ANNUAL_REPORT
    final_only: bool = True


def filter_by_page_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter(col("page_kind") == kind)


def get_latest_fetches(parsed_pages: DataFrame) -> DataFrame:
    return last_per_key(parsed_pages, ["url"], ["fetch_id"])


def parse_search_results(pages: DataFrame) -> DataFrame:
    """Parse each fetched search page into a ``filings`` array, which is null if the XML is malformed."""
    filings = parse_xml_records(col("page_text"), "list", FILING_FIELDS)
    return filter_by_page_kind(pages, "search").select(
        "url", "fetch_id", filings.alias("filings")
    )


def explode_filings(results: DataFrame) -> DataFrame:
    """Explode search results into one row per filing, with a 0-based ``row_no`` and the raw fields."""
    filings = results.select(
        "url", "fetch_id", posexplode("filings").alias("row_no", "filing")
    )
    return filings.select("url", "fetch_id", "row_no", "filing.*")


def find_filings(results: DataFrame, search: FilingSearch) -> DataFrame:
    """Filter each filing's latest record by ``search`` and add a 0-based ``doc_no`` per company, newest first."""
    records = explode_filings(get_latest_fetches(results)).withColumns(
        {name: text(name) for name in FILING_FIELDS}
    )
    filings = (
        last_per_key(
            records.filter(col("rcp_no") != ""), ["rcp_no"], ["fetch_id", "row_no"]
        )
        .filter(is_valid_date("rcp_dt") & (col("rcp_dt") >= search.since))
        .filter(col("rpt_nm").contains(search.report_type))
    )
    if search.final_only:
        filings = filings.filter(~col("rmk").contains(CORRECTION_MARKER))
    if search.companies:
        filings = filings.filter(col("crp_cd").isin(*search.companies))
    detail_columns = ["crp_nm", "rpt_nm", "rcp_dt"]
    newest_first = [desc("rcp_dt"), desc("rcp_no")]
    numbered = number_rows(
        filings.select("rcp_no", "crp_cd", *detail_columns),
        ["crp_cd"],
        newest_first,
        "place",
    )
    return numbered.select(
        "rcp_no",
        "crp_cd",
        (col("place") - 1).cast("int").alias("doc_no"),
        *detail_columns,
    )


def extract_section_links(pages: DataFrame) -> DataFrame:
    """Extract the financial statements section title and viewer URL from each table-of-contents page.

    The script in ``<head>`` lists each section as a quoted title, a ``viewDoc(...)`` call and ``cnt++``.
    """
    head, title_suffix = col("head"), '",'
    entry = substring_index(
        extract_after_marker(head, SECTION_MARKERS, title_suffix), "cnt++", 1
    )
    quoted_args = split(regexp_extract(entry, r"viewDoc\(([^)]*)\)", 1), ", ")
    num_url_args = VIEWER_URL.count("%s")
    viewer_url = format_string(
        VIEWER_URL, *(get("arguments", i) for i in range(num_url_args))
    )
    status = (
        when(col("section_marker").isNull(), "no_section")
        .when(col("viewer_url").isNull(), "no_link")
        .otherwise("ok")
    )
    parsed_pages = (
        filter_by_page_kind(pages, "main")
        .withColumn("head", extract_inner_html(col("page_text"), "head"))
        .select(
            "url",
            "fetch_id",
            find_first_marker(head, SECTION_MARKERS, title_suffix).alias(
                "section_marker"
            ),
            transform(
                quoted_args, lambda value: substring(value, 2, length(value) - 2)
            ).alias("arguments"),
        )
    )
    return (
        get_latest_fetches(parsed_pages)
        .withColumn(
            "viewer_url", when(array_size("arguments") >= num_url_args, viewer_url)
        )
        .select("url", status.alias("status"), "section_marker", "viewer_url")
    )


def compute_price_reactions(
    results: DataFrame, day_bars: DataFrame, horizons: Sequence[int] = (1, 5)
) -> DataFrame:
    """Compute percentage returns from the last close before each filing to the closes ``horizons`` bars later."""
    filing_keys = ["crp_cd", "rcp_no", "rcp_dt"]
    filings = (
        explode_filings(results)
        .select(*(text(name).alias(name) for name in filing_keys))
        .filter((col("crp_cd") != "") & (col("rcp_no") != "") & is_valid_date("rcp_dt"))
        .distinct()
    )
    close = col("close_price")
    forward_returns = {
        f"return_{horizon}": 100.0
        * (lead(close, horizon).over(day_order_window()) - close)
        / close
        for horizon in horizons
    }
    base_prices = (
        get_priced_bars(day_bars)
        .withColumns(forward_returns)
        .withColumnsRenamed(
            {"stock_code": "crp_cd", "dt": "base_dt", "close_price": "base_close"}
        )
    )
    return (
        as_of_lookup(
            filings, base_prices, ["crp_cd"], "rcp_dt", "base_dt", strictly_before=True
        )
        .filter(col("base_dt").isNotNull())
        .select(*filing_keys, "base_dt", "base_close", *forward_returns)
    )
