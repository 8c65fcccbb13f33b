"""Compare the page-parsing jobs with plain Python reference implementations on the sample crawl."""

import datetime
import html
import re
from collections import Counter
from contextlib import suppress
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from barloom.operators.filings import FILING_FIELDS, LISTED_FIELDS, MAIN_URL
from barloom.plans import disclosures
from barloom.plans.disclosures_sql import FILING_SECTION_LINKS
from tests.support import assert_rows_equal, connect_duckdb


def read_fetches(sample: str, page_kind: str) -> list[tuple[str, str]]:
    query = "SELECT url, coalesce(page_text, '') FROM fetched_pages WHERE page_kind = ? ORDER BY fetch_id"
    return connect_duckdb(sample).execute(query, [page_kind]).fetchall()


def read_latest_pages(sample: str, page_kind: str) -> dict[str, str]:
    """Return the latest page text for each URL, ordered by each URL's latest fetch."""
    pages = {}
    for url, page in read_fetches(sample, page_kind):
        pages.pop(url, None)
        pages[url] = page
    return pages


def strip_html(markup: str) -> str:
    return html.unescape(re.sub("<[^>]*>", "", markup))


def is_date(dt: str) -> bool:
    with suppress(ValueError):
        return bool(re.fullmatch("[0-9]{8}", dt) and datetime.date.fromisoformat(dt))
    return False


def parse_filings(page: str) -> list[dict[str, str]]:
    def get_child_text(filing: minidom.Element, name: str) -> str:
        return "".join(
            node.data
            for child in filing.getElementsByTagName(name)[:1]
            for node in child.childNodes
        )

    with suppress(ExpatError):
        elements = minidom.parseString(page).getElementsByTagName("list")
        return [
            {name: get_child_text(filing, name) for name in FILING_FIELDS}
            for filing in elements
        ]
    return []


def parse_trimmed_filings(pages) -> list[dict[str, str]]:
    return [
        {name: value.strip() for name, value in filing.items()}
        for page in pages
        for filing in parse_filings(page)
    ]


def parse_table_grid(table: str) -> dict[tuple[int, int], str]:
    grid = {}
    for r, row in enumerate(re.findall("(?is)<tr>(.*?)</tr>", table)):
        for attributes, cell in re.findall("(?is)<t[dh]([^>]*)>(.*?)</t[dh]>", row):
            c = next(
                column for column in range(len(grid) + 1) if (r, column) not in grid
            )
            spans = {
                name: int(size)
                for name, size in re.findall(r'(row|col)span="(\d+)"', attributes)
            }
            for dr in range(spans.get("row", 1)):
                grid.update(
                    {
                        (r + dr, c + dc): strip_html(cell).strip()
                        for dc in range(spans.get("col", 1))
                    }
                )
    return grid


class Sheet:
    def __init__(self, page: str):
        body = "".join(re.split("(?i)<body>", page)[1:])
        self.marker = next(
            (marker for marker in ("재 무 상 태 표", "재무상태표") if marker in body),
            None,
        )
        section = body.split(self.marker)[1] if self.marker else ""
        unit_match = re.search(
            r"""(?is)<(\w+)[^>]* align=["']?(?-i:RIGHT)\b[^>]*>(.*?)</\1>""", section
        )
        tables = re.split("(?i)<table", section)[1:]
        grid = parse_table_grid(tables[0]) if len(tables) > 1 else {}
        self.unit = unit_match and strip_html(unit_match[2]).strip()
        self.table_count = len(tables) if self.marker else None
        self.cells = [
            (r, c, grid.get((r, 0)), grid.get((0, c)), grid[r, c])
            for r, c in sorted(grid)
            if r and c
        ]
        checks = {
            "no_statement": not self.marker,
            "no_unit": not unit_match,
            "no_table": len(tables) < 2,
            "ok": True,
        }
        self.status = next(status for status, applies in checks.items() if applies)

    def total(self, row_key: str, multiplier: int | None) -> int | None:
        period_col = min(
            (c for _, c, _, name, _ in self.cells if (name or "").startswith("제")),
            default=None,
        )
        row = next(
            (
                r
                for r, _, key, _, _ in self.cells
                if "".join((key or "").split()) == row_key
            ),
            None,
        )
        cell = next(
            (
                cell.replace(",", "")
                for r, c, _, _, cell in self.cells
                if (r, c) == (row, period_col)
            ),
            "",
        )
        if multiplier and re.fullmatch(r"-?[0-9]+|\([0-9]+\)", cell):
            value = multiplier * int(cell.replace("(", "-").rstrip(")"))
            return value if -(2**63) <= value < 2**63 else None
        return None


@pytest.fixture(scope="module")
def sheets(sample) -> dict[str, Sheet]:
    return {
        url: Sheet(page) for url, page in read_latest_pages(sample, "viewer").items()
    }


@pytest.fixture(scope="module")
def annual_reports(sample) -> list[dict]:
    latest_filings = {
        filing["rcp_no"]: filing
        for filing in parse_trimmed_filings(
            read_latest_pages(sample, "search").values()
        )
    }
    reports, counts = [], Counter()
    for filing in sorted(
        latest_filings.values(),
        key=lambda filing: (filing["rcp_dt"], filing["rcp_no"]),
        reverse=True,
    ):
        has_valid_date = is_date(filing["rcp_dt"]) and filing["rcp_dt"] >= "19990101"
        if (
            filing["rcp_no"]
            and has_valid_date
            and "사업보고서" in filing["rpt_nm"]
            and "정" not in filing["rmk"]
        ):
            reports.append({**filing, "doc_no": counts[filing["crp_cd"]]})
            counts[filing["crp_cd"]] += 1
    return reports


def test_filing_list(spark, sample):
    expected = [
        (url, row_no, *(filing[name] or None for name in LISTED_FIELDS))
        for url, page in read_latest_pages(sample, "search").items()
        for row_no, filing in enumerate(parse_filings(page))
    ]
    assert expected
    assert_rows_equal(disclosures.filing_list(spark, sample), expected)


def test_filing_search(spark, sample, annual_reports):
    actual_df = disclosures.filing_search(spark, sample)
    assert annual_reports
    assert_rows_equal(
        actual_df,
        [[report[name] for name in actual_df.columns] for report in annual_reports],
    )


def test_statement_headings_and_cells(spark, sample, sheets):
    headings = [
        (url, sheet.status, sheet.marker, sheet.unit, sheet.table_count)
        for url, sheet in sheets.items()
    ]
    cells = [(url, *cell) for url, sheet in sheets.items() for cell in sheet.cells]
    assert cells
    assert_rows_equal(disclosures.statement_headings(spark, sample), headings)
    assert_rows_equal(disclosures.statement_cells(spark, sample), cells)


def test_balance_sheet_totals(spark, sample, sheets):
    expected = []
    for url, sheet in sheets.items():
        if sheet.status == "ok":
            multiplier = next(
                (
                    factor
                    for unit, factor in [("백만원", 10**6), ("천원", 1000), ("원", 1)]
                    if unit in sheet.unit
                ),
                None,
            )
            totals = [
                sheet.total(key, multiplier)
                for key in ("자산총계", "부채총계", "자본총계")
            ]
            expected.append(
                (
                    url,
                    multiplier,
                    *totals,
                    None if None in totals else totals[0] == totals[1] + totals[2],
                )
            )
    assert_rows_equal(disclosures.balance_sheet_totals(spark, sample), expected)


def test_filing_statement_export(spark, sample, sheets, annual_reports):
    links = {
        url: link
        for url, *link in connect_duckdb(sample).sql(FILING_SECTION_LINKS).fetchall()
    }
    expected = []
    for report in annual_reports:
        status, section, viewer_url = links.get(
            MAIN_URL % report["rcp_no"], ("no_main", None, None)
        )
        sheet = sheets.get(viewer_url, Sheet(""))
        if status == "ok":
            status = sheet.status if viewer_url in sheets else "no_viewer"
        file_info = (
            (len(sheet.cells), f"{section}_{sheet.marker}_{report['doc_no']}.csv")
            if status == "ok"
            else (None,) * 2
        )
        expected.append(
            (
                report["rcp_no"],
                report["crp_cd"],
                status,
                section,
                sheet.marker,
                sheet.unit,
                *file_info,
            )
        )
    assert_rows_equal(disclosures.filing_statement_export(spark, sample), expected)


def test_filing_price_reaction(spark, sample):
    filings = parse_trimmed_filings(page for _, page in read_fetches(sample, "search"))
    query = "SELECT stock_code, list_sort(list(DISTINCT (dt, close_price))) FROM day_bars WHERE close_price > 0"
    bars_by_code = dict(connect_duckdb(sample).sql(f"{query} GROUP BY 1").fetchall())
    expected = []
    for code, receipt_no, filing_date in {
        (filing["crp_cd"], filing["rcp_no"], filing["rcp_dt"]) for filing in filings
    }:
        bars = bars_by_code.get(code, [])
        base_idx = sum(dt < filing_date for dt, _ in bars) - 1
        if code and receipt_no and is_date(filing_date) and base_idx >= 0:
            returns = [
                (
                    100 * (bars[base_idx + n][1] / bars[base_idx][1] - 1)
                    if base_idx + n < len(bars)
                    else None
                )
                for n in (1, 5)
            ]
            expected.append((code, receipt_no, filing_date, *bars[base_idx], *returns))
    assert expected
    assert_rows_equal(disclosures.filing_price_reaction(spark, sample), expected)


def test_ratio_row_scrape(spark, sample):
    expected = [
        (
            url,
            cell_no,
            (
                strip_html(cell)
                if re.fullmatch("(<[^/>]*>)*[^<]+(</[^>]*>)*", cell)
                else None
            ),
        )
        for url, page in read_latest_pages(sample, "ratio").items()
        for row in re.findall("<tr[^>]*id=.p_grid1_10[\"'].*?</tr>", page)[:1]
        for cell_no, cell in enumerate(re.findall("<td[^>]*>(.*?)</td>", row), 1)
    ]
    assert expected
    assert_rows_equal(
        disclosures.ratio_row_scrape(spark, sample).drop("stock_code"), expected
    )
