"""Test parsing of filing, statement and ratio pages. All pages, including the malformed ones, are synthetic."""

import datetime
import html
import random
from pathlib import Path

import pytest

from barloom.operators.filings import MAIN_URL, VIEWER_URL
from barloom.plans import disclosures
from barloom.sources.quarantine import read_quarantine
from barloom.sources.reports import get_latest_report_path
from barloom.sources.warehouse import open_table
from tests.rows import make_fetched_page, history, make_snapshot
from tests.support import assert_rows_equal, read_report_lines

UNIT_HTML = '<p align="RIGHT">(단위 : 천원)</p>'


def filing(
    number: str,
    date: str = "20200330",
    title: str = "사업보고서",
    remark: str = "",
    code: str = "007",
) -> str:
    fields = {
        "crp_cd": code,
        "rpt_nm": title,
        "rcp_no": number,
        "rcp_dt": date,
        "rmk": remark,
    }
    return (
        "<list>"
        + "".join(f"<{name}>{value}</{name}>" for name, value in fields.items())
        + "</list>"
    )


def result(*filings: str) -> str:
    return (
        f'<?xml version="1.0" encoding="utf-8"?>\n<result>{"".join(filings)}</result>'
    )


def make_contents_page(*sections: tuple[str, str]) -> str:
    script = "".join(
        f'text: "{title}", click: {call}; cnt++;' for title, call in sections
    )
    return f'<html><HEAD><script>{script}</script></HEAD><body>"연결재무제표",</body></html>'


def make_view_doc_call(number: str) -> str:
    return f"viewDoc('{number}', '2', '3', '4', '5', 'form.xsd')"


def make_viewer_url(number: str) -> str:
    return VIEWER_URL % (number, 2, 3, 4, 5)


def table(*rows: tuple[str, ...]) -> str:
    lines = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return "<table>" + "".join(f"<tr>{line}</tr>" for line in lines) + "</table>"


def make_viewer_page(
    sheet: str, unit: str = UNIT_HTML, after: str = "<table></table>"
) -> str:
    return f"<html><head><title>재 무 상 태 표</title></head><BODY><p>재무상태표</p>{unit}{sheet}{after}</BODY></html>"


def land_viewer_pages(land, **pages: str | None) -> str:
    return land(
        fetched_pages=[
            make_fetched_page(n, "viewer", url, text)
            for n, (url, text) in enumerate(pages.items())
        ]
    )


def test_filing_list_uses_only_latest_fetch_and_preserves_text(spark, land, out):
    edge_case_xml = "<list><crp_nm> A &amp; <![CDATA[<B>]]></crp_nm><crp_nm>second</crp_nm><rcp_no>007</rcp_no><rmk/></list>"
    pages = [
        *[make_fetched_page(1, "search", "good", result(edge_case_xml, edge_case_xml))]
        * 2,
        make_fetched_page(2, "search", "cut", result(filing("1"))),
        make_fetched_page(3, "search", "cut", result(filing("1"))[:-3]),
        make_fetched_page(4, "search", "null", None),
        make_fetched_page(5, "search", "none", result()),
    ]
    filings_df = disclosures.filing_list(spark, land(fetched_pages=pages), out)
    assert_rows_equal(
        filings_df,
        [
            ("good", row_no, " A & <B>", None, "007", None, None, None)
            for row_no in (0, 1)
        ],
    )
    assert_rows_equal(
        read_quarantine(spark, out, "search_pages").select("url"), [("cut",), ("null",)]
    )


def test_filing_search_filters_on_latest_listing(spark, land):
    first_listing = [
        filing("1"),
        filing(" 2 "),
        filing("10"),
        filing(""),
        filing("3", "19981231"),
        filing("4", "20200231"),
    ]
    second_listing = [
        filing("1", remark="유정"),
        filing("5", title="반기보고서"),
        filing("6", "20210101"),
        filing("7", code="X"),
    ]
    data_dir = land(
        fetched_pages=[
            make_fetched_page(1, "search", "a", result(*first_listing)),
            make_fetched_page(2, "search", "b", result(*second_listing)),
        ]
    )

    def search_filings(**filters) -> dict[str, int]:
        return {
            row.rcp_no: row.doc_no
            for row in disclosures.filing_search(spark, data_dir, **filters).collect()
        }

    assert search_filings() == {"6": 0, "2": 1, "10": 2, "7": 0}
    assert search_filings(companies=["007"], since="19980101", final_only=False) == {
        "6": 0,
        "2": 1,
        "10": 2,
        "1": 3,
        "3": 4,
    }
    assert search_filings(report_type="반기") == {"5": 0}


def test_sections_are_selected_by_priority_and_end_at_next_entry(spark, land):
    pages = {
        "priority": make_contents_page(
            ("재무제표", make_view_doc_call("1")),
            ("연 결 재 무 제 표", make_view_doc_call("2")),
        ),
        "no_call": make_contents_page(
            ("재 무 제 표", "return false"), ("주석", make_view_doc_call("3"))
        ),
        "short_call": make_contents_page(("연결재무제표", "viewDoc('1', '2')")),
        "body_only": make_contents_page(("재무제표 주석", make_view_doc_call("4"))),
        "null": None,
    }
    data_dir = land(
        fetched_pages=[
            make_fetched_page(n, "main", url, text)
            for n, (url, text) in enumerate(pages.items())
        ]
    )
    assert_rows_equal(
        disclosures.filing_section_links(spark, data_dir),
        [
            ("priority", "ok", "연 결 재 무 제 표", make_viewer_url("2")),
            ("no_call", "no_link", "재 무 제 표", None),
            ("short_call", "no_link", "연결재무제표", None),
            ("body_only", "no_section", None, None),
            ("null", "no_section", None, None),
        ],
    )


def test_heading_status_reports_first_missing_element(spark, land):
    data_dir = land_viewer_pages(
        land,
        nested=make_viewer_page(
            table(), "</td><TD ALIGN='RIGHT'><p>&nbsp;단위 <b>:</b> 원</p></TD>"
        ),
        lower_case=make_viewer_page(table(), '<p align="right">원</p>'),
        repeated=make_viewer_page(table(), after="재무상태표<table></table>"),
        commented=make_viewer_page(table(), after="<!-- <table></table> -->"),
        title_only="<html><head><title>재무상태표</title></head><body></body></html>",
        null=None,
    )
    assert_rows_equal(
        disclosures.statement_headings(spark, data_dir),
        [
            ("nested", "ok", "재무상태표", "단위 : 원", 2),
            ("lower_case", "no_unit", "재무상태표", None, 2),
            ("repeated", "no_table", "재무상태표", "(단위 : 천원)", 1),
            ("commented", "no_table", "재무상태표", "(단위 : 천원)", 1),
            ("title_only", "no_statement", None, None, None),
            ("null", "no_statement", None, None, None),
        ],
    )


def test_merged_cells_expand_across_rowspan_and_colspan(spark, land):
    sheet = """<TABLE><tr><TH>과목</TH><th colspan="2">제 1 기</th></tr>
        <tr><td rowspan=2>&nbsp;R&amp;D<br/>자 산</td><td></td><td rowspan="9">7</td><td>wide</td></tr>
        <tr><td><b>8</b></td></tr><tr></tr></TABLE>"""
    assert_rows_equal(
        disclosures.statement_cells(
            spark, land_viewer_pages(land, page=make_viewer_page(sheet, unit=""))
        ).drop("url"),
        [
            (1, 1, "R&D자 산", "제 1 기", ""),
            (1, 2, "R&D자 산", "제 1 기", "7"),
            (1, 3, "R&D자 산", None, "wide"),
            (2, 1, "R&D자 산", "제 1 기", "8"),
            (2, 2, "R&D자 산", "제 1 기", "7"),
            (3, 2, None, "제 1 기", "7"),
        ],
    )


def test_large_table_round_trips_through_html(spark, land):
    rng = random.Random(2)
    grid = [
        ["".join(rng.choices("가나<>&\"',1", k=6)) for _ in range(4)]
        for _ in range(3000)
    ]
    data_dir = land_viewer_pages(
        land,
        page=make_viewer_page(table(*(tuple(map(html.escape, row)) for row in grid))),
    )
    expected = [
        (r, c, grid[r][0], grid[0][c], grid[r][c])
        for r in range(1, len(grid))
        for c in range(1, 4)
    ]
    assert_rows_equal(
        disclosures.statement_cells(spark, data_dir).drop("url"), expected
    )


def test_totals_use_current_period_and_convert_to_won(spark, land):
    def make_sheet(assets: str, liabilities: str, equity: str) -> str:
        totals = zip(
            ("자 산 총 계", "부채총계", "자본총계", "자본총계"),
            (assets, liabilities, equity, "1"),
        )
        return table(
            ("제목", "주석", "제 2 기", "제 1 기"),
            *((key, "4", amount, "9") for key, amount in totals),
        )

    data_dir = land_viewer_pages(
        land,
        deficit=make_viewer_page(make_sheet("1,000", "1,200", "(200)")),
        off=make_viewer_page(
            make_sheet("5", "7", "-1"), UNIT_HTML.replace("천", "백만")
        ),
        unreadable=make_viewer_page(make_sheet("9" * 17, "-", "")),
        dollars=make_viewer_page(
            make_sheet("3", "2", "1"), UNIT_HTML.replace("천원", "달러")
        ),
        empty=make_viewer_page(table()),
    )
    assert_rows_equal(
        disclosures.balance_sheet_totals(spark, data_dir),
        [
            ("deficit", 1000, 1_000_000, 1_200_000, -200_000, True),
            ("off", 1_000_000, 5_000_000, 7_000_000, -1_000_000, False),
            ("unreadable", 1000, None, None, None, None),
            ("dollars", None, None, None, None, None),
            ("empty", 1000, None, None, None, None),
        ],
    )


def test_account_lines_map_by_wording_similarity_or_section(spark, land):
    expected = {
        "머리말": (None, "unmapped"),
        "자 산": None,
        "Ⅰ. 유 동 자 산 (주석 4)": ("current_assets", "wording"),
        "2) 비유동자산": ("non_current_assets", "wording"),
        "매출채권 및 기타유동채권": ("receivables", "similarity"),
        "미술품": ("other_non_current_assets", "section"),
        "부채": None,
        "현금": ("other_liabilities", "section"),
        "자본": None,
        "이익잉여금(결손금)": ("retained_earnings", "wording"),
    }
    sheet = table(
        ("과목", "주석", "제 15 기"), *((key, "4", "(1,200)") for key in expected)
    )
    lines = disclosures.statement_account_mapping(
        spark, land_viewer_pages(land, page=make_viewer_page(sheet), null=None)
    ).collect()
    assert {(line.term_no, line.amount_won) for line in lines} == {(15, -1_200_000)}
    actual = {line.row_key: (line.account, line.matched_by) for line in lines}
    assert actual == {key: mapping for key, mapping in expected.items() if mapping}


def test_detail_lines_never_map_to_subtotals_and_preserve_maturity(spark, land):
    expected = [
        ("자산", None, None),
        ("유동자산", "current_assets", "subtotal"),
        ("매출채권", "receivables", "detail"),
        ("기타유동자산", "other_current_assets", "detail"),
        ("비유동자산", "non_current_assets", "subtotal"),
        ("장기매출채권", "long_term_receivables", "detail"),
        ("매출채권", "long_term_receivables", "detail"),
        ("기타비유동자산", "other_non_current_assets", "detail"),
        ("자산총계", "total_assets", "total"),
        ("부채", None, None),
        ("매입채무", "payables", "detail"),
        ("기타유동부채", "other_current_liabilities", "detail"),
        ("기타비유동부채", "other_non_current_liabilities", "detail"),
    ]
    sheet = table(("과목", "제 1 기"), *((key, "1") for key, *_ in expected))
    lines_df = disclosures.statement_account_mapping(
        spark, land_viewer_pages(land, page=make_viewer_page(sheet))
    )
    assert_rows_equal(
        lines_df.select("row_key", "account", "level"),
        [line for line in expected if line[1]],
    )


def test_wide_colspan_is_expanded_and_oversized_colspan_is_reported(spark, land):
    spans = {"wide": 1500, "absurd": 10**12}
    sheet = "<table><tr></tr><tr><td>key</td><td colspan={}>1</td></tr></table>"
    data_dir = land_viewer_pages(
        land,
        **{url: make_viewer_page(sheet.format(span)) for url, span in spans.items()},
    )
    assert_rows_equal(
        disclosures.statement_cells(spark, data_dir).groupBy("url").count(),
        [("wide", 1500)],
    )
    statuses_df = disclosures.statement_headings(spark, data_dir).select(
        "url", "status"
    )
    assert_rows_equal(statuses_df, [("wide", "ok"), ("absurd", "too_large")])


def test_export_records_all_failures_and_is_overwritten_on_rerun(spark, land, out):
    sheet = table(("과목", "제 1 기"), ('현금 "등"', "1,200"))
    main_pages = {
        n: make_contents_page(("재무제표", make_view_doc_call(n))) for n in "12345"
    } | {"6": make_contents_page(("재무제표", "")), "7": None}
    viewer_pages = {
        "1": make_viewer_page(sheet),
        "2": make_viewer_page(sheet, after=""),
        "3": make_viewer_page(sheet, unit=""),
        "4": "",
    }
    pages = [
        ("search", "list", result(*map(filing, "12345678"))),
        *(("main", MAIN_URL % number, text) for number, text in main_pages.items()),
        *(
            ("viewer", make_viewer_url(number), text)
            for number, text in viewer_pages.items()
        ),
    ]
    data_dir = land(
        fetched_pages=[make_fetched_page(n, *page) for n, page in enumerate(pages)] * 2
    )
    export_df = disclosures.filing_statement_export(
        spark, data_dir, out, loose_files=True
    )
    exported = {row.rcp_no: row for row in export_df.collect()}
    statuses = [
        "ok",
        "no_table",
        "no_unit",
        "no_statement",
        "no_viewer",
        "no_link",
        "no_section",
        "no_main",
    ]
    assert [exported[number].status for number in "12345678"] == statuses
    assert exported["1"][3:] == (
        "재무제표",
        "재무상태표",
        "(단위 : 천원)",
        1,
        "재무제표_재무상태표_7.csv",
    )
    assert exported["3"][3:] == ("재무제표", "재무상태표", None, None, None)
    partition_dir = Path(
        get_latest_report_path(spark, out, "statements"),
        "crp_cd=007",
        f"file_name={exported['1'].file_name}",
    )
    assert read_report_lines(partition_dir) == ["과목,제 1 기", '"현금 ""등""","1,200"']
    statement_csv = disclosures.exported_statement(
        spark, out, "007", exported["1"].file_name
    )
    assert statement_csv.splitlines() == read_report_lines(partition_dir)
    assert (
        len(read_report_lines(get_latest_report_path(spark, out, "failed_filings")))
        == 1 + 7
    )

    assert disclosures.filing_statement_export(
        spark, data_dir, out, companies=["other"]
    ).isEmpty()
    assert not list(
        Path(get_latest_report_path(spark, out, "statements")).glob("crp_cd=*")
    )
    assert (
        disclosures.exported_statement(spark, out, "007", exported["1"].file_name)
        == statement_csv
    )
    disclosures.filing_statement_export(spark, land(), out, companies=["007"])
    with pytest.raises(FileNotFoundError):
        disclosures.exported_statement(spark, out, "007", exported["1"].file_name)


def test_ratio_cells_require_exactly_one_text_node(spark, land, out):
    ignored_html = """<script>"<tr id='p_grid1_10'><td>script</td></tr>"</script>
        <!-- <tr id="p_grid1_10"><td>comment</td></tr> --><tr id="p_grid1_100"><td>other</td></tr>"""
    row_html = """<TR class=x ID='p_grid1_10'><th>name</th><TD> 1&amp;2 </TD><td><i><b>-3</b></i></td><td></td>
        <td>4<sup>E</sup></td><td> <b>5</b></td></TR><tr id="p_grid1_10"><td>second</td></tr>"""
    pages = [
        make_fetched_page(1, "ratio", "a", ignored_html + row_html),
        make_fetched_page(2, "ratio", "b", row_html),
        make_fetched_page(3, "ratio", "b", None),
    ]
    cells_df = disclosures.ratio_row_scrape(spark, land(fetched_pages=pages), out)
    assert_rows_equal(
        cells_df.select("cell_no", "cell"),
        enumerate([" 1&2 ", "-3", None, None, None], 1),
    )
    assert_rows_equal(
        read_quarantine(spark, out, "ratio_pages").select("url"), [("b",)]
    )


def test_yearly_ratios_are_parsed_as_numbers_by_fiscal_year(spark, land):
    ratio_table = table(
        ("구분", "2019/12", " 2020/06(E)", "비고"),
        (" ROE ", "-1,204.5", "N/A", "9"),
        ("PER", "&nbsp;7"),
    )
    pages = [
        make_fetched_page(1, "ratio", "a", table(("", "2000/12"), ("old", "1"))),
        *[make_fetched_page(2, "ratio", "a", ratio_table)] * 2,
    ]
    data_dir = land(
        fetched_pages=[
            *pages,
            make_fetched_page(3, "ratio", "null", None),
            make_fetched_page(4, "ratio", "bare", "error"),
        ]
    )
    assert_rows_equal(
        disclosures.yearly_ratios(spark, data_dir).select(
            "ratio_name", "fiscal_year", "fiscal_month", "value"
        ),
        [("ROE", 2019, 12, -1204.5), ("ROE", 2020, 6, None), ("PER", 2019, 12, 7.0)],
    )


def test_yearly_ratios_read_all_tables_and_quarantine_pages_without_ratio_table(
    spark, land, out
):
    menu_table = table(("home", "news"))
    roe_table = table(("", "2019/12"), ("ROE", "1"))
    per_table = table(("", "2020/12"), ("PER", "2"))
    pages = [
        make_fetched_page(
            1, "ratio", "full", menu_table + roe_table + table(("layout", per_table))
        ),
        make_fetched_page(2, "ratio", "menu", menu_table),
    ]
    ratios_df = disclosures.yearly_ratios(spark, land(fetched_pages=pages), out)
    assert_rows_equal(
        ratios_df.select("table_no", "ratio_name", "value"),
        [(1, "ROE", 1.0), (3, "PER", 2.0)],
    )
    assert_rows_equal(
        read_quarantine(spark, out, "ratio_tables").select("url", "reason"),
        [("menu", "no_ratio_table")],
    )


# Fields: filing number, company code, date, title suffix, section, assets, equity. Liabilities are always 50.
ANNUAL_REPORTS = [
    ("1", "007", "20190330", "(2018.12)", "재무제표", "100", "50"),
    ("2", "007", "20200101", "(2019.12)", "재무제표", "999", "50"),
    ("3", "007", "20200102", "(2019.12)", "재무제표", "150", "100"),
    ("4", "007", "20200103", "(2016.12)", "재무제표", "10", "(40)"),
    ("5", "007", "20210330", "(2020.12)", "연결재무제표", "300", "250"),
    ("6", "007", "20210330", "", "재무제표", "1", "1"),
    ("7", "008", "20210330", "(2020.12)", "재무제표", "-", "25"),
]


def make_annual_report_pages() -> list[dict]:
    filings = [filing("8", "20210401", "사업보고서 (2020.12)")]
    pages = []
    for number, code, date, period, section, assets, equity in ANNUAL_REPORTS:
        sheet = table(
            ("과목", "제 1 기"),
            ("자산총계", assets),
            ("부채총계", "50"),
            ("자본총계", equity),
        )
        filings.append(filing(number, date, f"사업보고서 {period}", code=code))
        pages.append(
            (
                "main",
                MAIN_URL % number,
                make_contents_page((section, make_view_doc_call(number))),
            )
        )
        pages.append(("viewer", make_viewer_url(number), make_viewer_page(sheet)))
    return [
        make_fetched_page(n, *page)
        for n, page in enumerate([("search", "list", result(*filings)), *pages])
    ] * 2


def test_company_year_financials_use_latest_valid_report_and_accumulate_across_runs(
    spark, land, out
):
    data_dir = land(fetched_pages=make_annual_report_pages())
    expected_008 = [
        ("008", 2020, "7", "20210330", False, None, 50_000, 25_000, 200.0, None)
    ]
    expected_007 = [
        ("007", 2016, "4", "20200103", False, 10_000, 50_000, -40_000, None, None),
        ("007", 2018, "1", "20190330", False, 100_000, 50_000, 50_000, 100.0, None),
        ("007", 2019, "3", "20200102", False, 150_000, 50_000, 100_000, 50.0, 50.0),
        ("007", 2020, "5", "20210330", True, 300_000, 50_000, 250_000, 20.0, None),
    ]
    assert_rows_equal(
        disclosures.company_year_financials(spark, data_dir, out, ["008"]), expected_008
    )
    assert_rows_equal(
        disclosures.company_year_financials(spark, data_dir, out, ["007"]), expected_007
    )
    financials_table = open_table(
        spark, out, disclosures.FINANCIALS_TABLE, disclosures.FINANCIALS_LAYOUT
    )
    assert_rows_equal(financials_table.read(), expected_007 + expected_008)
    unused_reports = [
        line.split(",")[1::2]
        for line in read_report_lines(
            get_latest_report_path(spark, out, "unused_reports")
        )[1:]
    ]
    assert unused_reports == [
        ["2", "superseded"],
        ["6", "no_fiscal_year"],
        ["8", "no_main"],
    ]


def test_fundamentals_panel_is_point_in_time_correct(spark, land, out):
    def make_snapshot_on_day(row_id: int, day: int, **fields: str) -> dict:
        return make_snapshot(
            row_id,
            " 007",
            received_at=datetime.datetime(2020, 1, day, 13),
            listed_stock="3",
            **fields,
        )

    snapshots = [
        make_snapshot_on_day(1, 1, earnings_per_share="1"),
        make_snapshot_on_day(2, 1, earnings_per_share="+5", bookvalue_per_share="20"),
    ]
    snapshots.append(make_snapshot_on_day(3, 3, earnings_per_share="-5"))
    bars = history("007", [10, 10, 10, 10, 0]) * 2 + history("other", [7])
    data_dir = land(
        fetched_pages=make_annual_report_pages(), day_bars=bars, snapshot_feed=snapshots
    )
    financials_2018 = (2018, "1", 50_000, 100.0)
    financials_2019 = (2019, "3", 100_000, 50.0)
    expected = [
        ("007", "20200101", 10, None, None, None, None, *financials_2018),
        ("007", "20200102", 10, 2, 30_000.0, 2.0, 0.5, *financials_2018),
        ("007", "20200103", 10, 2, 30_000.0, 2.0, 0.5, *financials_2019),
        ("007", "20200104", 10, 3, 30_000.0, None, None, *financials_2019),
        ("other", "20200101", 7, *[None] * 8),
    ]
    assert_rows_equal(
        disclosures.daily_fundamentals_panel(spark, data_dir, out), expected
    )
    assert_rows_equal(
        disclosures.daily_fundamentals_panel(spark, data_dir, out, ["007"], "20200102"),
        expected[:2],
    )
    assert_rows_equal(
        open_table(spark, out, disclosures.PANEL_TABLE, disclosures.PANEL_LAYOUT)
        .read()
        .drop("year"),
        expected,
    )


def test_price_reactions_use_last_bar_before_filing_as_baseline(spark, land):
    pages = [
        make_fetched_page(
            1,
            "search",
            "a",
            result(filing("old", "20200103"), filing("early", "20200101")),
        ),
        make_fetched_page(
            2,
            "search",
            "a",
            result(
                filing("late", "20200107"), filing("late", "20200107"), filing("x", "0")
            ),
        ),
    ]
    data_dir = land(
        fetched_pages=pages, day_bars=history("007", [100, 0, 110, 1, 1, 200, 150])
    )
    assert_rows_equal(
        disclosures.filing_price_reaction(spark, data_dir).drop("crp_cd", "rcp_dt"),
        [("old", "20200101", 100, 10.0, 50.0), ("late", "20200106", 200, -25.0, None)],
    )
