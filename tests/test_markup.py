"""Check regex-based HTML parsing against the standard library's HTML parser on random synthetic pages."""

import random
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder

from pyspark.sql.functions import col, lit

from barloom.functions.markup import extract_row_cells, parse_table_layout

TEXTS = [
    "",
    "",
    "가 나",
    " 1,200 ",
    "&lt;td&gt;",
    "R&amp;D",
    "&nbsp;",
    "&#44032;",
    "a < b",
    "1 > 0",
    "\n",
]
DECOYS = [
    "<br>",
    "<BR/>",
    "<!-- <td>x</td> -->",
    "<script>'<table><tr id=row>'</script>",
    '<img alt="<td>">',
]
ATTRIBUTES = [
    "",
    "",
    " align=RIGHT",
    ' ALIGN="right"',
    " title='a>b' Align = 'RIGHT'",
    ' x="align=RIGHT"',
    " nowrap",
]
ROW_IDS = ["", ' id="row"', " class=a ID='row'", ' id="row1"', ' data-id="row"']


def generate_random_page(rng: random.Random) -> str:
    def make_element(name: str, attributes: str, children: list[str]) -> str:
        return f"<{rng.choice([name, name.upper()])}{attributes}>{''.join(children)}</{name}>"

    def make_content(depth: int) -> list[str]:
        def make_node() -> str:
            if depth and rng.random() < 0.4:
                return make_element(
                    rng.choice(["b", "div"]),
                    rng.choice(ATTRIBUTES),
                    make_content(depth - 1),
                )
            return rng.choice(TEXTS * 2 + DECOYS)

        return [make_node() for _ in range(rng.choice([1, 1, 2]))]

    def make_row() -> str:
        names = rng.choices(["td", "td", "th"], k=rng.randrange(4))
        cells = [
            make_element(name, rng.choice(ATTRIBUTES), make_content(2))
            for name in names
        ]
        return make_element("tr", rng.choice(ROW_IDS), cells)

    tables = [
        make_element("table", "", [make_row() for _ in range(rng.randrange(4))])
        for _ in range(rng.randrange(3))
    ]
    return "".join([*make_content(2), *tables])


class ReferenceTreeParser(HTMLParser):
    """Parse HTML into an element tree, converting comments to empty elements and dropping script text."""

    def __init__(self, page: str):
        super().__init__()
        self.builder = TreeBuilder()
        self.feed(f"<page>{page}</page>")
        self.root = self.builder.close()

    def handle_starttag(self, tag, attrs):
        self.builder.start(tag, dict(attrs))
        if tag in ("br", "img", "comment"):
            self.builder.end(tag)

    def handle_endtag(self, tag):
        if tag != "br":
            self.builder.end(tag)

    def handle_comment(self, data):
        self.handle_starttag("comment", [])

    def handle_data(self, data):
        if not self.cdata_elem:
            self.builder.data(data)


def only_text(element: Element) -> str | None:
    if len(element) == 1 and not element.text and not element[0].tail:
        return only_text(element[0])
    return None if len(element) else element.text


def parse_as_tree(page: str) -> dict:
    root = ReferenceTreeParser(page).root
    label = root.find(".//*[@align='RIGHT']")
    row = root.find(".//tr[@id='row']")
    tables = root.findall("table")
    layout = {
        "label": None if label is None else "".join(label.itertext()),
        "table_count": len(tables),
        "grid": [
            ["".join(cell.itertext()) for cell in cells]
            for table in tables[:1]
            for cells in table
        ],
    }
    return {
        "page": page,
        "layout": layout,
        "cells": None if row is None else list(map(only_text, row.iter("td"))),
    }


def test_random_pages_match_reference_parser(spark):
    pages = [generate_random_page(random.Random(seed)) for seed in range(2000)]
    page_col = col("page")
    parsed_df = spark.createDataFrame(zip(pages), "page string").withColumns(
        {
            "layout": parse_table_layout(page_col),
            "cells": extract_row_cells(page_col, "row"),
        }
    )
    for row in parsed_df.collect():
        assert row.asDict(recursive=True) == parse_as_tree(row.page)


def test_unclosed_label_ends_with_parent_and_truncated_page_keeps_cells(spark):
    page = '<td><p align="RIGHT">단위 <b>원</b></td>after<table><tr><td>a<td>b<tr><td>c</td><td class="'
    layout = spark.range(1).select(parse_table_layout(lit(page))).first()[0]
    assert (layout.label, layout.grid) == ("단위 원", [["a", "b"], ["c", ""]])
