"""Column expressions for parsing HTML and XML.

Fragments are extracted with native string functions in the JVM. Arrow UDFs handle what Spark has no
built-in for: checking that XML is well-formed, decoding entities and expanding merged cells. HTML is
tokenized with a single regex, which is several times faster than building a tree.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from html import unescape
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, regexp_extract, split, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barloom.functions.batches import map_arrow_batches
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# (lowercase name, attributes, trailing text). The name is e.g. '/td' for an end tag and '' for a comment or script.
Tag = tuple[str, str | None, str]

# Elements that have no end tag, per the HTML standard.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# A few bytes of markup can expand to a billion cells. Tables over this limit get a null grid so they can be reported.
MAX_GRID_CELLS = 5_000_000
# Limits the pages held as Python objects at once, since pages and their cells grow several times larger in that form.
_PAGES_PER_BATCH = 32
# Worker memory use is several times the batch size, and larger batches do not speed up parsing.
_BYTES_PER_BATCH = 256 << 10

_MARKUP = re.compile(
    r"""< (?: !--.*?(?:-->|\Z) | [!?][^>]*+>
            | script[\s>].*?(?:</script\s*>|\Z) | style[\s>].*?(?:</style\s*>|\Z)
            | (/?[a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?+)*+) (?:>|\Z) )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)


def extract_inner_html(page: Column, tag: str) -> Column:
    """Return the inner HTML of the page's first ``tag`` element, or an empty string if there is none."""
    return regexp_extract(page, rf"(?is)<{tag}(?:\s[^>]*)?>(.*?)(?:</{tag}\s*>|\z)", 1)


def find_first_marker(
    source: Column, markers: Sequence[str], suffix: str = ""
) -> Column:
    """Return the first of ``markers``, in priority order, that occurs in the source followed by ``suffix``."""
    return coalesce(
        *(when(source.contains(marker + suffix), marker) for marker in markers)
    )


def extract_after_marker(
    source: Column, markers: Sequence[str], suffix: str = ""
) -> Column:
    """Return the text after the highest-priority marker found, up to its next occurrence or the end of the source."""
    return coalesce(
        *(get(split(source, re.escape(marker + suffix), 3), 1) for marker in markers)
    )


def parse_xml_records(page: Column, tag: str, fields: Sequence[str]) -> Column:
    """Parse each ``tag`` element into a struct of string ``fields``, in page order. Return null for malformed XML."""

    def parse_records(source: str) -> list[dict] | None:
        try:
            root = ElementTree.fromstring(source)
        except ElementTree.ParseError:
            return None
        return [
            {name: element.findtext(name) or None for name in fields}
            for element in root.iter(tag)
        ]

    schema = f"array<struct<{', '.join(f'{name} string' for name in fields)}>>"
    return _parse_batch(page, parse_records, schema)


def parse_table_layout(fragment: Column) -> Column:
    """Return a fragment's first right-aligned ``label``, its ``table_count`` and its first table as a ``grid``."""

    def parse_layout(source: str) -> dict:
        tags = _parse_tags(source)
        label_idx = next(
            (
                idx
                for idx, tag in enumerate(tags)
                if _get_attribute(tag, "align") == "RIGHT"
            ),
            None,
        )
        table_indices = _find_tag_indices(tags, "table")
        return {
            "label": (
                None
                if label_idx is None
                else "".join(text for _, _, text in _extract_element(tags, label_idx))
            ),
            "table_count": len(table_indices),
            "grid": (
                _build_grid(_extract_element(tags, table_indices[0]))
                if table_indices
                else []
            ),
        }

    return _parse_batch(
        fragment,
        parse_layout,
        "struct<label string, table_count int, grid array<array<string>>>",
    )


def parse_table_grids(page: Column) -> Column:
    """Parse every table into a grid, in page order. A table's grid excludes the contents of its nested tables."""

    def parse_grids(source: str) -> list:
        tables, open_tables = [], []
        for tag in _parse_tags(source):
            if tag[0] == "table":
                open_tables.append([])
                tables.append(open_tables[-1])
            elif tag[0] == "/table" and open_tables:
                open_tables.pop()
            elif open_tables:
                open_tables[-1].append(tag)
        return list(map(_build_grid, tables))

    return _parse_batch(page, parse_grids, "array<array<array<string>>>")


def extract_row_cells(page: Column, element_id: str) -> Column:
    """Return the sole text node of each ``td`` in the first row with the given id, or null if no row matches."""

    def parse_cells(source: str) -> list[str | None] | None:
        tags = _parse_tags(source)
        for row_idx in _find_tag_indices(tags, "tr"):
            if _get_attribute(tags[row_idx], "id") == element_id:
                row = _extract_element(tags, row_idx)
                return [
                    _get_sole_text(_extract_element(row, cell_idx))
                    for cell_idx in _find_tag_indices(row, "td")
                ]
        return None

    return _parse_batch(page, parse_cells, "array<string>")


def _parse_batch(
    sources: Column, parser: Callable[[str], object], schema: str
) -> Column:
    """Parse each source in an Arrow batch into the given schema. Duplicates within a chunk are parsed only once."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def parse_chunk(chunk: pa.Array) -> pa.Array:
        encoded = chunk.dictionary_encode()
        return pa.array(map(parser, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    def parse_in_chunks(batch: pa.Array) -> pa.Array:
        # The session may be configured with larger batches, so use smaller chunks for long pages.
        max_page_bytes = pc.max(pc.binary_length(batch)).as_py() or 1
        chunk_size = min(max(_BYTES_PER_BATCH // max_page_bytes, 1), _PAGES_PER_BATCH)
        chunks = [
            parse_chunk(batch.slice(start, chunk_size))
            for start in range(0, len(batch), chunk_size)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return map_arrow_batches(parse_in_chunks, sources, schema, _BYTES_PER_BATCH)


def _parse_tags(source: str) -> list[Tag]:
    parts = _MARKUP.split(source)
    names = [name.lower() if name else "" for name in parts[1::3]]
    texts = [unescape(text) if "&" in text else text for text in parts[3::3]]
    return list(zip(names, parts[2::3], texts))


def _find_tag_indices(tags: list[Tag], name: str) -> list[int]:
    return [idx for idx, tag in enumerate(tags) if tag[0] == name]


def _get_attribute(tag: Tag, attribute: str) -> str | None:
    if tag[1] and attribute in tag[1].lower():
        for name, *value_groups in _ATTRIBUTE.findall(tag[1]):
            if name.lower() == attribute:
                return unescape("".join(value_groups))
    return None


def _extract_element(tags: list[Tag], start: int) -> list[Tag]:
    """Return the tags from ``start`` up to the matching end tag. An unclosed element ends with its parent."""
    (name, attributes, _), depth = tags[start], 0
    if name in _VOID_ELEMENTS or attributes is None or attributes.endswith("/"):
        return []
    depth_deltas = {name: 1, f"/{name}": -1}
    for idx in range(start, len(tags)):
        depth += depth_deltas.get(tags[idx][0], 0)
        if not depth:
            return tags[start:idx]
    tag_counts = Counter()
    for idx in range(start, len(tags)):
        name = tags[idx][0]
        tag_counts[name] += 1
        if name.startswith("/") and tag_counts[name] > tag_counts[name[1:]]:
            return tags[start:idx]
    return tags[start:]


def _get_sole_text(element: list[Tag]) -> str | None:
    """Return an element's text if that is its only content, either directly or nested in single-child elements."""
    while len(element) > 1:
        child = _extract_element(element, 1)
        if len(child) != len(element) - 2 or element[0][2] or element[-1][2]:
            return None
        element = child
    return (element[0][2] or None) if element else None


def _rows(table: list[Tag]) -> list[list[tuple[Tag, list[str]]]]:
    """Return each row's cells as (start tag, text parts) pairs."""
    rows, text_parts = [], []
    for tag in table:
        name, _, text = tag
        if name in ("tr", "td", "th", "/tr", "/td", "/th"):
            text_parts = []
            if name == "tr":
                rows.append([])
            elif name in ("td", "th") and rows:
                rows[-1].append((tag, text_parts))
        text_parts.append(text)
    return rows


def _get_cell_span(cell: Tag, attribute: str) -> int:
    value = _get_attribute(cell, attribute)
    digits = value and re.match(r"\s*0*([0-9]{1,18})", value)
    return max(int(digits[1]), 1) if digits else 1


def _build_grid(table: list[Tag]) -> list[list[str | None]] | None:
    """Return cell text by row and column. Merged cells repeat across their span, and any gaps are None."""
    rows, cell_count = _rows(table), 0
    grid: list[dict[int, str]] = [{} for _ in rows]
    for row_idx, cells in enumerate(rows):
        col_idx = 0
        for cell, text_parts in cells:
            while col_idx in grid[row_idx]:
                col_idx += 1
            colspan = _get_cell_span(cell, "colspan")
            spanned_rows = grid[row_idx : row_idx + _get_cell_span(cell, "rowspan")]
            cell_count += colspan * len(spanned_rows)
            if cell_count > MAX_GRID_CELLS:
                return None
            text_by_column = dict.fromkeys(
                range(col_idx, col_idx + colspan), "".join(text_parts)
            )
            for spanned_row in spanned_rows:
                spanned_row.update(text_by_column)
    return [list(map(row.get, range(max(row, default=-1) + 1))) for row in grid]
