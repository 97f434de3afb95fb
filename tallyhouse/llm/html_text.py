"""Render web pages as plain text, preserving their layout.

All visible text is kept, including menus and footers. Block elements get their own lines, with a
blank line around paragraphs and headings. List items get markers and hanging indents, and table
cells are padded into aligned columns.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.html_styles import HIDING_HINT_PATTERN, apply_styles
from tallyhouse.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)

# Elements whose content a browser doesn't render.
INVISIBLE_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style
    template title video""".split()
)
LIST_TAGS = frozenset(["dir", "menu", "ol", "ul"])
PREFORMATTED_TAGS = frozenset(["listing", "pre", "textarea", "xmp"])
# Blocks with a blank line above and below.
MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table"}
)
LINE_BREAKING_TAGS = (
    BLOCK_TAGS | TABLE_PART_TAGS | PREFORMATTED_TAGS | {"optgroup", "option"}
)
INDENTED_TAGS = frozenset(["blockquote", "dd"])
VISIBILITY = {"visible": True, "hidden": False, "collapse": False}
WHITESPACE_PATTERN = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")

INDENT = "  "
BULLET = "- "
CELL_SEPARATOR = " | "
# Wider cells, such as those in page layout tables, are kept in full but don't affect column widths.
MAX_COLUMN_WIDTH = 80
MAX_SPAN = 100


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Replace the HTML in ``column`` with its ``title`` and visible ``text``.

    ``text`` is empty for a null or empty page, and ``title`` is null if the page has none. Malformed
    markup is repaired much as in a browser. Rows are rendered independently, without a shuffle, so
    duplicates are allowed. Existing ``title`` and ``text`` columns are overwritten; all other
    columns pass through.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        results = (render_page(html.as_py() or "") for html in html_batch)
        return pa.array(
            results,
            pa.struct({"title": "string", "text": "string"}),
            size=len(html_batch),
        )

    rendered = F.arrow_udf(render_batch, "struct<title: string, text: string>")(column)
    output_columns = {name: rendered[name] for name in ("title", "text")}
    return pages.withColumns(output_columns).drop(*{column} - output_columns.keys())


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a page."""
    root = parse(html)
    if HIDING_HINT_PATTERN.search(html):
        apply_styles(root)
    titles = (child for child in root.children if getattr(child, "tag", "") == "title")
    title = next(
        (WHITESPACE_PATTERN.sub(" ", "".join(t.children)).strip(" ") for t in titles),
        None,
    )
    return title, "\n".join(_TextLayout().of_children(root, shown=True))


class _TextLayout:
    """Lays out elements as lines of text, collapsing adjacent vertical margins."""

    def __init__(self, in_list: bool = False):
        self.in_list = in_list
        self.lines: list[str] = []
        self.line: list[str] = []
        self.owes_margin = False
        self.preformatted = 0
        # The next item number for each open list, or None for an unordered list.
        self.numbers: list[int | None] = [None]

    def of_children(self, element: Element, shown: bool) -> list[str]:
        """Render an element's children and return the resulting lines."""
        self._children(element, shown)
        self._end_line()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def _children(self, element: Element, shown: bool) -> None:
        for child in element.children:
            if not isinstance(child, str):
                self._element(child, shown)
            elif shown and self.preformatted:
                self._verbatim(child)
            elif shown:
                self.line.append(child)

    def _element(self, element: Element, shown: bool) -> None:
        tag = element.tag
        shown = _resolve_visibility(element, shown)
        if shown is None:
            return
        if tag == "br":
            self._end_line(even_if_empty=True)
        elif tag not in LINE_BREAKING_TAGS:
            self._children(element, shown)
        else:
            has_margin = tag in MARGIN_TAGS and not (self.in_list and tag in LIST_TAGS)
            self._end_line()
            self.owes_margin |= has_margin
            self._block(element, shown)
            self._end_line()
            self.owes_margin |= has_margin

    def _block(self, element: Element, shown: bool) -> None:
        if element.tag == "table":
            self._add(_render_table(element, shown))
        elif element.tag == "li":
            self._add(
                _TextLayout(in_list=True).of_children(element, shown),
                self._marker(element),
            )
        elif element.tag in INDENTED_TAGS:
            self._add(_TextLayout(self.in_list).of_children(element, shown), INDENT)
        elif element.tag in LIST_TAGS:
            self.numbers.append(
                _parse_int_attribute(element, "start", 1)
                if element.tag == "ol"
                else None
            )
            self._children(element, shown)
            self.numbers.pop()
        elif element.tag in PREFORMATTED_TAGS:
            self.preformatted += 1
            self._children(element, shown)
            self._end_line()
            self.preformatted -= 1
        else:
            self._children(element, shown)

    def _marker(self, item: Element) -> str:
        if self.numbers[-1] is None:
            return BULLET
        number = _parse_int_attribute(item, "value", self.numbers[-1])
        self.numbers[-1] = number + 1
        return f"{number}. "

    def _verbatim(self, text: str) -> None:
        *complete_lines, remainder = text.replace("\r\n", "\n").split("\n")
        for line in complete_lines:
            self.line.append(line)
            self._end_line(even_if_empty=True)
        self.line.append(remainder)

    def _end_line(self, even_if_empty: bool = False) -> None:
        text, self.line = "".join(self.line), []
        text = (
            text.rstrip()
            if self.preformatted
            else WHITESPACE_PATTERN.sub(" ", text).strip(" ")
        )
        if text or (even_if_empty and self.lines and not self.owes_margin):
            self._add([text])

    def _add(self, lines: list[str], marker: str = "") -> None:
        """Append rendered lines, prefixing the first with ``marker`` and indenting the rest to match."""
        if not lines:
            return
        if self.owes_margin and self.lines and self.lines[-1]:
            self.lines.append("")
        self.owes_margin = False
        self.lines.append(marker + lines[0])
        self.lines += [line and " " * len(marker) + line for line in lines[1:]]


def _resolve_visibility(element: Element, parent_shown: bool) -> bool | None:
    """Return whether an element's own text is visible, or None if its entire subtree is hidden."""
    if element.tag in INVISIBLE_TAGS or (
        element.tag == "dialog" and "open" not in element.attributes()
    ):
        return None
    if element.style.get("display") == "none":
        return None
    return VISIBILITY.get(element.style.get("visibility"), parent_shown)


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*-?[0-9]{1,9}", element.attributes().get(attribute, ""))
    return int(match[0]) if match else default


def _iter_table_parts(element: Element, shown: bool) -> Iterator[tuple[Element, bool]]:
    """Yield each displayed child of a table or row with its visibility, flattening table sections."""
    for child in element.children:
        if isinstance(child, str):
            wrapper = Element("span")
            wrapper.children.append(child)
            yield wrapper, shown
        elif (child_shown := _resolve_visibility(child, shown)) is None:
            continue
        elif child.tag in ("thead", "tbody", "tfoot"):
            yield from _iter_table_parts(child, child_shown)
        else:
            yield child, child_shown


def _render_table(table: Element, shown: bool) -> list[str]:
    """Render the caption, then the rows. A spanning cell is placed in its first row and column."""
    lines, grid, rowspan_ends = [], [], {}
    for row, row_shown in _iter_table_parts(table, shown):
        if row.tag != "tr":
            lines += _TextLayout().of_children(row, row_shown)
            continue
        cells: list[list[str]] = []
        for cell, cell_shown in _iter_table_parts(row, row_shown):
            while rowspan_ends.get(len(cells), 0) > len(grid):
                cells.append([])
            colspan, rowspan = (
                _get_cell_span(cell, name) for name in ("colspan", "rowspan")
            )
            rowspan_ends |= dict.fromkeys(
                range(len(cells), len(cells) + colspan), len(grid) + rowspan
            )
            cells += [
                _TextLayout().of_children(cell, cell_shown),
                *[[]] * (colspan - 1),
            ]
        grid.append(cells)

    text_rows = [
        text_row for cells in grid for text_row in zip_longest(*cells, fillvalue="")
    ]
    widths: dict[int, int] = {}
    for text_row in text_rows:
        for column, width in enumerate(map(_display_width, text_row)):
            widths[column] = max(
                widths.get(column, 0), width if width <= MAX_COLUMN_WIDTH else 0
            )
    for text_row in text_rows:
        n_columns = max(
            (column + 1 for column, text in enumerate(text_row) if text), default=0
        )
        padded = [
            text + " " * (widths[i] - _display_width(text))
            for i, text in enumerate(text_row[:n_columns])
        ]
        lines.append(CELL_SEPARATOR.join(padded).rstrip(" "))
    return lines


def _get_cell_span(cell: Element, attribute: str) -> int:
    return (
        min(max(_parse_int_attribute(cell, attribute, 1), 1), MAX_SPAN)
        if cell.tag in CELL_TAGS
        else 1
    )


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a fixed-width font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )
