"""Extract all visible text from web pages, laid out as a text browser would render it."""

import re
from collections.abc import Iterator
from itertools import count
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.llm.html_tree import (
    BLOCKS,
    CELLS,
    LISTS,
    PARAGRAPHS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    Page,
)
from meterhouse.llm.tasks import sliced_udf

# Wider cells overflow without truncation or widening the column, so one cell cannot multiply the size of a table.
MAX_COLUMN_WIDTH = 80

_INDENT = _GUTTER = "  "
_MAX_CELL_SPAN = 1000
_LINE_BREAKING_TAGS = BLOCKS | TABLE_PARTS | {"option", "textarea"}
_BLOCK_DISPLAYS = frozenset(["block", "flex", "grid", "list-item", "table"])
_VISIBILITIES = {"visible": True, "hidden": False, "collapse": False}
_COLLAPSIBLE_WHITESPACE = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text. Rendering runs within each partition, with no shuffle.

    Blocks start new lines, and paragraphs, headings, lists and tables are separated by a blank line. List items get
    a marker and a hanging indent, table cells are aligned in columns, and preformatted text keeps its whitespace.
    Only content that a browser hides is dropped, so navigation is retained. Null or empty HTML yields an empty
    string, and malformed HTML of any length or depth is rendered in full. Duplicate rows are preserved, and empty
    input produces empty output.
    """

    def render_pages(batch: pa.Array) -> pa.Array:
        return pa.array([render(html or "") for html in batch.to_pylist()], pa.string())

    return pages.withColumn(
        "text", sliced_udf(pages.sparkSession, render_pages, "string")(html_column)
    )


def render(html: str) -> str:
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    page = Page(html.replace("\r\n", "\n").replace("\r", "\n").replace("\0", ""))
    return "\n".join(_LayoutBox(page).lines_of(page.root)).replace("\xa0", " ")


class _LayoutBox:
    """Lays out text as lines. List items, block quotes and table cells each get their own nested box."""

    def __init__(
        self,
        page: Page,
        visible: bool = True,
        preformatted: bool = False,
        in_list: bool = False,
    ):
        self._page = page
        self._visible = visible
        self._preformatted = preformatted
        self._in_list = in_list
        self._lines: list[str] = []
        self._line: list[str] = []
        self._spaced = False
        self._number: int | None = None

    def lines_of(self, element: Element) -> list[str]:
        """Lay out an element's content in a new box and return its lines."""
        box = _LayoutBox(
            self._page,
            self._visible,
            self._preformatted,
            self._in_list or element.tag == "li",
        )
        box._flow_children(element)
        box._break()
        while box._lines and not box._lines[-1]:
            box._lines.pop()
        return box._lines

    def _flow_children(self, element: Element) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = [
                child for child in children if getattr(child, "tag", "") == "summary"
            ][:1]
        for child in children:
            self._flow(child)

    def _flow(self, node: Element | str) -> None:
        if isinstance(node, str):
            if self._visible:
                self._write(node)
            return
        style = self._page.style(node)
        display = style.get(
            "display", "block" if node.tag in _LINE_BREAKING_TAGS else "inline"
        )
        if display == "none":
            return
        inherited = self._visible, self._preformatted
        self._visible = _VISIBILITIES.get(style.get("visibility"), self._visible)
        self._preformatted |= node.tag in ("pre", "textarea", "xmp") or style.get(
            "white-space"
        ) in ("pre", "pre-wrap")
        is_block = display in _BLOCK_DISPLAYS
        has_margin = node.tag in PARAGRAPHS and not (
            self._in_list and node.tag in LISTS
        )
        if is_block:
            self._break(has_margin)
        self._flow_content(node)
        if is_block:
            self._break(has_margin)
        self._visible, self._preformatted = inherited

    def _flow_content(self, element: Element) -> None:
        if element.tag == "br":
            self._end_line()
        elif element.tag in LISTS:
            outer, self._number = self._number, (
                _parse_int_attribute(element, "start", 1)
                if element.tag == "ol"
                else None
            )
            self._flow_children(element)
            self._number = outer
        elif element.tag == "li" and self._number is not None:
            item_number = _parse_int_attribute(element, "value", self._number)
            self._number = item_number + 1
            self._indent(self.lines_of(element), f"{item_number}. ")
        elif element.tag in ("blockquote", "dd", "li"):
            self._indent(
                self.lines_of(element), "- " if element.tag == "li" else _INDENT
            )
        elif element.tag == "table":
            self._indent(_align_columns(list(self._rows(element))), "")
        else:
            self._flow_children(element)

    def _rows(self, element: Element) -> Iterator[list[tuple[Element, list[str]]]]:
        """Yield each row as (cell, lines) pairs. Captions and content outside cells are rendered before the table."""
        cells = []
        for child in element.children:
            tag = getattr(child, "tag", "")
            if tag not in CELLS and tag not in ROW_GROUPS and tag not in ("form", "tr"):
                self._flow(child)
            elif (style := self._page.style(child)).get("display") != "none":
                inherited = self._visible
                self._visible = _VISIBILITIES.get(style.get("visibility"), inherited)
                if tag in CELLS:
                    cells.append((child, self.lines_of(child)))
                else:
                    yield from self._rows(child)
                self._visible = inherited
        if cells:
            yield cells

    def _write(self, text: str) -> None:
        if self._preformatted:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self._line.append(line)
                self._end_line()
        else:
            if "  " in text or not text.isprintable():
                text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            if not self._line or self._line[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            self._line.append(text)

    def _indent(self, lines: list[str], marker: str) -> None:
        self._break()
        for i, line in enumerate(lines):
            self._line = [" " * len(marker) if i else marker, line]
            self._end_line()

    def _break(self, has_margin: bool = False) -> None:
        if self._line:
            self._end_line()
        self._spaced |= has_margin

    def _end_line(self) -> None:
        line, self._line = "".join(self._line).rstrip(" \xa0"), []
        if self._spaced and line and self._lines and self._lines[-1]:
            self._lines.append("")
        if line or self._lines and not self._spaced:
            self._lines.append(line)
            self._spaced = False


def _align_columns(rows: list[list[tuple[Element, list[str]]]]) -> list[str]:
    """Render a table as lines of text, with each column starting at the same offset in every row."""
    grid, occupied_until = [[] for _ in rows], {}
    for row_index, cells in enumerate(rows):
        end = 0
        for cell, lines in cells:
            start = next(
                column
                for column in count(end)
                if occupied_until.get(column, 0) <= row_index
            )
            end = start + min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            if (rowspan := _parse_int_attribute(cell, "rowspan", 1)) > 1:
                occupied_until |= dict.fromkeys(range(start, end), row_index + rowspan)
            grid[row_index].append(
                (start, end, lines, cell.attributes.get("align") == "right")
            )

    # Place each column boundary far enough right to fit the cells that end at it.
    cells_by_end, offsets, max_offset = {}, {}, 0
    for start, end, lines, _ in (cell for row in grid for cell in row):
        cells_by_end.setdefault(start, [])
        cells_by_end.setdefault(end, []).append(
            (start, min(max(map(_display_width, lines), default=0), MAX_COLUMN_WIDTH))
        )
    for boundary in sorted(cells_by_end):
        required_offsets = [
            offsets[start] + width + len(_GUTTER)
            for start, width in cells_by_end[boundary]
            if width
        ]
        max_offset = offsets[boundary] = max([max_offset, *required_offsets])

    table_lines = []
    for row in grid:
        line_parts = [[] for _ in range(max(len(lines) for _, _, lines, _ in row))]
        line_widths = [0] * len(line_parts)
        for start, end, lines, align_right in row:
            for i, line in enumerate(lines):
                offset = (
                    max(
                        offsets[end] - len(_GUTTER) - _display_width(line),
                        offsets[start],
                    )
                    if align_right
                    else offsets[start]
                )
                padding = max(
                    offset - line_widths[i], len(_GUTTER) if line_widths[i] else 0
                )
                line_parts[i] += " " * padding, line
                line_widths[i] += padding + _display_width(line)
        table_lines += map("".join, line_parts)
    return table_lines


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    return (
        len(text)
        if text.isascii()
        else sum(1 + (east_asian_width(c) in "WF") for c in text if not combining(c))
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*-?[0-9]{1,9}", element.attributes.get(attribute, ""))
    return int(match[0]) if match else default
