"""Extract all visible text from web pages, formatted as a text browser would render it.

Block elements start a new line and paragraphs are separated by a blank line. List items keep
their bullet or number with a hanging indent, preformatted text keeps its whitespace, and table
cells are aligned in columns. CSS can make an element block, inline or preformatted. Boilerplate
is not removed, so menus and footers are included.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from brickyield.llm.batches import as_list, map_texts
from brickyield.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    ROW_GROUP_TAGS,
    Element,
    parse_visible_tree,
)

_PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | PREFORMATTED_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "table"}
)
_LINE_BREAKS_BY_TAG = dict.fromkeys(
    BLOCK_TAGS | {"caption", "option"}, 1
) | dict.fromkeys(_PARAGRAPH_TAGS, 2)
# Values of the CSS properties `display` and `white-space`.
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-row".split()
)
_PRESERVE_WHITESPACE_VALUES = frozenset("break-spaces pre pre-wrap".split())
_INDENT = "  "
_COLUMN_GAP = 2
# Wider cells and rows overflow their columns, so that padding cannot dominate the output.
_MAX_PADDED_CELL, _MAX_PADDED_ROW = 80, 400
_IRREGULAR_SPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
_NUMBER = re.compile(r"\s*([+-]?[0-9]{1,9})")


def extract_text(html: Column | str) -> Column:
    """Return a struct of the page's `title` (null if missing) and its visible `text`.

    Null or empty pages produce empty text. Malformed or truncated markup is parsed on a
    best-effort basis. Pages are processed independently, so no shuffle is needed.
    """
    return map_texts(_extract_batch, "struct<title: string, text: string>", html)


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    title, root = parse_visible_tree(html)
    return title, _TextRenderer().text_of(root)


def _extract_batch(pages: pa.Array) -> pa.Array:
    result_type = pa.struct({"title": pa.string(), "text": pa.string()})
    return pa.array([render_page(html) for html in as_list(pages)], result_type)


class _Cell(NamedTuple):
    first_column: int
    end_column: int
    lines: list[str]


class _TextRenderer:
    """Renders an element tree as text, deferring line breaks and spaces until more text follows."""

    def __init__(self) -> None:
        self._parts: list[str] = []
        self._margins: list[str] = []
        self._numbers: list[tuple[int | None, int]] = []
        self._breaks = 1
        self._space = False
        self._verbatim = 0

    def text_of(self, element: Element) -> str:
        """Render an element's content as text."""
        self._add_all(element.children)
        return "".join(self._parts)

    def _add_all(self, nodes: list) -> None:
        for node in nodes:
            if not isinstance(node, str):
                self._add_element(node)
            elif self._verbatim:
                self._add_lines(node.replace("\r\n", "\n").split("\n"))
            else:
                self._add_flowing(node)

    def _add_element(self, element: Element) -> None:
        tag = _effective_tag(element)
        preserves_whitespace = (
            element.style.get("white-space") in _PRESERVE_WHITESPACE_VALUES
        )
        self._verbatim += preserves_whitespace
        line_breaks = (
            1 if tag in LIST_TAGS and self._numbers else _LINE_BREAKS_BY_TAG.get(tag, 0)
        )
        self._breaks = max(self._breaks, line_breaks) + (tag == "br")
        if tag == "table":
            self._add_table(element)
        elif tag in LIST_TAGS:
            self._numbers.append(_get_list_numbering(element))
            self._add_all(element.children)
            self._numbers.pop()
        elif tag in ("blockquote", "dd", "li"):
            self._margins.append(self._marker(element) if tag == "li" else _INDENT)
            self._add_all(element.children)
            self._margins.pop()
        elif tag in PREFORMATTED_TAGS or tag == "textarea":
            self._add_preformatted(element.children)
        else:
            self._add_all(element.children)
        self._breaks = max(self._breaks, line_breaks)
        self._verbatim -= preserves_whitespace

    def _add_flowing(self, text: str) -> None:
        text = _IRREGULAR_SPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def _add_preformatted(self, nodes: list) -> None:
        if nodes and isinstance(nodes[0], str):
            nodes = [nodes[0].removeprefix("\r").removeprefix("\n"), *nodes[1:]]
        self._verbatim += 1
        self._add_all(nodes)
        self._verbatim -= 1

    def _add_lines(self, lines: list[str]) -> None:
        for line_index, line in enumerate(lines):
            self._breaks += line_index > 0
            if line:
                self._write(line)

    def _add_table(self, table: Element) -> None:
        """Render captions and any other content outside the cells, followed by the rows."""
        non_cell_nodes: list = []
        rows = list(_assign_cell_columns(list(_iter_table_rows(table, non_cell_nodes))))
        self._add_all(non_cell_nodes)
        self._breaks = max(self._breaks, 1)
        offsets = _compute_column_offsets([cell for row in rows for cell in row])
        self._add_lines([line for row in rows for line in _format_row(row, offsets)])

    def _marker(self, item: Element) -> str:
        number, step = self._numbers[-1] if self._numbers else (None, 0)
        if number is None:
            return "- "
        number = _get_int_attribute(item, "value", number)
        self._numbers[-1] = number + step, step
        return f"{number}. "

    def _write(self, text: str) -> None:
        if self._breaks:
            self._parts += ["\n" * self._breaks if self._parts else "", *self._margins]
            self._margins = [" " * len(margin) for margin in self._margins]
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text)
        self._breaks, self._space = 0, False


def _effective_tag(element: Element) -> str:
    """Return the tag to use for layout after applying the element's CSS `display` value."""
    tag = element.tag
    display = element.style.get("display", "")
    if display.startswith(
        "inline"
    ) and tag in BLOCK_TAGS - PREFORMATTED_TAGS - LIST_TAGS - {"table"}:
        return "span"
    if (
        display in _BLOCK_DISPLAYS
        and tag not in _LINE_BREAKS_BY_TAG
        and tag not in ("br", "textarea")
    ):
        return "div"
    return tag


def _get_list_numbering(element: Element) -> tuple[int | None, int]:
    """Return a list's start number and step, or `(None, 0)` for an unordered list."""
    if element.tag != "ol":
        return None, 0
    if "reversed" not in element.attributes:
        return _get_int_attribute(element, "start", 1), 1
    num_items = sum(_get_tag(child) == "li" for child in element.children)
    return _get_int_attribute(element, "start", num_items), -1


def _iter_table_rows(parent: Element, non_cell_nodes: list) -> Iterator[list[Element]]:
    """Yield each row's cells, header first and footer last. Add other nodes to `non_cell_nodes`."""
    section_order = {"thead": -1, "tfoot": 1}
    for child in sorted(
        parent.children, key=lambda node: section_order.get(_get_tag(node), 0)
    ):
        if _get_tag(child) in ROW_GROUP_TAGS:
            yield from _iter_table_rows(child, non_cell_nodes)
        elif _get_tag(child) == "tr":
            non_cell_nodes += (
                node for node in child.children if _get_tag(node) not in CELL_TAGS
            )
            yield [node for node in child.children if _get_tag(node) in CELL_TAGS]
        else:
            non_cell_nodes.append(child)


def _assign_cell_columns(rows: list[list[Element]]) -> Iterator[list[_Cell]]:
    """Render cells and assign their columns, skipping columns occupied by an earlier rowspan."""
    spans: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        cells, column = [], 0
        for element in row:
            while column in spans and spans[column][0] > row_index:
                column = spans[column][1]
            end_column = column + max(_get_int_attribute(element, "colspan", 1), 1)
            spans[column] = (
                row_index + (_get_int_attribute(element, "rowspan", 1) or len(rows)),
                end_column,
            )
            text = _TextRenderer().text_of(element)
            cells.append(_Cell(column, end_column, text.split("\n") if text else []))
            column = end_column
        yield cells


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Return each column's leftmost offset past all preceding cells, up to the padding limits."""
    cells_by_end_column = defaultdict(list)
    for cell in cells:
        if cell.lines:
            cells_by_end_column[cell.end_column].append(cell)
    offsets, position = {}, 0
    for column in sorted(
        {*cells_by_end_column, *(cell.first_column for cell in cells)}
    ):
        for cell in cells_by_end_column.get(column, ()):
            width = min(max(map(_display_width, cell.lines)), _MAX_PADDED_CELL)
            position = max(position, offsets[cell.first_column] + width + _COLUMN_GAP)
        offsets[column] = min(position, _MAX_PADDED_ROW)
    return offsets


def _format_row(row: list[_Cell], offsets: dict[int, int]) -> list[str]:
    height = max((len(cell.lines) for cell in row), default=0)
    lines = [[] for _ in range(height)]
    line_widths = [0] * height
    for cell in row:
        for line_index, text in enumerate(cell.lines):
            if text:
                gap = _COLUMN_GAP if lines[line_index] else 0
                padding = max(offsets[cell.first_column] - line_widths[line_index], gap)
                lines[line_index].append(" " * padding + text)
                line_widths[line_index] += padding + _display_width(text)
    return ["".join(parts) for parts in lines]


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("F", "W")) for char in base_chars
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_tag(node: Element | str) -> str:
    return "" if isinstance(node, str) else node.tag
