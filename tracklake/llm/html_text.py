"""Extract the visible text of web pages, preserving their layout.

Block elements start new lines, paragraphs and headings are surrounded by blank lines, list items keep their
markers and indentation, and table cells are aligned in columns. Boilerplate such as navigation and ads is kept.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from tracklake.llm.corpus import sanitize_text
from tracklake.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    MAX_DEPTH,
    ROW_GROUP_TAGS,
    Element,
    parse_html,
)
from tracklake.llm.style_sheets import apply_style_sheets
from tracklake.operators.workers import map_batches

# Browser default styles: tags that are not rendered, have vertical margins, or preserve whitespace.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title "
    "video".split()
)
MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "listing", "p", "pre", "table", "xmp"}
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())

# Cap the padding so that one long cell cannot inflate every row. Text is never truncated.
MAX_COLUMN_WIDTH = 60
MAX_PADDED_WIDTH = 400
MAX_ALIGNED_COLUMNS = 100
COLUMN_GAP = 2

_LINE_BREAK_TAGS = BLOCK_TAGS | {"caption", "option"}
_LABELLED_INPUTS = frozenset(
    "button email number reset search submit tel text url".split()
)
_GROUP_ORDER = {"thead": 0, "tbody": 1, "tfoot": 2}
_WHITESPACE = re.compile(r"[\t\n\f\r ]{2,}|[\t\n\f\r]")
_ROMAN = dict(
    zip(
        "m cm d cd c xc l xl x ix v iv i".split(),
        (1000, 900, 500, 400, 100, 90, 50, 40, 10, 9, 5, 4, 1),
    )
)


def extract_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id`` and ``url`` with the ``title``, visible ``text`` and ``n_chars`` of its ``html``.

    The whole page is rendered. Null or empty markup gives empty text and a null title, and malformed markup is
    repaired as in browsers. Visibility is determined by tags, attributes, inline styles and embedded style sheets;
    no resources are fetched and no scripts are run. Each row is rendered independently within its partition, so
    duplicate rows are preserved and there is no shuffle.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            trees = map(parse_html, batch["html"].to_pylist())
            titles, texts = zip(*[(page_title(tree), render(tree)) for tree in trees])
            yield {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "title": titles,
                "text": texts,
            }

    sanitized = pages.select(
        col("page_id").cast("bigint").alias("page_id"), "url", sanitize_text("html")
    )
    texts = map_batches(
        sanitized,
        extract,
        "page_id bigint, url string, title string, text string",
        sized_by="html",
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def render(body: Element) -> str:
    """Render the visible text of an element tree."""
    apply_style_sheets(body)
    builder = _TextBuilder()
    builder.draw(body, _Style())
    return "\n".join(builder.finish())


def page_title(body: Element) -> str | None:
    """Return the text of the first title element outside any SVG or template, or None."""
    stack = [body]
    while stack:
        element = stack.pop()
        if element.tag == "title":
            return _WHITESPACE.sub(" ", "".join(element.children)).strip(" ")
        if element.tag not in ("svg", "template"):
            stack += [
                child
                for child in reversed(element.children)
                if isinstance(child, Element)
            ]
    return None


class _Style(NamedTuple):
    is_block: bool = False
    is_visible: bool = True
    keeps_space: bool = False
    depth: int = 0

    def of_child(self, element: Element) -> _Style | None:
        """Return the computed style of a child element, or None if its subtree is not rendered."""
        tag, attributes = element.tag, element.attributes
        declared = (
            _parse_declarations(attributes["style"]) if "style" in attributes else {}
        )
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        display = declared.get(
            "display",
            "none" if is_hidden else "block" if tag in _LINE_BREAK_TAGS else "inline",
        )
        if tag in HIDDEN_TAGS or display == "none":
            return None
        visibility = declared.get("visibility", "inherit")
        white_space = declared.get(
            "white-space",
            "pre" if self.keeps_space or tag in PREFORMATTED_TAGS else "normal",
        )
        return _Style(
            is_block=not display.startswith(("inline", "contents")),
            is_visible=(
                self.is_visible
                if visibility == "inherit"
                else visibility not in ("hidden", "collapse")
            ),
            keeps_space=white_space.startswith(("pre", "break-spaces")),
            depth=self.depth + 1,
        )

    def drawn_children(
        self, element: Element, tags
    ) -> Iterator[tuple[Element, _Style]]:
        for child in element.children:
            if (
                isinstance(child, Element)
                and child.tag in tags
                and (style := self.of_child(child))
            ):
                yield child, style


class _TextBuilder:
    """Accumulates lines of text. Line breaks are deferred until more text is written, so that margins collapse."""

    def __init__(self):
        self._lines: list[str] = []
        self._line: list[str] = []
        self._owed_breaks = 0
        self._margins: list[str] = []
        self._lists: list[_ListMarkers] = []

    def finish(self) -> list[str]:
        return (
            [*self._lines, "".join(self._line).rstrip()] if self._line else self._lines
        )

    def draw(self, node: Element | str, parent_style: _Style) -> None:
        if isinstance(node, str):
            if parent_style.is_visible:
                (
                    self._write_as_is(node)
                    if parent_style.keeps_space
                    else self._write_flowing(node)
                )
        elif style := parent_style.of_child(node):
            has_margin = node.tag in MARGIN_TAGS and not (
                node.tag in LIST_TAGS and self._lists
            )
            self._break(style.is_block * (1 + has_margin))
            self._draw_content(node, style)
            self._break(style.is_block * (1 + has_margin))

    def _draw_content(self, element: Element, style: _Style) -> None:
        tag, children, margin_depth, list_depth = (
            element.tag,
            element.children,
            len(self._margins),
            len(self._lists),
        )
        if tag == "br":
            self._owed_breaks += 1
        elif tag in LIST_TAGS:
            self._lists.append(
                _ListMarkers(
                    element, sum(1 for _ in style.drawn_children(element, {"li"}))
                )
            )
        elif tag == "li" and style.is_block:
            self._margins.append(
                self._lists[-1].next_mark(element) if self._lists else "- "
            )
        elif tag == "li":
            children = [" ", *children, " "]
        elif tag in ("blockquote", "dd"):
            self._margins.append("  ")
        elif tag == "details" and "open" not in element.attributes:
            children = [
                summary for summary, _ in style.drawn_children(element, {"summary"})
            ][:1]
        elif (
            tag == "input"
            and element.attributes.get("type", "text").lower() in _LABELLED_INPUTS
        ):
            children = [f" {element.attributes.get('value', '')} "]
        elif tag in PREFORMATTED_TAGS and children and isinstance(children[0], str):
            children = [children[0].removeprefix("\n"), *children[1:]]
        elif tag == "table":
            children = [
                child
                for child in children
                if isinstance(child, str) or child.tag not in ROW_GROUP_TAGS
            ]
        for child in (
            children if style.depth <= MAX_DEPTH + 1 else _iter_descendant_text(element)
        ):
            self.draw(child, style)
        if tag == "table":
            self._break(1)
            self._write_as_is("\n".join(_render_table(element, style)))
        del self._margins[margin_depth:], self._lists[list_depth:]

    def _break(self, count: int) -> None:
        self._owed_breaks = max(self._owed_breaks, count)

    def _write_flowing(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _WHITESPACE.sub(" ", text)
        after_space = (
            self._owed_breaks or not self._line or self._line[-1].endswith(" ")
        )
        self._write(text.lstrip(" ") if after_space else text)

    def _write_as_is(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            self._owed_breaks += line_index > 0
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._line and self._owed_breaks:
            self._lines += [
                "".join(self._line).rstrip(),
                *[""] * (self._owed_breaks - 1),
            ]
            self._line = []
        if not self._line:
            # A list marker appears only on the item's first line; later lines are indented by its width.
            self._line, self._margins = self._margins, [
                " " * len(margin) for margin in self._margins
            ]
        self._line.append(text)
        self._owed_breaks = 0


class _ListMarkers:
    """Generates the item markers (bullets or numbering) for one list."""

    def __init__(self, element: Element, item_count: int):
        self._kind = (
            element.attributes.get("type", "1") if element.tag == "ol" else None
        )
        self._step = -1 if "reversed" in element.attributes else 1
        self._next = _parse_int_attribute(
            element, "start", item_count if self._step < 0 else 1
        )

    def next_mark(self, item: Element) -> str:
        if self._kind is None:
            return "- "
        number = _parse_int_attribute(item, "value", self._next)
        self._next, marker = number + self._step, ""
        if self._kind in ("a", "A") and number > 0:
            while number:
                number, letter = divmod(number - 1, 26)
                marker = chr(ord("a") + letter) + marker
        elif self._kind in ("i", "I") and 0 < number < 4000:
            for numeral, value in _ROMAN.items():
                marker = marker + numeral * (number // value)
                number = number % value
        return f"{(marker.upper() if self._kind.isupper() else marker) or number}. "


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]
    is_right_aligned: bool


def _render_table(table: Element, style: _Style) -> Iterator[str]:
    groups = sorted(
        style.drawn_children(table, ROW_GROUP_TAGS),
        key=lambda group: _GROUP_ORDER[group[0].tag],
    )
    rows = [
        row
        for group, group_style in groups
        for row in _layout_cells(group, group_style)
    ]
    widths: dict[int, int] = defaultdict(int)
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda cell: cell.span
    ):
        required_width = (
            min(max(map(_display_width, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        )
        last = cell.column + cell.span - 1
        widths[last] += max(
            required_width
            - sum(widths[column] for column in range(cell.column, last + 1)),
            0,
        )
    offsets = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0) + 1)),
    ]

    for row in rows:
        line_parts: dict[int, list[str]] = defaultdict(list)
        line_widths: dict[int, int] = defaultdict(int)
        for cell in row:
            for i, text in enumerate(cell.lines):
                start = offsets[cell.column]
                width = _display_width(text)
                if cell.is_right_aligned:
                    start = max(
                        start, offsets[cell.column + cell.span] - COLUMN_GAP - width
                    )
                padding = max(
                    min(start, MAX_PADDED_WIDTH) - line_widths[i],
                    COLUMN_GAP if line_widths[i] else 0,
                )
                line_parts[i].append(" " * padding + text)
                line_widths[i] += padding + width
        yield from map("".join, line_parts.values())


def _layout_cells(group: Element, style: _Style) -> Iterator[list[_Cell]]:
    """Yield the non-empty cells of each row, skipping columns occupied by rowspans from earlier rows."""
    occupied_until: dict[int, int] = {}
    for row_index, (row, row_style) in enumerate(style.drawn_children(group, {"tr"})):
        cells, column = [], 0
        for cell, _ in row_style.drawn_children(row, CELL_TAGS):
            while (
                column < MAX_ALIGNED_COLUMNS
                and occupied_until.get(column, 0) > row_index
            ):
                column += 1
            colspan = max(
                min(
                    _parse_int_attribute(cell, "colspan", 1),
                    MAX_ALIGNED_COLUMNS - column,
                ),
                1,
            )
            rowspan = _parse_int_attribute(cell, "rowspan", 1) or len(group.children)
            occupied_until |= dict.fromkeys(
                range(column, column + colspan), row_index + rowspan
            )
            builder = _TextBuilder()
            builder.draw(cell, row_style)
            if lines := builder.finish():
                align = _parse_declarations(cell.attributes.get("style", "")).get(
                    "text-align", cell.attributes.get("align")
                )
                cells.append(_Cell(column, colspan, lines, align == "right"))
            column += colspan
        yield cells


def _iter_descendant_text(element: Element) -> Iterator[str]:
    """Yield the descendant text of an element that markup repair has nested too deeply to lay out."""
    stack: list[Element | str] = [element]
    while stack:
        if isinstance(node := stack.pop(), str):
            yield node
        elif _Style().of_child(node):
            stack += reversed(node.children)


def _parse_declarations(style: str) -> dict[str, str]:
    pairs = (declaration.partition(":") for declaration in style.lower().split(";"))
    return {
        name.strip(): value.replace("!important", "").strip()
        for name, _, value in pairs
        if value.strip()
    }


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )
