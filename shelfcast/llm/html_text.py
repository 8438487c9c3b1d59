"""Extract visible text from HTML, formatted like a text browser with block spacing, list markers and aligned tables."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.html_tables import Cell, render_table_lines
from shelfcast.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
    tag_set,
)

# Element categories from the rendering rules of the HTML standard.
HIDDEN_TAGS = tag_set(
    "annotation audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template "
    "title video"
)
LIST_TAGS = tag_set("dir menu ol ul")
PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
SPACED_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | tag_set("blockquote dl figure hr listing p pre table xmp")
)
LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | tag_set("optgroup option textarea")
INDENTED_TAGS = tag_set("blockquote dd")

_WHITE_SPACE = re.compile(r"[\t\n\f\r][ \t\n\f\r]*| [ \t\n\f\r]+")
_CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)"
)
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

# A layout generator. It yields nested generators, which `_run_trampoline` runs on an explicit stack to avoid recursion.
_Steps = Iterator["_Steps"]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of the ``html`` column; see `visible_text`.

    Null HTML yields null, and a page with no visible content yields an empty string. Rows are processed independently
    and never truncated, regardless of length or nesting depth. Runtime is linear in the size of the page and its text,
    except that each level of table nesting processes the enclosed text again.
    """

    @arrow_udf("string")
    def render_html(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                visible_text(page.as_py()) if page.is_valid else None
                for page in html_batch
            ],
            pa.string(),
        )

    return pages.withColumn("text", render_html("html"))


def visible_text(page: str) -> str:
    """Return the visible text of an HTML page, including navigation and footers.

    Excludes scripts and other non-rendered elements, elements with the ``hidden`` attribute, closed dialogs and
    details, and content styled inline with ``display: none`` or ``visibility: hidden``. Stylesheets are not applied.
    """
    flow = _Flow()
    _run_trampoline(flow.lay_out(parse(page).children))
    return "\n".join(_flatten_lines(flow.lines))


def _run_trampoline(steps: _Steps) -> None:
    stack = [steps]
    while stack:
        if nested := next(stack[-1], None):
            stack.append(nested)
        else:
            stack.pop()


class _IndentedBlock(NamedTuple):
    """The lines of a list item or blockquote. Indentation is applied once, after all enclosing margins are known."""

    marker: str
    lines: list["str | _Indented"]


def _flatten_lines(lines: list[str | _IndentedBlock]) -> Iterator[str]:
    stack, markers = [(iter(lines), 0)], ""
    while stack:
        line_iter, margin = stack[-1]
        line = next(line_iter, None)
        if line is None:
            stack.pop()
        elif isinstance(line, _IndentedBlock):
            stack.append((iter(line.lines), margin + len(line.marker)))
            markers += line.marker
        else:
            yield line and markers.rjust(margin) + line
            markers = ""


class _Flow:
    """Accumulates the lines of one layout box: the page, a list item, a blockquote or a table cell."""

    def __init__(
        self, visible: bool = True, verbatim: bool = False, in_item: bool = False
    ):
        self.visible = visible
        self.verbatim = verbatim
        self.in_item = in_item
        self.lines: list[str | _IndentedBlock] = []
        self.pieces: list[str] = []
        self.blank_due = False
        self.numbering: tuple[int, int] | None = None

    def lay_out(self, nodes: Iterable[Element | str]) -> _Steps:
        yield self._add(nodes)
        self._separate(blank=False)
        while self.lines and not self.lines[-1]:
            self.lines.pop()

    def _add(self, nodes: Iterable[Element | str]) -> _Steps:
        for node in nodes:
            if isinstance(node, str):
                self._write(node)
            elif _is_displayed(node):
                parent_style = self._restyle(node)
                yield from self._add_element(node)
                self.visible, self.verbatim = parent_style

    def _restyle(self, element: Element) -> tuple[bool, bool]:
        """Apply an element's visibility and whitespace settings, and return the previous settings."""
        previous_style = (self.visible, self.verbatim)
        style = _parse_inline_style(element)
        if style.get("visibility") in ("visible", "hidden", "collapse"):
            self.visible = style["visibility"] == "visible"
        if "white-space" in style or element.tag in PREFORMATTED_TAGS:
            self.verbatim = style.get("white-space", "pre").startswith("pre")
        return previous_style

    def _add_element(self, element: Element) -> _Steps:
        tag, children = element.tag, element.children
        display = _parse_inline_style(element).get(
            "display", "block" if tag in LINE_BREAKING_TAGS else "inline"
        )
        is_block = not display.startswith(("inline", "contents"))
        needs_blank_line = tag in SPACED_TAGS and not (
            self.in_item and tag in LIST_TAGS
        )
        if is_block:
            self._separate(needs_blank_line)
        if tag == "br":
            self._end_line()
        elif tag == "details" and "open" not in element.attributes:
            yield self._add(_get_visible_children(element, "summary")[:1])
        elif tag == "table":
            yield self._add_table(element)
        elif tag in LIST_TAGS:
            outer_numbering, self.numbering = self.numbering, _get_list_numbering(
                element
            )
            yield self._add(children)
            self.numbering = outer_numbering
        elif is_block and (tag == "li" or tag in INDENTED_TAGS):
            marker = self._next_marker(element) if tag == "li" else "  "
            box = self._box(in_item=tag == "li")
            yield box.lay_out(children)
            if box.lines:
                self._put(_IndentedBlock(marker, box.lines))
        else:
            yield self._add(children)
        if is_block:
            self._separate(needs_blank_line)

    def _add_table(self, table: Element) -> _Steps:
        """Lay out a table. As in browsers, captions and content outside any cell are rendered before the rows."""
        section_order = {"thead": -1, "tfoot": 1}
        rows: list[list[Cell]] = [[]]
        yield self._gather_cells(
            sorted(
                table.children,
                key=lambda node: section_order.get(getattr(node, "tag", ""), 0),
            ),
            rows,
        )
        self._separate(blank=False)
        for line in render_table_lines(filter(None, rows)):
            self._put(line)

    def _gather_cells(
        self, nodes: Iterable[Element | str], rows: list[list[Cell]]
    ) -> _Steps:
        for node in nodes:
            tag = getattr(node, "tag", "")
            if not (tag == "tr" or tag in CELL_TAGS or tag in ROW_GROUP_TAGS):
                yield self._add([node])
            elif _is_displayed(node):
                parent_style = self._restyle(node)
                if tag in CELL_TAGS:
                    yield (box := self._box()).lay_out(node.children)
                    spans = (
                        _parse_int_attribute(node, name, 1)
                        for name in ("colspan", "rowspan")
                    )
                    rows[-1].append(Cell(list(_flatten_lines(box.lines)), *spans))
                else:
                    rows.append([])
                    yield self._gather_cells(node.children, rows)
                self.visible, self.verbatim = parent_style

    def _box(self, in_item: bool = False) -> "_Flow":
        return _Flow(self.visible, self.verbatim, in_item)

    def _next_marker(self, item: Element) -> str:
        if self.numbering is None:
            return "- "
        number = _parse_int_attribute(item, "value", self.numbering[0])
        step = self.numbering[1]
        self.numbering = number + step, step
        return f"{number}. "

    def _write(self, text: str) -> None:
        if self.visible and self.verbatim:
            *complete_lines, text = text.split("\n")
            for line in complete_lines:
                self.pieces.append(line)
                self._end_line()
        else:
            # Invisible text still occupies space, so replace it with a space to keep adjacent text separated.
            text = _WHITE_SPACE.sub(" ", text) if self.visible else " "
            if not self.pieces or self.pieces[-1].endswith(" "):
                text = text.removeprefix(" ")
        if text:
            self.pieces.append(text)

    def _separate(self, blank: bool) -> None:
        if self.pieces:
            self._end_line()
        self.blank_due |= blank

    def _end_line(self) -> None:
        line = (
            "".join(self.pieces)
            .replace("\N{NO-BREAK SPACE}", " ")
            .replace("\N{SOFT HYPHEN}", "")
        )
        self._put(line.rstrip())
        self.pieces.clear()

    def _put(self, line: str | _IndentedBlock) -> None:
        if self.blank_due and line and self.lines and self.lines[-1]:
            self.lines.append("")
        if line or self.lines:
            self.lines.append(line)
        self.blank_due = False


def _parse_inline_style(element: Element) -> dict[str, str]:
    return (
        dict(_CSS_DECLARATION.findall(element.attributes["style"].lower()))
        if "style" in element.attributes
        else {}
    )


def _is_displayed(element: Element) -> bool:
    is_hidden = (
        element.tag in HIDDEN_TAGS
        or "hidden" in element.attributes
        or _parse_inline_style(element).get("display") == "none"
    )
    return not is_hidden and (element.tag != "dialog" or "open" in element.attributes)


def _get_list_numbering(element: Element) -> tuple[int, int] | None:
    """Return the start number and step of an ordered list, or None for any other list."""
    if element.tag != "ol":
        return None
    if "reversed" in element.attributes:
        return (
            _parse_int_attribute(
                element, "start", len(_get_visible_children(element, "li"))
            ),
            -1,
        )
    return _parse_int_attribute(element, "start", 1), 1


def _get_visible_children(element: Element, tag: str) -> list[Element]:
    return [
        child
        for child in element.children
        if getattr(child, "tag", "") == tag and _is_displayed(child)
    ]


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
