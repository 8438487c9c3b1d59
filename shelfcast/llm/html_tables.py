"""Render tables as aligned plain text, at a cost that scales with the cell count rather than rows times columns."""

import textwrap
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

CELL_SEPARATOR = " | "
# Every cell except the last in its row is word-wrapped at this width.
WRAP_WIDTH = 80
# Padding is capped at this width, or a small page could expand to gigabytes of whitespace.
MAX_GAP_WIDTH = 240
# The maximum colspan allowed by the HTML standard.
MAX_COLUMN_SPAN = 1000

_WRAPPER = textwrap.TextWrapper(
    WRAP_WIDTH, break_long_words=False, break_on_hyphens=False
)


class Cell(NamedTuple):
    lines: list[str]
    columns: int = 1
    rows: int = 1


class _PositionedCell(NamedTuple):
    """A cell's lines and its column range, from ``start`` (inclusive) to ``end`` (exclusive)."""

    lines: list[str]
    start: int
    end: int


def render_table_lines(rows: Iterable[list[Cell]]) -> Iterator[str]:
    """Yield the text lines of a table. Every row must have at least one cell.

    Consecutive columns with no cell, or with no line at that position, are rendered as a single gap.
    """
    grid = list(_position_cells(rows))
    offsets = _compute_column_offsets(grid)
    for row in grid:
        texts_by_line = defaultdict(list)
        for cell in row:
            for line_idx, text in enumerate(cell.lines or [""]):
                texts_by_line[line_idx].append((offsets[cell.start], text))
        if any(cell.lines for cell in row):
            yield from map(_render_line, texts_by_line.values())


def _position_cells(rows: Iterable[list[Cell]]) -> Iterator[list[_PositionedCell]]:
    """Assign each row's cells to columns, skipping columns occupied by rowspans from earlier rows.

    ``boundaries`` holds the start and end of each occupied column range, so a range of any width is skipped in one step.
    """
    boundaries, toggles_by_row = [], defaultdict(list)
    for row_idx, row in enumerate(rows):
        for boundary in toggles_by_row.pop(row_idx, ()):
            idx = bisect_left(boundaries, boundary)
            if boundaries[idx : idx + 1] == [boundary]:
                del boundaries[idx]
            else:
                boundaries.insert(idx, boundary)
        cells, end = [], 0
        for cell in row:
            pos = bisect_right(boundaries, end)
            start, next_pos = (boundaries[pos], pos + 1) if pos % 2 else (end, pos)
            end = min(
                [
                    start + min(max(cell.columns, 1), MAX_COLUMN_SPAN),
                    *boundaries[next_pos : next_pos + 1],
                ]
            )
            if cell.rows > 1:
                toggles_by_row[row_idx + 1] += start, end
                toggles_by_row[row_idx + cell.rows] += start, end
            cells.append(
                _PositionedCell(
                    (
                        cell.lines
                        if len(cells) == len(row) - 1
                        else _wrap_lines(cell.lines)
                    ),
                    start,
                    end,
                )
            )
        yield cells


def _compute_column_offsets(grid: list[list[_PositionedCell]]) -> dict[int, int]:
    """Return each column's left offset: the minimum that leaves room for all cells ending before it."""
    spans_by_end = defaultdict(list)
    for row in grid:
        for cell in row:
            width = max(map(_display_width, cell.lines), default=0)
            # Nothing follows the last cell of a row, so a long one may overflow its column.
            spans_by_end[cell.end].append(
                (cell.start, min(width, WRAP_WIDTH) if cell is row[-1] else width)
            )
    offsets, prev_offset = {0: 0}, 0
    for column in sorted(spans_by_end):
        content_end = max(
            offsets[start] + width for start, width in spans_by_end[column]
        )
        offsets[column] = prev_offset = max(content_end, prev_offset) + len(
            CELL_SEPARATOR
        )
    return offsets


def _render_line(texts: list[tuple[int, str]]) -> str:
    while texts and not texts[-1][1]:
        texts.pop()
    parts, cursor = [], 0
    for offset, text in texts:
        if offset:
            parts += (
                " " * min(offset - len(CELL_SEPARATOR) - cursor, MAX_GAP_WIDTH),
                CELL_SEPARATOR,
            )
        parts.append(text)
        cursor = offset + _display_width(text)
    return "".join(parts)


def _wrap_lines(lines: list[str]) -> list[str]:
    return [
        part
        for line in lines
        for part in (_WRAPPER.wrap(line) if len(line) > WRAP_WIDTH else [line])
    ]


def _display_width(text: str) -> int:
    """Return the width in a monospace font, counting wide characters as two columns and combining ones as zero."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in text
        if not unicodedata.combining(char)
    )
