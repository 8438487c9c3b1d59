"""Test HTML rendering against hand-written expected output. The pages are synthetic and often deliberately malformed."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.html_text import extract_text, visible_text
from shelfcast.llm.queries import page_texts
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    collect_records,
    with_conflicting_columns,
)
from tests.support import run_sql

PAGES = {
    "<h1>Title</h1><p>One\n  <b> two</b>th<i>ree</i><p>Four<br>five</p><div>a</div><div>b</div>": (
        "Title\n\nOne twothree\n\nFour\nfive\n\na\nb"
    ),
    "<p><b>bold<br><p>next</p>": "bold\n\nnext",
    "<head><title>T</title><style>p{}</style><script>x='</p>'</script><p>body<!-- <p>no -->": "body",
    "a<p hidden>b<p>c<div style='color:red; DISPLAY : none'>d</div><template><p>e</template>": "a\n\nc",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>": "b",
    "<details><summary>More</summary>secret</details><dialog>no</dialog><details open>yes</details>": "More\nyes",
    "<ul><li>a<li hidden>x<li>b<ol start=9><li>c<br>d<li>e</ol></ul>z": "- a\n- b\n  9. c\n     d\n  10. e\n\nz",
    "<ol reversed><li>a<li>b</ol><dl><dt>t<dd>d<dt>u</dl>": "2. a\n1. b\n\nt\n  d\nu",
    "<table><caption>Stock<tr><th>Item<th>Qty<tr><td>Apples<td>3<tr><td>梨<td>12</table>": (
        "Stock\nItem   | Qty\nApples | 3\n梨     | 12"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>": "a | wide cell | z\n  | b | c     | y",
    "<table>stray<tfoot><tr><td>sum<tbody><tr><td>a<br>b<td>c</table>": "stray\na   | c\nb\nsum",
    "<table><tr><td><table><tr><td>a<td>b</table><td>c</table>": "a | b | c",
    "<pre>\n a  b\n\n  c</pre><blockquote>q</blockquote>": " a  b\n\n  c\n\n  q",
    "1 < 2 &amp;lt; &copy; a&nbsp;b <a title='x>y'>link</a> <img src=": "1 < 2 &lt; © a b link",
    "<svg><title/><desc>no</desc><text>yes</text></svg></body></html> after": "yes after",
    "<script>never closed": "",
}
WIDTH_AND_ROW_SPAN = st.tuples(st.integers(1, 9), st.integers(1, 3))
HTML_FRAGMENTS = "<p> </p> <b> </b> <li> <ul> </ul> <table> </table> <tr> <td> </td> <tbody> <pre> </div> <h1> <br> <dd> word"


@pytest.mark.parametrize("page, text", PAGES.items())
def test_renders_expected_layout(page, text):
    assert visible_text(page) == text


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split()), max_size=40))
def test_arbitrary_tag_sequences_do_not_drop_or_duplicate_text(fragments):
    assert visible_text("".join(fragments)).count("word") == fragments.count("word")


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<table><td>", "<ul><li>", "<blockquote>", "<b>", "&#9", "<a x=1 "],
)
def test_handles_deeply_nested_markup(opening):
    assert "deep" in visible_text(opening * 3000 + "&#" + "9" * 5000 + "> deep")


@pytest.mark.parametrize("opening", ["<div>", "<font>", "<table><td>"])
@pytest.mark.parametrize(
    "page",
    [
        "a<div hidden><p>secret</div>",
        "<table><td>a<td>b<tr><td>c</table><ol><li>e<li>f",
    ],
)
def test_nesting_depth_does_not_affect_output(opening, page):
    assert visible_text(opening * 1000 + page) == visible_text(page)


def test_long_cell_wraps_and_preserves_column_alignment():
    words = [f"word{number}" for number in range(60)] + ["x" * 100]
    lines = visible_text(
        f"<table><tr><td>{' '.join(words)}<td>1<tr><td>short<td>2</table>"
    ).split("\n")
    assert {line.index("|") for line in lines if "|" in line} == {101}
    assert [word for line in lines for word in line.partition("|")[0].split()] == [
        *words,
        "short",
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(WIDTH_AND_ROW_SPAN, min_size=1, max_size=5), min_size=1, max_size=6
    )
)
def test_cell_positions_match_dense_grid_layout(rows):
    occupied, cells, page = set(), {}, "<table>"
    for row_idx, row in enumerate(rows):
        page += "<tr>" + "".join(
            f"<td rowspan={height}>{'x' * width}" for width, height in row
        )
        free_columns = (
            column for column in range(99) if (row_idx, column) not in occupied
        )
        for (width, height), column in zip(row, free_columns):
            cells[row_idx, column] = width
            occupied |= {(row_idx + offset, column) for offset in range(height)}
    widths = [
        max(
            (width for (_, col_idx), width in cells.items() if col_idx == column),
            default=0,
        )
        + 3
        for column in range(99)
    ]
    lines = visible_text(page).split("\n")
    actual = [
        (i, match.start(), len(match[0]))
        for i, line in enumerate(lines)
        for match in re.finditer("x+", line)
    ]
    assert actual == [
        (row_idx, sum(widths[:column]), width)
        for (row_idx, column), width in cells.items()
    ]


@pytest.mark.parametrize(
    "rows",
    [
        "<td rowspan=20000>x" * 10_000 + "<tr><td>x" * 10_000,
        "<td>x" * 10_000 + "<td>" + "x<br>" * 10_000,
    ],
    ids=["spanning cells", "a tall cell"],
)
def test_large_sparse_table_cost_is_proportional_to_input_size(rows):
    start_time = time.process_time()
    text = visible_text("<table>" + rows)
    assert (
        text.count("x") == 20_000
        and len(text) < 25 * len(rows)
        and time.process_time() - start_time < 5
    )


def test_extract_text_handles_edge_case_rows(spark):
    input_rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, "<p>long" * 30_000),
    ]
    pages = with_conflicting_columns(documents(spark, input_rows)).selectExpr(
        "*", "text AS html"
    )
    rows = collect_records(extract_text(pages))
    assert sorted((row["text"] for row in rows), key=str) == [
        "",
        None,
        "a",
        "a",
        "\n\n".join(["long"] * 30_000),
    ]
    assert_conflicting_columns_preserved(rows)
    assert extract_text(pages.limit(0)).collect() == []


def test_query_preserves_all_body_words(spark, tiny_dir):
    texts = {
        row["page_id"]: row["text"]
        for row in collect_records(page_texts(spark, tiny_dir))
    }
    for page in run_sql("SELECT page_id, html FROM pages", tiny_dir).to_pylist():
        stripped = html.unescape(
            re.sub("<[^>]*>", " ", page["html"].partition("<body>")[2])
        )
        assert re.findall(r"\w+", texts[page["page_id"]]) == re.findall(
            r"\w+", stripped
        )
