"""Tests for HTML text extraction. All pages are synthetic; some are deliberately malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brickyield.llm import queries
from brickyield.llm.html_text import extract_text, render_page

SPACING_CASES = {
    "<h1>Top</h1><p> one\n  <b>two</b>three </p><div>a</div><div>b</div>": (
        "Top\n\none twothree\n\na\nb"
    ),
    "<br>a<br>b<br><br>c</br>d<hr>e<br>": "a\nb\n\nc\nd\n\ne",
    "a<pre>\n  keep\n\n\t<b>this</b>  </pre>b": "a\n\n  keep\n\n\tthis  \n\nb",
    "a<blockquote>b<br>c</blockquote>": "a\n\n  b\n  c",
    "&lt;p&gt; &amp;amp; &copy &#233;&#xE9;&nbsp;1 < 2": "<p> &amp; © éé\u00a01 < 2",
}
IMPLIED_TAG_CASES = {
    "<p hidden>a<p>b<div>c</div>": "b\n\nc",
    "<p><b>a<br><p>b</p>": "a\n\nb",
    "<head><title>t</title><meta charset=x>text": "text",
    "<dl><dt>a<dd>b<dt>c<dd>d</dl>": "a\n  b\nc\n  d",
    "<h1 hidden>a<h2>b</h1>c": "b\n\nc",
    "a</p>b</div></span>c<td>d": "a\n\nbcd",
    "<span><div hidden>a</span>b</div>c": "c",
    "<select><option>a<option>b</select>": "a\nb",
}
VISIBILITY_CASES = {
    "<script>var t='</p><p>x';</script><style>p{}</style><!-- <p>c -->a": "a",
    "<template><p>x</template><noscript>x</noscript><video><p>x</video>a": "a",
    "<DIV STYLE='color: red; DISPLAY : none'><p>x</DIV><img hidden>a": "a",
    "<p style=visibility:hidden>x<b style='visibility:visible'>a</b>x": "a",
    "<style>/* c */ .ad, #b {display:none}</style><p class='x ad'>x<p id=b>x<p class=adx>a": "a",
    "<style>@media print {.a {display:none}}</style><p class=a aria-hidden=true>a": "a",
    "<details><summary>a</summary>x<p>x</details><details open>b</details><dialog>x": "a\nb",
    "<a title='1 > hidden' href=/x/>a</a><svg><defs/><text>b</text><desc>x</desc></svg>": "ab",
    "a<div class='cut off": "a",
    "a<!-- cut off <p>x": "a",
}
STYLE_CASES = {
    "a<span style=display:block>b</span>c<div style=display:inline>d</div>e": "a\nb\ncde",
    "<style>li {display: inline-block}</style><ul><li>a <li>b</ul>c": "a b\n\nc",
    "<div style='white-space: pre-wrap'>a  b\n c</div>d  e": "a  b\n c\nd e",
    "<style>.on {display:flex} .off {display:none}</style><p class='off on'>x<p class=on>a": "a",
    "<style>#a {display:block} p.b {display:none} .b {display:block}</style>"
    "<p class=b>x<p class=b id=a>a": "a",
    "<style>.off {display:none !important} .off {display:block}</style>"
    "<p class=off style=display:block>x</p>a": "a",
    "<style>#a {display:none}</style><p id=a style='display:none; display:block'>a": "a",
}
LIST_CASES = {
    "<ul><li>a<li>b<br>c<ul><li>d</ul><li><li>e</ul>f": "- a\n- b\n  c\n  - d\n- e\n\nf",
    "<ol start=9><li>a<li>b<br>c<li hidden>x<li value=20>d<li>e</ol>": (
        "9. a\n10. b\n    c\n20. d\n21. e"
    ),
    "<ol reversed><li>a<li><ol><li>b</ol></ol>": "2. a\n1. 1. b",
}
TABLE_CASES = {
    "<table><tr><th>name<th>n<tr><td>a<td>1000<tr><td><td>2": "name  n\na     1000\n      2",
    "<table><tfoot><td>f<tbody><td>b<thead><td>h</thead>stray<caption>c": "stray\nc\nh\nb\nf",
    "<table><tr><td colspan=2>wide cell<td>c<tr><td>a<td>b<td>c</table>": (
        "wide cell  c\na  b       c"
    ),
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<table><td>a<br>bb<td><table><td>c<td>d<tr><td>ee<td>f</table><td>g": (
        "a   c   d  g\nbb  ee  f"
    ),
    "<table><tr><td>日本<td>a<tr><td>e\u0301<td>b</table>": "日本  a\ne\u0301     b",
}
FRAGMENTS = """< > </ <! <!-- --> = " ' / & &# a 9 <p> </p> <li> <ol> </ol> <table> </table> <tr>
    <td> </td> <caption> <pre> <svg> <template> </template> <details> <title>
    <br> <b> </b>""".split()


@pytest.mark.parametrize(
    ("html", "text"),
    (
        SPACING_CASES
        | IMPLIED_TAG_CASES
        | VISIBILITY_CASES
        | STYLE_CASES
        | LIST_CASES
        | TABLE_CASES
    ).items(),
)
def test_renders_visible_text(html, text):
    assert render_page(html)[1] == text


@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, " ", "<td colspan=0 rowspan=-1>"]), max_size=40
    )
)
@settings(max_examples=500, deadline=None, database=None)
def test_arbitrary_markup_preserves_leading_text(fragments):
    assert render_page("start " + "".join(fragments))[1].startswith("start")


def test_deep_nesting_preserves_visible_text_and_drops_hidden_text():
    _, text = render_page("<div><table><td>a" * 3000 + "<p hidden>x<b>x</b></p> b")
    assert text.split() == ["a"] * 3000 + ["b"]


def test_oversized_cell_is_preserved_without_padding_every_row():
    _, text = render_page(
        f"<table><td>{'w' * 100_000}<td>end" + "<tr><td>a<td>b" * 1000
    )
    assert text.startswith("w" * 100_000 + "  end\n")
    assert len(text) < 200_000


@pytest.mark.parametrize(
    "unit", ["<br><b>x</b>", "<b>x</i>", "<a b='", "<!--", "<li>x", "&#1", "9"]
)
def test_render_time_is_linear_in_page_size(unit):
    start = time.process_time()
    render_page(
        "<style>" + unit * 10_000 + "</style>&#" + unit * (500_000 // len(unit))
    )
    assert time.process_time() - start < 10


def test_handles_null_empty_and_duplicate_pages(tables, cluttered):
    html_with_title = (
        "<title> A &amp;\n B </title><svg><title>icon</title></svg><p>text"
    )
    pages = cluttered(
        tables.of("html string", (None,), ("",), (html_with_title,), (html_with_title,))
    )
    extracted = pages.select(extract_text("html").alias("page")).select("page.*")
    assert extracted.collect() == [(None, "")] * 2 + [("A & B", "text")] * 2
    assert pages.limit(0).select(extract_text("html")).collect() == []


@pytest.mark.whole_data
def test_page_texts_include_heading_and_exclude_markup(spark, data_dir):
    pages = queries.page_texts(spark, data_dir).collect()
    assert len(pages) == queries.read_corpus_table(spark, data_dir, "pages").count()
    for page in pages:
        assert page.title in page.text.split("\n")
        assert not [
            fragment
            for fragment in ("</p>", "track(", "margin:", "&copy;")
            if fragment in page.text
        ]
