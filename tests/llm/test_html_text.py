"""Test HTML text extraction on synthetic pages, many of them deliberately malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import with_clashing_columns
from tests.support import plain
from tests.support.compare import assert_same_rows
from tracklake.llm.html_text import extract_text, render
from tracklake.llm.html_tree import parse_html
from tracklake.llm.jobs import page_texts
from tracklake.sources.small_tables import create_local_df

SPACING_CASES = {
    "a  <b> b</b>\n<i>c</i>d": "a b cd",
    "<h1>T</h1><p>a<p>b<div>c</div><div><div>d</div></div>e": "T\n\na\n\nb\n\nc\nd\ne",
    "a<br>b<br><br>c<br><p>d</p>": "a\nb\n\nc\n\nd",
    "<p>a<pre>\n  x\n\n   y</pre>b": "a\n\n  x\n\n   y\n\nb",
    "<blockquote><p>a<br>b</blockquote>c": "  a\n  b\n\nc",
    "a<span style='display: block'>b</span><div style=display:inline>c</div>d": "a\nb\ncd",
    "&lt;p&gt; &amp;amp; &copy &#x1F319; a&nbsp;b 1 < 2": "<p> &amp; © 🌙 a\xa0b 1 < 2",
}
VISIBILITY_CASES = {
    "<head><title>t</title><style>p{}</style><script>'</p><p>x'</script><meta a=b>shown": "shown",
    "a<!-- <p>b --><?c?><![CDATA[d]]><template><p>e</template><noscript>f</noscript>g": "ag",
    "<p hidden>a<p>b<div style='color:red; DISPLAY: none !important'><div>c</div>d</div>": "b",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>": "b",
    "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details><dialog>e": "a\nc\nd",
    "<input type=hidden value=a><input type=password value=b><input type=submit value='Go >'>": "Go >",
    "<p><b hidden>a<p>b</b>c": "c",
    "<b hidden>a<p>b</b>c</p>d": "c\n\nd",
    "<svg><title/><desc>a</desc><text>b</text></svg>c<a href='never closed": "bc",
}
STYLE_SHEET_CASES = {
    "<style>.x, #y, I {display: none}</style>a<b class='w x'>b</b><b id=y>c</b><i>d</i><b class=X>e</b>": "ae",
    "<b class=x>a</b><b class='x y'>b</b><i class='x y'>c</i><style>b.x.y{visibility:hidden}</style>": "ac",
    "<style>nav b, p>i{display:none}</style><nav><u><b>a</b>b</u></nav><p><i>c</i><u><i>d</i></u><b>e": "b\n\nde",
    "<style>[data-x], [lang='fr']{display:none}</style><b data-x>a</b><b lang=fr>b</b><b lang=de>c</b>": "c",
    "<style>#k{display:inline} .x{display:inline} .x{display:none} b{display:inline}</style>"
    "<b class=x>a</b><b class=x id=k>b</b><b class=x style='display:inline'>c</b>": "bc",
    "<style>b{display:none!important}</style><b style=display:inline>a</b><b style=display:inline!important>b": "b",
    "<style>@import 'x'; @media print{b{display:none}} @media screen{i{display:none}} /* u{display:none} */"
    "s{content:'}';display:none}</style><b>a</b><i>b</i><u>c</u><s>d</s>": "ac",
    "<style>b:hover, b::after, i+b, :is(u,b,s){display:none}</style><style media=print>*{display:none}</style>"
    "<template><style>b{display:none}</style></template><b>a</b>": "a",
    "<style>html, body{display:none} html body>i{display:none}</style>a<i>b</i>": "a",
    "<style>li{display:inline} code{display:block;white-space:pre}</style><ul><li>a<li>b</ul>c<code> d  e": (
        "a b\n\nc\n d  e"
    ),
    "<style>}} b{color:red; i{display:none}} u{display:none</style><b>a</b><i>b</i><u>c</u>": "ab",
}
LIST_CASES = {
    "<ul><li>a<li>b<ol><li>c<br>d<li>e</ol><li hidden>f<li><li>g</ul>": "- a\n- b\n  1. c\n     d\n  2. e\n- g",
    "<ol start=9><li>a<li>b<li value=3>c</ol>": "9. a\n10. b\n3. c",
    "<ol reversed type=I><li>a<li>b<li>c<li>d</ol><ol type=a start=27><li>e": "IV. a\nIII. b\nII. c\nI. d\n\naa. e",
    "<dl><dt>a<dd>b<dt>c</dl>": "a\n  b\nc",
}
TABLE_CASES = {
    "<table><caption>c<tr><th>name<th>n<tr><td>x<td align=right>100<tr><td><td align=right>7": (
        "c\nname  n\nx     100\n        7"
    ),
    "<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>long one<td>d</table>": "a  b  c\n   long one  d",
    "<table><td>日本<td>a<br>b<tr><td>x<td>c</table>": "日本  a\n      b\nx     c",
    "<table>stray<tfoot><td>f<thead><td>h<tbody><tr hidden><td>x<tr><td>b</table>": "stray\nh\nb\nf",
    "<table><td>a<td><table><td>b<td>c<tr><td>d</table><td>e</table>": "a  b  c  e\n   d",
    "<table><tr><b>a<p>b</b>c<td>d</table>": "a\n\nbc\n\nd",
    "<td>no table</td>": "no table",
}
PAGE_CASES = (
    SPACING_CASES | VISIBILITY_CASES | STYLE_SHEET_CASES | LIST_CASES | TABLE_CASES
)
TAG_FORMS = ["<{}>", "</{}>", "<{} colspan=2 rowspan=0>"]
VISIBLE_TAGS = "p div b a span ul ol li table tr td tbody caption pre h1 br dl dd select option svg button".split()


@pytest.mark.parametrize("html", PAGE_CASES)
def test_renders_html_as_visible_text(html):
    assert render(parse_html(html)) == PAGE_CASES[html]


@given(st.lists(st.tuples(st.sampled_from(TAG_FORMS), st.sampled_from(VISIBLE_TAGS))))
@settings(deadline=None, derandomize=True, max_examples=1000)
def test_malformed_html_does_not_drop_or_duplicate_visible_text(tags):
    html = "".join(
        f"{template.format(tag)} w{i}w " for i, (template, tag) in enumerate(tags)
    )
    text = render(parse_html(html))
    assert [text.count(f"w{i}w") for i in range(len(tags))] == [1] * len(tags)


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<table><td>", "<ul><li>", "<b x=1><div></b>", "<td colspan=999>"],
)
def test_deep_nesting_preserves_text(opening):
    assert (
        render(parse_html("<table>" + f"{opening}word " * 3000)).count("word") == 3000
    )


@pytest.mark.parametrize(
    "piece", ["{", "/*", "'", "@media screen{", "div ", "(", "[a", ">"]
)
def test_malformed_or_oversized_style_sheet_does_not_hide_text(piece):
    html = f"<style>{piece * 20_000} q{{display:none}}</style>" + "<div>word " * 100
    assert render(parse_html(html)).count("word") == 100


def test_extract_text_returns_one_row_per_edge_case_row(spark):
    duplicate_row = (3, "u", "<title> A &amp;\nB</title>x")
    long_row = (4, "u", "<p>word" * 100_000 + "&#" + "9" * 5000)
    rows = [(1, None, None), (None, "u", ""), duplicate_row, duplicate_row, long_row]
    pages_df = with_clashing_columns(
        create_local_df(spark, rows, "page_id bigint, url string, html string")
    )
    actual = extract_text(pages_df).select("page_id", "title", "n_chars").collect()
    assert_same_rows(
        actual,
        [
            (1, None, 0),
            (None, None, 0),
            (3, "A & B", 1),
            (3, "A & B", 1),
            (4, None, 599_999),
        ],
    )
    assert extract_text(pages_df.where("page_id > 9")).count() == 0


def test_page_texts_job_preserves_headings_and_strips_scripts(spark, sample_source):
    texts = dict(page_texts(spark, sample_source).select("page_id", "text").collect())
    for page in plain.read_table(sample_source, "pages"):
        heading = render(
            parse_html(page["html"].partition("<h1>")[2].partition("</h1>")[0])
        )
        assert (
            heading in texts[page["page_id"]].splitlines()
            and "track(" not in texts[page["page_id"]]
        )
