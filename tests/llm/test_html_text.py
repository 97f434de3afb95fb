"""Tests for HTML-to-text extraction, using synthetic pages that include malformed markup."""

import re
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_text import extract_text, render_page
from tallyhouse.llm.tables import read_table
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpus import by_id, with_extra_columns

PAGE_SCHEMA = "page_id bigint, html string"
RENDERING_CASES = {
    # Whitespace
    "<h1>Top</h1><p>one<p>two<div>three</div><div>four</div>": "Top\n\none\n\ntwo\n\nthree\nfour",
    " a\n b<b>c </b> <i>d</i><br>e<br><br>f<br>": "a bc d\ne\n\nf",
    "x<pre>\n a  b\n\n\tc</pre>y": "x\n\n a  b\n\n\tc\n\ny",
    "<blockquote><p>a<p>b</blockquote>": "  a\n\n  b",
    "a</p>b<hr>c": "a\n\nb\n\nc",
    # Text that looks like markup
    "&lt;b&gt; &amp;amp; &copy &#x1F600; 1 < 2&nbsp;<3": "<b> &amp; © 😀 1 < 2\xa0<3",
    """<a title="a > b" href='<p>' x=it's>link</a>""": "link",
    "a<script>if (x<y) w('</p><!--')</script >b<!-- <p>c --><?pi?>d<!-- open": "abd",
    "a<textarea><b>&amp;</textarea>": "a\n<b>&",
    # Visibility
    "<head><title>T</title><style>p{}</style><p>a<noscript>b</noscript>": "a",
    "<p hidden>a<p>b<span style='color:red; DISPLAY: none'>c<b>d</b></span>e": "be",
    "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b></div>": "b",
    "<p class=hidden aria-hidden=true>a<template><p>b</template><dialog>c</dialog>": "a",
    "<span hidden><div>a</span>b</div>c": "c",
    "<svg><title/><text>a</text></svg>b": "ab",
    # Stylesheets
    "<style>.x,#y,I{display:none}</style>a<b class='w x'>b</b><b id=y>c</b><i>d</i><b id=Y>e": "ae",
    "<b class=x>a</b><i class=x>b</i><style>/* i{display:none} */ b.x { DISPLAY: None": "b",
    "<style>#y{display:inline}.x{display:none}</style><b class=x id=y>a</b><b class=x>b": "a",
    "<style>.x{display:none}.y{display:inline}.z{display:none}</style>"
    "<b class='y x'>a</b><b class='z y'>b": "a",
    "<style>b{display:none}i{display:none!important}</style>"
    "<b style=display:inline>a</b><i style=display:inline>b": "a",
    "<style>p{visibility:hidden}b{visibility:visible}i{display:inline}</style>"
    "<i hidden>a</i><p>b<b>c": "a\n\nc",
    "<b style='display:none;display:inline'>a</b><b style='display:none!important;display:x'>b": "a",
    # Text is preserved when a CSS rule can't be evaluated
    "<style>@media print{b{display:none}}i:hover,p i,i[x],i:not(b,u){display:none}</style>"
    "<style media=print>u{display:none}</style><b>a</b><i>b</i><u>c": "abc",
    "<style>@import 'x';b,i,u{display:none}p>b{display:inline}@media (width>9px){i{display:inline}}"
    "</style><p><b>a</b><i>b</i><u>c": "ab",
    "<noscript><style>b{display:none}</style></noscript><style>body{display:none}</style><b>a": "a",
    # Lists
    "<ul><li>a<br>b<ul><li>c<li>d</ul><li>e</ul>f": "- a\n  b\n  - c\n  - d\n- e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<br>c<li value=2>d": "9. a\n10. b\n    c\n2. d",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    # Tables
    "<table><caption>Stock<tr><th>Item<th>n<tr><td>Tea pot<td>12": (
        "Stock\nItem    | n\nTea pot | 12"
    ),
    "<table><td>茶碗<td>a<tr><td>x<br>y<td>b</table>": "茶碗 | a\nx    | b\ny",
    "<table><tr><td rowspan=2>a<td colspan=2>b<td>c<tr><td>d<td>e<td>f": (
        "a | b |   | c\n  | d | e | f"
    ),
    "<table><tr><td>a<td><table><td>b<td>c</table><tr hidden><td>x<tr><td>dd<td>e": (
        "a  | b | c\ndd | e"
    ),
    "<table>stray<form><tr><td>a</td></tr></form></table>": "stray\n\na",
}
TAGS = "a b blockquote br caption dd div h1 li ol p pre table tbody td th tr ul".split()


@pytest.mark.parametrize("html, text", RENDERING_CASES.items())
def test_rendering(html, text):
    assert render_page(html)[1] == text


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*[f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")], *[None] * 12]
        )
    )
)
def test_malformed_html_preserves_each_word_exactly_once(fragments):
    html = "".join(
        fragment or f" w{index} " for index, fragment in enumerate(fragments)
    )
    assert sorted(re.findall(r"w\d+", render_page(html)[1])) == sorted(
        re.findall(r"w\d+", html)
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"{}()[],;:.#*>@ /b", "display:block", "visibility:visible"])
    )
)
def test_stylesheet_without_hiding_rules_preserves_text(fragments):
    assert (
        render_page(f"<style>{''.join(fragments)}</style><b class=b>word")[1] == "word"
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>", "</p>"]
)
def test_deep_nesting_preserves_text(opening):
    assert render_page(f"{opening}word " * 2000)[1].count("word") == 2000


def test_extracted_words_match_stdlib_html_parser(spark, small_dir):
    class VisibleTextParser(HTMLParser):
        text = ""

        def handle_data(self, data):
            self.text += (
                "" if self.lasttag in ("script", "style", "title") else f" {data}"
            )

    extracted_df = queries.html_extraction(spark, small_dir)
    assert "Exchange" not in get_physical_plan(extracted_df)
    texts = by_id(extracted_df, "text")
    for page_id, html in by_id(read_table(spark, small_dir, "pages"), "html").items():
        parser = VisibleTextParser()
        parser.feed(html)
        assert [
            word for word in texts[page_id].split() if word != "-"
        ] == parser.text.split()


def test_edge_case_rows(frame):
    html_with_title = "<title> A &amp;\n B </title>c"
    rows = [
        (None, html_with_title),
        (1, None),
        (1, None),
        (2, ""),
        (3, "<a b='" * 9999),
        (4, "<p>a" * 99_999),
    ]
    pages_df = with_extra_columns(
        frame(PAGE_SCHEMA, *rows, (5, f"&#{'9' * 9999};")), "text", "title", "tag"
    )
    expected = [
        (None, "c", "A & B"),
        *[(n, "", None) for n in (1, 1, 2, 3)],
        (5, "�", None),
    ]
    expected.append((4, "\n\n".join("a" * 99_999), None))
    assert_rows_equal(extract_text(pages_df), [(*row, "tag") for row in expected])
    assert_rows_equal(extract_text(frame(PAGE_SCHEMA)), [])
