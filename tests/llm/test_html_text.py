"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

from random import Random

import pytest

from meterhouse.llm.html_text import extract_text, render
from tests.builders import create_df
from tests.llm.corpus import assert_passed_through, with_clashing_columns

LAYOUT_CASES = {
    "white space collapses": ("a \n <b> b</b><i>c </i> d&nbsp; e", "a bc d  e"),
    "entities": ("&lt;p&gt; &amp; &#233; &euro; 1 < 2", "<p> & é € 1 < 2"),
    "block spacing": (
        "<h1>T</h1>a<div>b</div><div><div>c</div></div><p>d</p><p></p>e",
        "T\n\na\nb\nc\n\nd\n\ne",
    ),
    "line breaks": ("<br>a<br>b<br><br>c</br>d<br><p>e<br><br>", "a\nb\n\nc\nd\n\ne"),
    "implied paragraph ends": (
        "<p hidden>a<p><b>b<div>c</div>d</p>e",
        "b\n\nc\nd\n\ne",
    ),
    "misnested ends": (
        "<b><p>a</b>b</p><h1>c</h2>d<template><td>x</template>e",
        "ab\n\nc\n\nde",
    ),
    "preformatted": ("a<pre>\n  x <b>y</b>\n\n\tz\n</pre>b", "a\n\n  x y\n\n\tz\n\nb"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>",
        "- a\n  9. b\n     c\n  10. d\n- e",
    ),
    "list numbers": (
        "<ol><li>a<li hidden>x<li>b<li value=7>c<li>d</ol>",
        "1. a\n2. b\n7. c\n8. d",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "implied rows and cells": (
        "<table><th>Zone<th>Trips<tr><td>Old Quay<td>7</table>",
        "Zone      Trips\nOld Quay  7",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<td>c<td>d</table>",
        "a  wide one  z\n   b  c      d",
    ),
    "tall and right-aligned cells": (
        "<table><tr><td>a<br>bbb<td align=right>1<tr><td><td align=right>100</table>",
        "a      1\nbbb\n     100",
    ),
    "wide characters": (
        "<table><tr><td>漢字<td>a<tr><td>é<td>b</table>",
        "漢字  a\né     b",
    ),
    "nested table": (
        "<table><td><table><td>a<td>b<tr><td>c</table><td>d</table>",
        "a  b  d\nc",
    ),
    "caption and stray text": (
        "<table><caption>c<tbody><tr><td>a</td>stray</table>",
        "c\nstray\na",
    ),
    "never shown": (
        "<!DOCTYPE html><title>t</title><script>'</p>'</script><!-- <p>c --><template><p>x</template>a<style>b",
        "a",
    ),
    "hidden by attribute or style": (
        'a<i hidden>x</i><b style="DISPLAY: none">y</b><u aria-hidden=true>b</u>',
        "ab",
    ),
    "visibility is inherited": (
        '<p style="visibility:hidden">x<b style="visibility:visible">a</b>y',
        "a",
    ),
    "style sheets": (
        "<style>@media print{.b{display:none} .c{display:none}} .x, #y{display:none} span{display:block}</style>"
        "<i class='k x'>x</i><i id=y>y</i><span class=b>b</span><i class=c>c</i>",
        "b\nc",
    ),
    "the later rule wins, whatever the order of the classes": (
        "<style>.button{display:inline} .off{display:none}</style>a<i class='off button'>x</i><i class='button off'>y",
        "a",
    ),
    "the more specific rule wins": (
        "<style>.tab.open{display:block} #b{display:block} .tab, DIV[data-ad]{display:none}</style>"
        "<i class='tab open'>a</i><i class=tab>x</i><i class=tab id=b>b</i><div data-ad>y</div><i data-ad>c</i>",
        "a\nb\nc",
    ),
    "an important rule beats the element's own style": (
        "<style>.x{display:none !important} .x{display:block} #a{display:none}</style><i class=x style=display:block>x"
        "</i><i id=a style=display:inline>a</i><i class=x style='display:inline!important;display:none'>b</i>",
        "ab",
    ),
    "rules after a statement and for the screen": (
        "<style>@charset 'utf-8'; .x{display:none} @media screen{.y{display:none}} i:hover, b i{display:none}</style>"
        "<i class=x>x</i><i class=y>y</i><i>a</i>",
        "a",
    ),
    "broken and endless style sheets": (
        "<style>}}" + "{" * 50_000 + "i" * 200_000 + "</style><i>a</i>",
        "a",
    ),
    "closed details": (
        "<details><summary>a</summary>x</details><details open>b</details><dialog>y</dialog>",
        "a\nb",
    ),
    "hidden rows": (
        "<table><tr hidden><td>xxxx<tr><td>a<td hidden>y<td>b</table>",
        "a  b",
    ),
    "odd tags": (
        '<a title="1 > 0" href=x/>a</a><svg><desc/><text>b</text></svg></nothing>c<b class="',
        "abc",
    ),
    "endless character number": (
        "a&#" + "9" * 5000 + ";",
        "a\N{REPLACEMENT CHARACTER}",
    ),
}


@pytest.mark.parametrize("case", LAYOUT_CASES)
def test_renders_expected_layout(case):
    html, expected = LAYOUT_CASES[case]
    assert render(html) == expected


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b>", "<blockquote>"]
)
def test_preserves_text_in_deeply_nested_elements(opening):
    assert render(f"{opening}x " * 1500).count("x") == 1500


def test_preserves_visible_words_in_malformed_html():
    rng = Random(0)
    tag_names = (
        "a b br caption dd div dl h1 li ol option p pre table tbody td th tr ul".split()
    )
    tags = [f"<{slash}{name}>" for name in tag_names for slash in ("", "/")] + [
        "<td colspan=3 rowspan=2>"
    ]
    for _ in range(300):
        words = [f"w{i}w" for i in range(30)]
        text = render(
            "".join(f"{rng.choice(tags)}{rng.choice(tags)} {word} " for word in words)
        )
        assert all(text.count(word) == 1 for word in words)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "<p>a"), (None, "<p>a"), (3, "<p>word" * 50_000)]
    df = with_clashing_columns(
        create_df(spark, "page_id bigint, html string", rows), "text"
    )
    actual = extract_text(df).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        "a",
        "a",
        "\n\n".join(["word"] * 50_000),
    ]
    assert_passed_through(actual)
    assert extract_text(df.limit(0)).collect() == []
