"""Reading odd pages: stray quotes, tags that never end, and pages of one repeated tag."""

import time

import pytest

from shelfwise.llm import html_text


def texts(page):
    return [text for _, text in html_text.outline(html_text.parse(page)).texts]


@pytest.mark.parametrize(("page", "expected"), [
    ("<p title=Bob's>One<p>It's two<p>Isn't it three?", ["One", "It's two", "Isn't it three?"]),
    ("<p title='a>b' class=\"c>d\" hidden>One</p>", ["One"]),
    ("<p title=\"never closed>One<p>Two", ["One", "Two"]),
    ("<script>if (a<b && c=\"x) {}</script><p>After", ["After"]),
    ("<!-- a > b --><p>One<!-- never closed <p>Two", ["One"]),
    ("a < b and 3<4", ["a < b and 3<4"]),
    ("<ul><li>One<li>Two<ul><li>Inner</ul><li>Three</ul>Four", ["One", "Two", "Inner", "Three", "Four"]),
    ("<table><tr><td>One<div>Two</table>Three", ["One", "Two", "Three"]),
    ("<p><b>One<p>Two</b>Three</div></p>Four", ["One", "TwoThree", "Four"]),
    ("", []),
])
def test_no_text_is_lost(page, expected):
    assert texts(page) == expected


@pytest.mark.parametrize("page", ["<b>x" * 500_000, "<div><td>" + "<b>" * 300_000 + "</div>" * 200_000, "<a " * 600_000, '<a b="' * 300_000])
def test_long_pages_of_unclosed_tags_take_seconds(page):
    start = time.process_time()
    html_text.parse(page)
    assert time.process_time() - start < 5


def test_no_pages_give_no_rows(spark):
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
