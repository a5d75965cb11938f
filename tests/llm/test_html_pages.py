"""Main text of awkward pages. All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from flagrank.llm.html_text import extract_text, main_text

TEXT = "The river rose again last night, and by morning the lower meadows, the lane and the old mill were under water."
PARAGRAPHS = f"<p>{TEXT}</p><p>{TEXT[::-1]}</p>"
BOTH = f"{TEXT} {TEXT[::-1]}"


@pytest.mark.parametrize(
    "page,expected",
    [
        (f"<form id=aspnetForm><nav>Home</nav><div>{PARAGRAPHS}</div></form>", BOTH),
        (f"<div>{PARAGRAPHS}<form><label>Your mail</label><input></form></div>", BOTH),
        (f'<div class="a"">{PARAGRAPHS}</div>', BOTH),
        (f"<div title='5 > 3' class=b\">{PARAGRAPHS}</div>", BOTH),
        (f"<div><p>{TEXT}</p><div><div>{PARAGRAPHS}{PARAGRAPHS}</div></div></div>", f"{TEXT} {BOTH} {BOTH}"),
        (f"<main><article>{PARAGRAPHS}</article><article><p>{TEXT}</p></article></main>", f"{BOTH} {TEXT}"),
        (f"<div>{PARAGRAPHS}", BOTH),
        (f"</b></div>{PARAGRAPHS}</ul> tail <", f"{BOTH} tail <"),
    ],
)
def test_text_of_awkward_pages(page, expected):
    assert main_text(f"<html><body>{page}") == expected


@pytest.mark.parametrize("tag", ["<div>", "<b></i>", "<li><b>", "<td><b><p>", '<a x="', "<"])
def test_time_grows_with_the_page_and_not_with_its_square(tag):
    """Four times the page takes well under sixteen times as long."""

    def seconds(size):
        start = time.process_time()
        main_text(tag * (size // len(tag)))
        return time.process_time() - start

    assert seconds(400_000) < 9 * max(seconds(100_000), 0.05)


def test_pages_table_with_odd_rows(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (None, "u", f"<p>{TEXT}</p>", None), (3, "u", "<nav>Home</nav>", "x")]
    table = spark.createDataFrame(rows + rows[2:3], "page_id long, url string, html string, text string")
    found = sorted(map(tuple, extract_text(table).collect()), key=str)
    assert found == sorted([(1, "u", "", 0), (2, None, "", 0), (3, "u", "", 0)] + [(None, "u", TEXT, len(TEXT))] * 2, key=str)
    assert extract_text(table.limit(0)).count() == 0
