"""Test article extraction on synthetic HTML pages."""

import html
import random
import re

import pytest

from quayside.llm.html_text import extract_main_text
from quayside.llm.jobs import extract_articles, read_table
from tests.llm.corpus import words
from tests.support.building import create_df
from tests.support.compare import assert_rows_equal

A, B, C = (" ".join(words(random.Random(seed), 40)) for seed in range(3))
MENU_HTML = "".join(
    f'<a href="/{number}">Section {number}</a> | ' for number in range(9)
)
COMMENT_HTML = "<div><div><a href=/u>someone</a></div><p>A reader had rather a lot to say about it all.</p></div>"

PAGES = {
    "declared furniture": (
        f"<header>Site</header><nav>{MENU_HTML}</nav><div class='cookieNotice'>{C}</div><article><header><h1>Title</h1>"
        f"</header><p>{A}<div class=ad-slot>Buy</div><p>Yes.</article><aside>{C}</aside><section id=comments>"
        f"<article>{C}</article></section><form><label>Name</label></form><footer>&copy; Site</footer>",
        f"Title {A} Yes.",
    ),
    "nothing but the distribution to go by": (
        f"<div>Site name</div><div>{MENU_HTML}</div><div><h1>Title</h1><p>{A}</p><p>No.</p><p>{B}</p><p>End.</p></div>"
        f"<div>{COMMENT_HTML * 9}</div><div>All rights reserved by the site.</div>",
        f"Title {A} No. {B} End.",
    ),
    "a dive inside the article": (
        f"<div>Top</div><div><p>{A}</p><ul>{'<li><a href=x>More stories</a>' * 5}</ul><p>{B}</p></div><div>Low</div>",
        f"{A} {B}",
    ),
    "a div per paragraph": (
        f"<div class=t>Top</div><div><div>Hi.</div><div class=x>{A}</div><div>Bye.</div></div>Low",
        f"Hi. {A} Bye.",
    ),
    "a page inside a form": (
        f"<form><div class='page sidebar-left'><div><h1>Title</h1><p>{A}</div><div id=sidebar>{B}</div></div></form>",
        f"Title {A}",
    ),
    "more talk than article": (
        f"<div><h1>Title</h1><p>{A}</div><div>{f'<div>{B}</div>' * 2}</div>",
        f"Title {A}",
    ),
    "a table layout": (
        f"<table><tr><td>{MENU_HTML}</td><td>{A}<br>{B}</td><td>Weather</td></tr></table>",
        f"{A} {B}",
    ),
    "inline markup and references": (
        "<article><p>un<b>broken</b>\n\t <a href='a>b'>link</a> &lt;p&gt; &amp;amp; &#x1F600; 1 < 2</p><p>two",
        "unbroken link <p> &amp; \U0001f600 1 < 2 two",
    ),
    "scripts, comments and hidden text": (
        f'<title>T</title><SCRIPT>a="</p>"</SCRIPT><style>p{{}}</style><!-- <p>x --><p hidden>{B}<p>{A}<script>{C}',
        A,
    ),
    "plain text": ("Only words.", "Only words."),
    "null": (None, ""),
    "empty": ("", ""),
    "only furniture": (f"<nav>{MENU_HTML}</nav><footer>{A}</footer>", ""),
    "very long": (f"<p>{A}</p>" * 9000, " ".join([A] * 9000)),
    "broken": (
        "<div>" * 50_000 + "</b>" * 50_000 + f"x&#{'9' * 5000};" + "<a <" * 50_000,
        "x\ufffd",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = create_df(
        spark,
        "text string, html string",
        [(name, page) for name, (page, _) in PAGES.items()] * 2,
    )
    return dict(pages.select("text", extract_main_text("html")).collect())


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(extracted, name):
    assert extracted[name] == PAGES[name][1]


def test_empty_input_returns_no_rows(spark):
    assert (
        create_df(spark, "html string", []).select(extract_main_text("html")).collect()
        == []
    )


def test_extraction_matches_article_elements_in_sample_pages(spark, sample_dir):
    def get_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(extract_articles(spark, sample_dir), expected)
