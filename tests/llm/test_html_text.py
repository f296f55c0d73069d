"""Tests that HTML extraction keeps the full article and removes boilerplate.

The pages are synthetic, and some are deliberately malformed.
"""

import html
import re

import pytest

from footfall.llm import queries
from footfall.llm.corpus import PAGES
from footfall.llm.html_text import extract_articles, extract_main_text
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)

ONE, TWO, THREE, OTHER = (
    generate_text(seed, 30).replace(" ", ", ", 3) for seed in range(4)
)
LINKS = "".join(f'<li><a href="/{number}">{OTHER}</a>' for number in range(9))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            f"<div><ul>{LINKS}</ul></div><div><p>{ONE}<p>{TWO}</div><div>Small print</div>",
            [ONE, TWO],
        ),
        (
            f"<h1>Title</h1><div><p>{ONE}<p>{TWO}</div><ul>{LINKS}</ul><div><p>{THREE}</div>",
            ["Title", ONE, TWO, THREE],
        ),
        (
            f"<div><p>{ONE}<p>{TWO}<p>{ONE}</div><p>{THREE}</p><p>Back</p>",
            [ONE, TWO, ONE, THREE],
        ),
        (
            f'<article><p>Short.</article><div id="readerComments">{f"<p>{OTHER}" * 9}</div>',
            ["Short."],
        ),
        (
            f"<article><header><h1>T</h1></header><section><p>{ONE}<p>{TWO}</section><p>End",
            ["T", ONE, TWO, "End"],
        ),
        (
            f'<article>{ONE}<aside>{OTHER}</aside>{TWO}<span class="ad-slot">Buy</span><ul>{LINKS}</ul>',
            [ONE, TWO],
        ),
        (
            f'<body class="sidebar"><header>{OTHER}</header><div class="has-sidebar"><p>{ONE}<p hidden>x</div>',
            [ONE],
        ),
        (
            f"<form><label>{OTHER}</label><main><p>{ONE}<form><p>Sign up</form></main></form>",
            [ONE],
        ),
        (
            "<p>a&amp;lt;b &#x1F600;&eacute;\n <b>bo</b>ld<br>next<br> <br>new<!-- x -->",
            ["a&lt;b 😀é bold next", "new"],
        ),
        (
            f'<script>var t="</p><p>{OTHER}";</script><style>p{{}}</style><p>{ONE} <a href=x>see</a>',
            [f"{ONE} see"],
        ),
        (f"</div><div><b><p>{ONE}</b></i><![odd]><p>{TWO}<a hre", [ONE, TWO]),
        (
            f"<table><tr><td><ul>{LINKS}</ul><td><p>{ONE}<p>{TWO}<tr><td>Imprint</table>",
            [ONE, TWO],
        ),
        (
            f"<div><p>{ONE}<p>{TWO}</div><h2>Next</h2><div><p>{THREE}</div>",
            [ONE, TWO, "Next", THREE],
        ),
        (
            f"<div>{f'<p>{ONE}' * 3}</div><div>{f'<div><p>{OTHER}</div>' * 3}</div><div class=k><p>{OTHER}",
            [ONE] * 3,
        ),
        (f"<article><p>{ONE}<article><p>{OTHER}<p>{OTHER}</article></article>", [ONE]),
        (f"<nav>{OTHER}</nav><ul>{LINKS}</ul>", []),
        ("just text", ["just text"]),
    ],
    ids=range(17),
)
def test_extracts_main_text_across_layouts(page, blocks):
    assert extract_main_text(page) == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "wrapper",
    [
        "<form>",
        '<div class="content-sidebar-wrap">',
        '<form><div aria-hidden="true">',
        '<article class="comments-on">',
    ],
)
def test_extracts_article_inside_wrapper_marked_as_boilerplate(wrapper):
    page = f'<div class="sidebar">{OTHER}</div><div><h1>Title</h1><p>{ONE}<p>{TWO}<form>Sign up</form></div>'
    assert extract_main_text(
        f'{wrapper}{page}<div id="comments"><p>{OTHER}'
    ) == "\n\n".join(["Title", ONE, TWO])


def test_boilerplate_with_heading_is_not_treated_as_wrapper():
    comments = f'<div id="comments"><h1>Comments</h1>{f"<p>{OTHER}" * 9}</div>'
    assert extract_main_text(f"<article><p>Short.</article>{comments}") == "Short."
    assert (
        extract_main_text(
            f'<div class="masthead"><h1>Site</h1>All the news</div><div><p>{ONE}</div>'
        )
        == ONE
    )
    assert (
        extract_main_text(
            f'<form><h1>Sign in</h1><script>var t="{OTHER * 9}"</script></form>'
        )
        == ""
    )


def test_handles_null_empty_duplicate_and_deeply_nested_pages(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", "<p>x")] * 2,
        (3, "u", "<div>" * 20_000 + f"<p>{ONE}" * 5000),
    ]
    expected = [
        (1, None, ""),
        (2, "u", ""),
        *[(None, "u", "x")] * 2,
        (3, "u", "\n\n".join([ONE] * 5000)),
    ]
    assert_same_rows(
        collect_sorted_rows(
            extract_articles(
                with_conflicting_columns(create_df(spark, PAGES.schema, rows))
            )
        ),
        expected,
    )


def test_extracts_exact_article_from_every_crawled_page(spark, shop_dir):
    expected = []
    for page_id, url, page in fetch_sql_rows(
        shop_dir, "SELECT page_id, url, html FROM pages"
    ):
        article = page.partition("<article>")[2].partition("</article>")[0]
        blocks = [
            html.unescape(re.sub("<[^>]*>", " ", block)).split()
            for block in re.split("<p>|</h1>", article)
        ]
        text = "\n\n".join(" ".join(block) for block in blocks if block)
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_articles(spark, shop_dir)) == expected
