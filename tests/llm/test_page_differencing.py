import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dayfold.llm.html_lines import extract_text_lines
from dayfold.llm.page_differencing import (
    lcs_mask,
    extract_main_text,
    find_nearest_paths,
)
from dayfold.llm.queries import run_main_text_extraction
from dayfold.session import create_local_df
from dayfold.sources.extract import Extract
from tests.helpers import row_multiset
from tests.llm.helpers import collect_sorted


def collect_main_text(spark, pages: list[tuple], *columns: str) -> list:
    pages_df = create_local_df(
        spark,
        [(i, *page) for i, page in enumerate(pages)],
        "id int, url string, html string",
    )
    return collect_sorted(extract_main_text(pages_df), *columns)


def make_plain_page(*lines: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    return "".join(
        f"<div>{line}</div>" for line in ("Home", "News", *lines, "Buy now", "Imprint")
    )


@given(*[st.lists(st.integers(0, 5), max_size=25)] * 2)
def test_lcs_mask_selects_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(diagonal, lcs_length(i + 1, j), lcs_length(i, j + 1))

    subsequence = [value for value, flag in zip(left, lcs_mask(left, right)) if flag]
    right_iter = iter(right)
    assert all(value in right_iter for value in subsequence)
    assert len(subsequence) == lcs_length(0, 0)


def test_nearest_path_is_neighbor_with_longer_common_prefix(spark):
    expected = {
        "": "/blog/1",
        "/blog/1": "/blog/2",
        "/blog/2": "/blog/1",
        "/blog/3": "/blog/2",
    }
    expected |= {"/shop/a": "/shop/b", "/shop/b": "/shop/a"}
    rows = [("alone", "/blog/1"), *(("site", path) for path in expected)]
    urls_df = create_local_df(spark, rows, "host string, path string")
    assert row_multiset(
        find_nearest_paths(urls_df), "key.path", "partner.path"
    ) == row_multiset(list(expected.items()))


def test_detects_unmarked_boilerplate_by_diffing_pages(spark):
    pages = [
        ("http://a.test/news/1", make_plain_page("First story.", "Home")),
        ("http://a.test/news/1?again", make_plain_page("First story.", "Home")),
        ("http://A.test/news/2", make_plain_page("Second story.")),
        ("http://b.test/news/3", make_plain_page("Alone.")),
        (None, make_plain_page("No host.")),
        ("no host either", make_plain_page("None.")),
    ]
    assert collect_main_text(spark, pages, "text", "n_shared_lines") == [
        *[("First story. Home", 4)] * 2,
        ("Second story.", 4),
        *(
            (f"Home News {line} Buy now Imprint", 0)
            for line in ("Alone.", "No host.", "None.")
        ),
    ]


def test_preserves_article_text_with_duplicate_pages_or_shared_paragraphs(spark):
    def make_article(body: str) -> str:
        return f"<div>Today: {body}</div><article><p>Quoted by both.<p>{body}<div>Send to a friend</div></article>"

    pages = [(f"http://a.test/{i}", make_article(f"Story {i}.")) for i in (1, 2)]
    pages += [
        (f"http://b.test/{i}", "<nav>Home</nav><div>The same story.</div>")
        for i in (1, 2)
    ]
    expected = [
        "Quoted by both. Story 1.",
        "Quoted by both. Story 2.",
        *["The same story."] * 2,
    ]
    assert collect_main_text(spark, pages, "text") == expected


def test_removes_boilerplate_by_markup_without_reference_page(spark):
    page = """<!DOCTYPE html><title>Tab</title><style>p{}</style><body class="has-sidebar"><form>
        <header>Site</header><div class="cookie-notice">Accept</div><div class="sidebar-layout"><main>
        <header><h1>A &amp; B</h1></header><script>var t = "</p>";</script><!-- <p>no</p> -->
        <p title="a > b">One\n <b>bo</b>ld&nbsp;word<br>&lt;i&gt; 1 < 2<p class=ad>Buy<p>Two <button>Like</button>
        <ul><li class="promo">Offer<li>Three</ul><div hidden>Secret</div><form><label>Name</label></form>
        <section id="comments"><article><p>First!</p></article></section></main><aside>More</aside></div>
        <footer>Bye</footer></form>"""
    pages = [("http://a.test/", page), ("http://b.test/", None), ("http://c.test/", "")]
    assert collect_main_text(spark, pages, "text") == [
        "A & B One bold word <i> 1 < 2 Two Three",
        "",
        "",
    ]


# The malformed pages are synthetic.
@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<![",
        "<div>",
        "</div>",
        "<script>",
        "&#9",
        "9",
        "<p =x",
    ],
)
def test_parses_malformed_html_in_linear_time(piece):
    assert extract_text_lines("Start<p>&#" + piece * 50_000)[0][0] == "Start"


def test_every_article_is_extracted_exactly(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = (
        run_main_text_extraction(spark, data_dir)
        .join(Extract(spark, data_dir).read("pages"), "page_id", "full")
        .collect()
    )
    for page in pages:
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        assert page.text == " ".join(html.unescape(article).split())
        assert page.n_chars == len(page.text)
