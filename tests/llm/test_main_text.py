"""Tests for main text extraction from web pages."""

import html
import re
import time

import pytest

from clubstats.llm import jobs
from clubstats.llm.main_text import extract_article_text, page_text, find_top_paths
from tests.llm.support import pages, generate_text, with_conflicting_columns
from tests.support.tables import assert_same_rows, read_table, tuples

FULL_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p > b {}</style></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><div id="cookieNotice">We use cookies.</div>
<form><div class="content-sidebar-wrap"><ul class=menu><li><a href="/">Home</a></ul>
<article class="post tag-social"><header><h1 id="related-work">Fish &amp; chips</h1><span>By the staff</span></header>
<p>One <a href="/x" title="a > b">linked</a>&nbsp;word,<br>and <b>bo</b>ld.<script>let end = "</p>";</script>
<div class="ad-slot">Buy now</div><!-- <p>hidden --><p hidden>Unseen</p><ul><li>First<li>Second &#x1F600;</ul>
<table><tr><td>a<td>b<tr><td>c</table><form><p>Subscribe<button>Go</button></form>
<section id="comments"><article><p>A long and angry comment that goes on and on and on.</p></article></section>
<p>1 < 2 &lt;b&gt;</article><aside>Elsewhere</aside></div></form><footer>&copy; Site</footer>"""


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            FULL_PAGE,
            "Fish & chips\nOne linked word,\nand bold.\nFirst\nSecond 😀\na\nb\nc\n1 < 2 <b>",
        ),
        ("just   text", "just text"),
        ("<nav>Menu</nav><footer>End</footer>", ""),
        (
            "<DIV><H1>Title</H1><DIV><P>A far longer body.</DIV></DIV></span></div><div>x",
            "Title\nA far longer body.",
        ),
        (
            "<div><section>One part.</section><section>Two parts.</section></div>",
            "One part.\nTwo parts.",
        ),
        (
            "<div><a href=1>A long row of links that lead elsewhere</a></div><div>Short.</div>",
            "Short.",
        ),
        (
            "<ul><li><a>A</a><li><a>B</a> | <a>C</a></ul><h1><a>Title</a></h1><p>See<p><a>this</a>",
            "Title\nSee\nthis",
        ),
        (
            "<div><div><h1>Title</h1><p>The story.</div><div>As much chatter.</div></div>",
            "Title\nThe story.",
        ),
        (
            "<div class=post><div class=post-header><h1>Title</h1>Monday</div><p>The story.",
            "Title\nThe story.",
        ),
        ("<p>Kept<script>never closed <p>lost", "Kept"),
        ('<p>Cut off <a href="', "Cut off"),
    ],
)
def test_extracts_text_from_single_page(page, expected):
    assert page_text(page, {}) == expected


ARTICLE_TEXT = "A sentence of the story. " * 9 + "The end."
ARTICLE_HTML = f"<h1>Title</h1><p>{ARTICLE_TEXT}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="site social-enabled"><article class="post comments-closed">{ARTICLE_HTML}</article></div>',
        f'<form><div class="content-sidebar-wrap"><div>{ARTICLE_HTML}</div><div class="sidebar"><p>{ARTICLE_TEXT * 2}</div></form>',
        f'<div><div class="entry-header"><h1>Title</h1>Monday</div><p>{ARTICLE_TEXT}</p></div>',
        f'<head><script src="a.js"/></head><article>{ARTICLE_HTML}</article>',
        f'<article>{ARTICLE_HTML}<i aria-hidden="true">arrow</i><small class="ad">Buy</small><b hidden>x</b></article>',
        f"<main><div>{ARTICLE_HTML}</div><section><h2>3 Comments</h2><article><p>{ARTICLE_TEXT * 3}</article></section></main>",
        f"<article>{ARTICLE_HTML}<h3>Leave a reply</h3><p>Well said.</p></article>",
        f'<div class="sidebar"><h1>About us</h1><p>{ARTICLE_TEXT * 2}</p></div><div>{ARTICLE_HTML}</div>',
    ],
    ids=[
        "state classes",
        "wrappers",
        "header",
        "empty script",
        "hidden inline",
        "comments",
        "replies",
        "sidebar",
    ],
)
def test_extracts_article_from_surrounding_boilerplate(page):
    assert page_text(page, {}) == f"Title\n{ARTICLE_TEXT}"


def test_ignores_forms_and_keeps_article_sections_about_comments():
    assert page_text("<form><h1>Sign in</h1><p>Enter your name.</p></form>", {}) == ""
    assert (
        page_text(f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>Use #.", {})
        == f"Title\n{ARTICLE_TEXT}\nComments\nUse #."
    )


def test_comment_count_above_body_does_not_truncate_article():
    page = f"<div><p>{ARTICLE_TEXT}</div><article><h1>Title</h1><p>By the staff<h4>3 comments</h4><p>{ARTICLE_TEXT}"
    assert page_text(page, {}) == f"Title\nBy the staff\n3 comments\n{ARTICLE_TEXT}"


def test_parses_deeply_nested_and_malformed_html_in_linear_time():
    start_time = time.perf_counter()
    for prefix in (
        "<div>",
        "<span>",
        "<p><b>",
        "</p></div>",
        "<li><span>",
        "<a href='x'>",
        "<!-- -->",
    ):
        assert page_text(prefix * 50_000 + "</a><article>The end.", {}) == "The end."
    for malformed in (
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<script ",
        "<",
        "<form><h1>a</h1><p>b",
    ):
        page_text(malformed * 50_000, {})
    assert time.perf_counter() - start_time < 60


def test_script_end_tag_is_matched_exactly_in_linear_time():
    assert page_text("<script>a = '</scripts>'; b</script ><p>Story.", {}) == "Story."
    start_time = time.perf_counter()
    assert page_text("<p>Story.<script>" + "</script" * 100_000, {}) == "Story."
    assert page_text("<p>Story.<script>" + "</script " * 100_000, {}) == "Story."
    assert time.perf_counter() - start_time < 10


def test_decodes_numeric_character_references_of_any_length():
    zeros, nines = "0" * 5000, "9" * 5000
    assert (
        page_text(f"<p>&#{zeros}65; &#{nines}; &#{zeros}; &#x{zeros}42;", {})
        == "A \ufffd \ufffd B"
    )


def _make_page(page_id: int, article: str, boilerplate: str) -> str:
    return f'<div class="wide s{page_id}"><p>{article}</p></div><div class="below"><p>{boilerplate}</p></div>'


def test_per_host_path_voting_excludes_long_unmarked_boilerplate(spark):
    articles = [
        " ".join(generate_text(n, 200 if n < 4 else 5).split()) for n in range(5)
    ]
    urls = [f"https://{'www.' * (n % 2)}A.test/{n}" for n in range(5)]
    rows = [
        (n, urls[n], _make_page(n, article, generate_text(n + 9, 30)))
        for n, article in enumerate(articles)
    ]
    # Duplicates of the page with the short article count as a single vote.
    rows += [rows[4]] * 9
    rows.append((8, "https://a.test/other", "<main>Another template.</main>"))
    rows.append((9, "https://b.test/", _make_page(9, "Hi", "Long " * 9)))
    pages_df = pages(spark, rows)
    expected = [
        *enumerate(articles),
        *[(4, articles[4])] * 9,
        (8, "Another template."),
        (9, ("Long " * 9).strip()),
    ]
    assert_same_rows(extract_article_text(pages_df).select("page_id", "text"), expected)
    assert page_text(rows[4][2], {}) != articles[4]
    assert {"path": "body > div.s.wide", "votes": 4} in dict(
        tuples(find_top_paths(pages_df))
    )["a.test"]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(generate_text(1, 200_000).split())
    cases = [
        (1, None, None, ""),
        (None, "", "", ""),
        (2, "no url", "<p>a", "a"),
        (2, "//x", f"<p>{long_text}", long_text),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, cases), "text host winners path ballot"
    )
    extracted = extract_article_text(pages_df)
    assert extracted.columns == pages_df.columns
    assert_same_rows(extracted.select("page_id", "url", "html", "text"), cases)
    assert extract_article_text(pages(spark, [])).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def reference_article_text(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    expected = [
        (
            row["page_id"],
            row["url"],
            text := reference_article_text(row["html"]),
            len(text),
        )
        for row in read_table(sample_dir, "pages")
    ]
    assert_same_rows(jobs.extract_main_text(spark, sample_dir), expected)
