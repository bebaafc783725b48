"""Tests for main text extraction. Pages and URLs are synthetic; some are deliberately malformed."""

import re
from html import unescape

import pytest

from skytally.llm import queries
from skytally.llm.html_tree import Page
from skytally.llm.main_text import extract_dedup_text
from skytally.llm.site_templates import extract_main_text
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_page_texts(spark, pages):
    rows = [(n, f"https://{host}/{n}", html) for n, (host, html) in enumerate(pages)]
    extracted_df = extract_main_text(table(spark, PAGES_SCHEMA, rows))
    return [text for _, text in collect_sorted_rows(extracted_df, "page_id", "text")]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p>&amp;lt; &#233;&eacute;&nbsp;x",
            "a bc d e\n\n&lt; éé x",
        ),
        (
            '<script>w("</p>")</script><style>p{}</style><!-- <p>no --><P title="a>b">ok',
            "ok",
        ),
        ("<title>t</title>1 < 2<ul><li>a<li>b</ul>c<hr>d", "1 < 2\n\na\n\nb\n\nc\n\nd"),
        (
            "<header>site</header><article><header><h1>H</h1></header>a<footer>f",
            "H\n\na",
        ),
        (
            '<main>a<div class="ad-slot">x</div><form>x</form><aside>x</aside></main><p>x',
            "a",
        ),
        (
            f'<article>a</article><div id="comments"><article>{"long " * 50}</article></div>',
            "a",
        ),
        (
            '<div class="has-sidebar shadow">a</div><div hidden>x</div><p role=banner>x',
            "a",
        ),
        (
            "<form><h1>Title</h1><p>All in a form</p><nav>x</nav></form>",
            "Title\n\nAll in a form",
        ),
        (
            '<div><a href="/">Home</a></div><div><p>Article<p><a href=/>link</a>',
            "Article\n\nlink",
        ),
        ("<p>cut</div></span> off<a href='x", "cut off"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_dedup_text(Page(html)) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", '<p x="', "</p>", "<svg>", "<"]
)
def test_parses_pathological_markup_in_single_pass(piece):
    assert extract_dedup_text(Page("<p>text</p>" + piece * 100_000)).startswith("text")


def test_removes_unmarked_boilerplate_only_on_hosts_where_it_repeats(spark):
    def make_page(n):
        return f"<div id=x{n}><p>Welcome</div><div><p>{generate_text(n, 20)}</p></div><div>Imprint</div>"

    actual = extract_page_texts(
        spark, [("a.test", make_page(n)) for n in range(3)] + [("b.test", make_page(3))]
    )
    assert actual == [
        *[generate_text(n, 20) for n in range(3)],
        f"Welcome\n\n{generate_text(3, 20)}\n\nImprint",
    ]


def test_removes_article_blocks_only_when_on_nearly_every_page(spark):
    bodies = [[generate_text(n, 20), *["A shared quote"] * (n < 6)] for n in range(10)]
    pages = [
        ("a.test", f"<article><p>{'<p>'.join(body)}<p>Follow us</article>")
        for body in bodies
    ]
    assert extract_page_texts(spark, pages) == ["\n\n".join(body) for body in bodies]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    pages = [
        ("a.test", f"<nav>{n}</nav><article><p>Same</p></article>") for n in range(8)
    ]
    assert extract_page_texts(spark, pages) == ["Same"] * 8


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (None, None, "<p>a"),
        (1, "::", None),
        (2, "", ""),
        *[(3, "//a.test", "b")] * 2,
    ]
    pages_df = table(spark, PAGES_SCHEMA, [*rows, (4, "http://a.test", long_text)])
    pages_df = with_conflicting_columns(pages_df).selectExpr("*", "'replaced' AS text")
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "host"
    ) == [
        (page_id, text, "mine")
        for page_id, text in [
            (None, "a"),
            (1, ""),
            (2, ""),
            (3, "b"),
            (3, "b"),
            (4, long_text),
        ]
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_returns_exact_article_text(spark, sample_dir):
    def extract_article_text(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        blocks = [
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        ]
        return "\n\n".join(filter(None, blocks))

    pages = collect_sorted_rows(queries.read_table(spark, sample_dir, "pages"))
    actual = collect_sorted_rows(queries.page_texts(spark, sample_dir))
    assert [row[:3] for row in actual] == [
        (n, url, extract_article_text(html)) for n, url, html in pages
    ]
    assert all(row[3] == len(row[2]) for row in actual) and any(
        row[4] for row in actual
    )
