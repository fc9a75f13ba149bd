"""Tests for main text extraction. All pages and hosts are synthetic."""

import html
import random
import re

import pytest

from playtally.llm import jobs
from playtally.llm.extraction import learn_host_paths, with_main_text
from playtally.llm.layout import Layout
from playtally.llm.markup import parse_page
from tests.llm.corpus import to_sorted_tuples, prose, with_conflicting_columns

MENU_HTML = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About</a></ul>"
)
ARTICLE_HTML = "<p>The first paragraph of the story runs on for a while.</p><p>So does the second.</p>"
ARTICLE_TEXT = "Title\n\nThe first paragraph of the story runs on for a while.\n\nSo does the second."
COMMENT_HTML = "<p>" + "A reader has a great deal to say. " * 20 + "</p>"


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("<p> a\n\t b&nbsp;&amp;&#x41;&eacute; <p>c", ["a b &Aé", "c"]),
        ("<p>un<b>bro</b>ken<br>line<br> <br>next", ["unbroken line", "next"]),
        (
            '<script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<p>1 < 2 &lt;b&gt;</p>tail<div>in</div>out",
            ["1 < 2 <b>", "tail", "in", "out"],
        ),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>",
            ["a", "b", "c", "d", "e"],
        ),
        ('<p hidden>a<p style="display: none">b<p><svg/>c<button>d</button>', ["c"]),
        ("<b><p>a</b>b</p></div><h2>c</h3>d<script>never closed", ["ab", "c", "d"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(8),
)
def test_parse_page_handles_markup_edge_cases(source, blocks):
    assert [block.text for block in parse_page(source).blocks] == blocks


@pytest.mark.parametrize(
    "unit", ["<div>", "<a ", "<!--", '<p x="', "</i><b>", "<header><h1>"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    assert (
        Layout(
            f"<article><h1>Title</h1>{ARTICLE_HTML}</article>" + unit * 30_000
        ).article({}, ())
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "source",
    [
        f"<header><h1>Site</h1>{MENU_HTML}</header><article><h1>Title</h1>{ARTICLE_HTML}</article><footer>{COMMENT_HTML}</footer>",
        f"<main><article><header><h1>Title</h1><p>By A. Writer</header>{ARTICLE_HTML}<aside>{COMMENT_HTML}</aside></article>",
        f"<div class=post><h1>Title</h1><div class=entry-content>{ARTICLE_HTML}</div></div><div id=commentlist>{COMMENT_HTML}",
        f"<form><div class=content-sidebar-wrap><div><h1>Title</h1>{ARTICLE_HTML}</div><div class=sideBar>Ad</div></div>",
        f"<div class=cookie-notice>{COMMENT_HTML}</div><div class='post tag-ads'><h1>Title</h1>{ARTICLE_HTML}{MENU_HTML}</div>",
        f"<table><tr><td>{MENU_HTML}<td><h1>Title</h1>{ARTICLE_HTML}<form><p>Sign up</form><span class=ad>Buy</span></table>",
        f"<h1>Title</h1>{ARTICLE_HTML}",
    ],
    ids=range(7),
)
def test_extracts_article_from_common_layouts_without_host_paths(source):
    assert Layout(source).article({}, ()) == ARTICLE_TEXT


def test_host_paths_override_page_heuristics_and_remove_boilerplate(spark):
    rng = random.Random(11)
    articles = [prose(rng, 4 if i == 0 else 80) for i in range(8)]
    sources = [
        f'<div class="x{i}"><p>{article}</p><div class=k>Visit our shop</div><p>End.</p></div>'
        f"<div class=y><p>{prose(rng, 300 if i == 0 else 9)}</p></div>"
        for i, article in enumerate(articles)
    ]
    assert articles[0] not in Layout(sources[0]).article({}, ())
    rows = [
        (i, f"https://user@Blog.example.com:80/{i}", source)
        for i, source in enumerate(sources)
    ]
    host_paths_df = learn_host_paths(create_pages_df(spark, rows + rows[:1] * 20))
    assert to_sorted_tuples(host_paths_df) == [
        ("blog.example.com", {"body>div.x*": 700}, ["body>div.x*>div.k"])
    ]
    actual = (
        with_main_text(create_pages_df(spark, rows), host_paths_df)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        f"{article}\n\nEnd." for article in articles
    ]


def test_handles_host_with_two_layouts_sharing_a_path(spark):
    rng = random.Random(14)
    articles = [prose(rng, 60) for _ in range(9)]
    layouts = ["<div><p>{0}</p></div>"] * 6 + [
        "<div><p>{1}</p></div><article><p>{0}</p></article>"
    ] * 3
    rows = [
        (i, "http://a.example/", layouts[i].format(article, prose(rng, 5)))
        for i, article in enumerate(articles)
    ]
    assert [
        row.text
        for row in with_main_text(create_pages_df(spark, rows))
        .orderBy("page_id")
        .collect()
    ] == articles


def test_handles_edge_case_rows(spark):
    page = f"<article><h1>Title</h1>{ARTICLE_HTML}</article>"
    long_text = prose(random.Random(12), 100_000)
    cases = [
        ((1, None, page), ARTICLE_TEXT),
        ((None, "not a url", "plain text"), "plain text"),
        *[((2, "http://a.example/", page), ARTICLE_TEXT)] * 2,
        ((3, "http://a.example/", None), ""),
        (
            (
                4,
                "http://a.example/",
                f"<nav>{MENU_HTML}</nav><footer>{COMMENT_HTML}</footer>",
            ),
            "",
        ),
        ((5, "http://a.example/", f"<div><p>{long_text}"), long_text),
    ]
    actual_df = with_main_text(
        with_conflicting_columns(create_pages_df(spark, [row for row, _ in cases]))
    ).select("page_id", "text", "host")
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        (row[0], text, "mine") for row, text in cases
    )
    assert with_main_text(create_pages_df(spark, [])).collect() == []


def test_page_texts_job_extracts_sample_articles(spark, large_dir):
    expected = []
    for page_id, url, source in jobs.read_corpus(spark, large_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1|b|br)>",
            re.search("<article>(.*)</article>", source, re.DOTALL)[1],
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert to_sorted_tuples(jobs.page_texts(spark, large_dir)) == to_sorted_tuples(
        expected
    )
