"""Test main-text extraction on small synthetic HTML pages."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seismark.llm.extraction import (
    extract_main_text,
    extract_page_text,
    find_site_templates,
)
from seismark.llm.markup import Page
from tests.support import make_df, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("", ""),
        ("just  text", "just text"),
        (
            "<title>T</title><style>p{}</style><script>var t='</p>'</script><p>a<!-- <p>b --> c",
            "a c",
        ),
        (
            "<nav>menu</nav><div class=ad>buy</div><article><h1>T</h1><p><b>a<br><p>b</p></article><footer>f",
            "T\na\nb",
        ),
        (
            "<article><p>a&amp;b &lt;p&gt; &#233;&#xE9;&eacute;\n\t&nbsp;x<i>y</i>z 1 < 2",
            "a&b <p> ééé xyz 1 < 2",
        ),
        (
            "<header>site</header><article><header><h1>T</h1></header>a<aside>s</aside>b<form>f</form>",
            "T\na\nb",
        ),
        (
            "<article>short</article><section id=comments><article>a much longer remark</article></section>",
            "short",
        ),
        (
            '<form><div class="page sidebar-left"><main><p title="a>b">text</main></div></form>',
            "text",
        ),
        (
            "<main><ul><li><a>Home</a><li><a>News</a></ul><ul><li>one<li>two</ul><p hidden>no<p>yes",
            "one\ntwo\nyes",
        ),
        ('<article></article><div class="cookieNotice">cookies</div><p>stray', ""),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table></div></span><p>a<p>a",
            "a\nb\nc\na\na",
        ),
        ("<p>kept<script>never closed", "kept"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(13),
)
def test_extracts_text_from_single_page(source, expected):
    assert extract_page_text(source) == expected


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ('<article class="post comments-open"><p>Story</article>', "Story"),
        ("<main><p>Story</p><article>Teaser</article></main>", "Story\nTeaser"),
        (
            "<div><h1>Title</h1><p>A whole story</div><article>Teaser</article>",
            "Title\nA whole story\nTeaser",
        ),
        (
            "<article><h1>Title</h1></article><div><p>A long unmarked remark</div>",
            "Title",
        ),
        ("<main><article>Part</article><article>Part</article></main>", "Part\nPart"),
        (
            "<article>One</article><div>between</div><article>Two, longer</article>",
            "One\nTwo, longer",
        ),
        ("<main><h1>Title</h1><article>Story</article></main>", "Title\nStory"),
        ("<main><header><h1>Title</h1></header><p>Story</main>", "Title\nStory"),
        ("<h1>Title</h1><div>by</div><article>Story</article>", "Title\nStory"),
        ("<h1>Site</h1><article><h1>Title</h1></article>", "Title"),
        (
            '<article><section id="related-work">A</section><h2 id="social-impact">B</h2><div id=cookies>C',
            "A\nB\nC",
        ),
        (
            '<p>closed at <span class="share-price">41.20</span> <b class=notice>today</b>',
            "closed at 41.20 today",
        ),
        (
            '<div class="content-sidebar-wrap"><h2>Title</h2><p>Story</div>',
            "Title\nStory",
        ),
        (
            '<div class="sidebar-right"><h2>Title</h2><p>Story</div><div class=sidebar>More</div>',
            "Title\nStory",
        ),
        (
            '<article>A<div class="share-buttons">x</div><p class="google-ad">y<ol class="comment-list"><li>z',
            "A",
        ),
        (
            '<article>A</article><article class="comment"><h3>Reader</h3>a long remark</article>',
            "A",
        ),
        ("<ul><li class=ad>" + "<b>" * 500 + "buy<li>real</ul>", "real"),
    ],
    ids=range(17),
)
def test_preserves_article_text_in_common_markup(source, expected):
    assert extract_page_text(source) == expected


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_page_text("<div>" * 20_000 + "deep" + "</span>" * 20_000) == "deep"
    assert (
        extract_page_text("<article>" + "<p>word</p>" * 20_000).count("word") == 20_000
    )
    assert extract_page_text("<article>" + "<h1>word" * 20_000).count("word") == 20_000


def test_removes_boilerplate_subtrees_per_host(spark):
    def make_div_page(i):
        return f"<div><p>Welcome to our shop</p></div><div><p>Story {i}</p></div><div>Open daily</div>"

    def make_article_page(i):
        return f"<article><p>Story {i}</p><p>A common saying</p><div><b>Follow us</b></div></article>"

    rows = [
        (f"https://{'A.example' if i % 2 else 'a.example:80'}/{i}", make_div_page(i))
        for i in range(6)
    ]
    rows += [(f"http://b.example/{i}", make_article_page(i)) for i in range(6)]
    rows += [("http://copies.example/", make_div_page(0))] * 6 + [
        (None, make_div_page(0)),
        ("http://a.example/none", None),
    ]
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        (
            {"page_id": i, "url": url, "html": html}
            for i, (url, html) in enumerate(rows)
        ),
    )
    extracted_df = extract_main_text(
        pages_df.withColumns(
            {name: F.lit("mine") for name in ("text", "_host", "host")}
        )
    )
    assert [text for _, text in collect_tuples(extracted_df, "page_id", "text")] == [
        *(f"Story {i}" for i in range(6)),
        *(f"Story {i}\nA common saying" for i in range(6)),
        *["Welcome to our shop\nStory 0\nOpen daily"] * 7,
        "",
    ]
    assert collect_tuples(extracted_df.select("_host", "host").distinct()) == [
        ("mine", "mine")
    ]


def test_template_counts_per_host_match_brute_force(spark, many_partitions):
    rng = random.Random(0)
    rows = []
    stories_by_host = defaultdict(set)
    stories_by_host_subtree = defaultdict(set)
    for story_id in range(300):
        host = rng.choices(["hot", "b", "c", "d"], [100, 20, 5, 1])[0]
        subtrees = [f"<div>Box {i}</div>" for i in range(12) if rng.random() < i / 12]
        rows += [
            {
                "url": f"http://{host}/",
                "html": f"{''.join(subtrees)}<article>{story_id}</article>",
            }
        ] * rng.randint(1, 2)
        stories_by_host[host].add(story_id)
        for subtree in subtrees:
            stories_by_host_subtree[host, subtree].add(story_id)
    assert collect_tuples(
        find_site_templates(make_df(spark, PAGE_SCHEMA, rows), 4, 0.9, 0.4),
        "host",
        "subtree",
        "pages",
    ) == sorted(
        (host, Page(subtree).elements[1].digest | 1, len(story_ids))
        for (host, subtree), story_ids in stories_by_host_subtree.items()
        if len(story_ids) >= max(4, 0.4 * len(stories_by_host[host]))
    )


def test_subtree_frequency_alone_extracts_main_text_across_layouts(spark):
    def make_page(i):
        quote = "<p>A quoted line</p>" * (i % 10 == 0)
        return f"<div>Section {i % 30}</div><div><p>Story {i}</p>{quote}</div><p>Open daily</p>"

    rows = ({"page_id": i, "url": "//site/", "html": make_page(i)} for i in range(150))
    assert collect_tuples(
        extract_main_text(make_df(spark, PAGE_SCHEMA, rows), trust_markup=False),
        "page_id",
        "text",
    ) == [(i, f"Story {i}" + "\nA quoted line" * (i % 10 == 0)) for i in range(150)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(extract_main_text(make_df(spark, PAGE_SCHEMA, [])), "text") == []
    )
