"""Tests for main text extraction on hand-written, sample and held-out synthetic pages."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_contains, avg, col, explode, split

from tests.helpers import read_table_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    generate_text,
    with_conflicting_columns,
)
from titlemill.llm.html_blocks import FEATURES, text_blocks
from titlemill.llm.html_examples import generate_example_pages
from titlemill.llm.html_extraction import MainTextExtractor, extract_blocks

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
COMMENT = generate_text(3, 160)
MENU_HTML = (
    '<a href="/">Home</a> <a href="/news">News</a> <a href="/about">About us</a>'
)
ARTICLE_HTML = (
    f"<h1>Tides &amp; moons</h1><p>{FIRST}</p><h2>Why</h2><p>{SECOND}</p><p>So.</p>"
)
EXPECTED_MAIN_TEXT = f"Tides & moons\n{FIRST}\nWhy\n{SECOND}\nSo."

# Synthetic pages that wrap the same article in different layouts, with synthetic reader comments.
LAYOUTS = {
    "tags": f"""<head><title>Tides</title><style>p {{}}</style><script>a = "</p>"</script></head>
        <header><h1>The Daily Example</h1></header><nav>{MENU_HTML}</nav>
        <main><article>{ARTICLE_HTML}<footer>Filed under science</footer></article>
        <section id="comments"><article><p>{COMMENT}</p></article></section></main>
        <aside><p>{generate_text(4, 90)}</p></aside><footer>&copy; 2020 all rights reserved</footer>""",
    "names": f"""<body class="has-sidebar"><div class="page with-sidebar">
        <div class="cookieBanner">We use cookies to make this site work better for you.</div>
        <div id="header">The Daily Example</div><div class="top-menu">{MENU_HTML}</div>
        <div class="post-body">{ARTICLE_HTML}<div class="ad-slot">Buy two, get one free</div></div>
        <div class="comment"><div class="content">{COMMENT}</div></div></div>""",
    "unmarked": f"""<div class="a1">{MENU_HTML}</div><div class="x9">{ARTICLE_HTML}</div>
        <div class="b2"><ul><li><a href=1>One more story</a><li><a href=2>And another</a></ul></div>
        <div class="z">Example Press, 1 Example Street</div>""",
    "long unmarked comments": f"""<main><article>{ARTICLE_HTML}</article>
        <section><h2>Your say</h2><p>{COMMENT}</p><p>{COMMENT}</p></section></main>""",
    "long unmarked notice": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{COMMENT}</p></div>",
    "table": f"""<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><a href=1>Archive</a>
        <tr><td>Example Press</table>""",
    "one form": f"""<form><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}</article></form>
        <form><label>Sign up to get our letter every week</label><button>Go</button></form>""",
    "own header": f"""<nav>{MENU_HTML}</nav><article><header><h1>Tides &amp; moons</h1></header>
        {ARTICLE_HTML.partition("</h1>")[2]}<p hidden>unseen<p style="display: none">unseen</article>""",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.fit(generate_example_pages(spark))


def extract_texts(spark, extractor, pages):
    df = spark.createDataFrame([(page,) for page in pages], "html string").coalesce(1)
    return [row.text for row in extractor.extract(df).collect()]


def get_block_texts(page):
    return [block[0] for block in text_blocks(page)]


def test_extracts_same_article_from_all_layouts(spark, extractor):
    actual = dict(zip(LAYOUTS, extract_texts(spark, extractor, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, EXPECTED_MAIN_TEXT)


def test_extracts_exact_article_text_from_sample_pages(spark, extractor, medium_dir):
    pages = [row["html"] for row in read_table_rows(medium_dir, "pages")]
    for page, text in zip(pages, extract_texts(spark, extractor, pages), strict=True):
        parts = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        assert text == "\n".join(filter(None, blocks))


def test_classifier_accuracy_on_held_out_blocks(spark, extractor):
    pages = generate_example_pages(spark, range(1000, 1090))
    blocks = pages.select(
        "main_text", explode(extract_blocks(col("html"))).alias("block")
    )
    is_main_text = array_contains(split("main_text", "\n"), col("block.text"))
    is_correct = extractor.is_main(col("block")) == is_main_text
    assert blocks.agg(avg(is_correct.cast("int"))).first()[0] > 0.97


def test_decision_tree_uses_link_density_and_neighbour_features(extractor):
    used_features = {
        name
        for name, importance in zip(FEATURES, extractor.tree.featureImportances)
        if importance
    }
    assert "link_density" in used_features
    assert any(name.startswith(("previous_", "next_")) for name in used_features)


def test_handles_edge_case_pages(spark, extractor):
    long_text = generate_text(5, 200_000)
    pages = [
        None,
        "",
        "<p",
        f"<nav>{MENU_HTML}</nav>",
        ARTICLE_HTML,
        ARTICLE_HTML,
        f"<article><p>{long_text}",
    ]
    assert extract_texts(spark, extractor, pages) == [
        "",
        "",
        "",
        "",
        EXPECTED_MAIN_TEXT,
        EXPECTED_MAIN_TEXT,
        long_text,
    ]
    assert extract_texts(spark, extractor, []) == []


def test_replaces_text_and_preserves_other_columns(spark, extractor):
    pages = spark.createDataFrame(
        [(None, ARTICLE_HTML, "old")], "page_id long, html string, text string"
    )
    [row] = extractor.extract(with_conflicting_columns(pages)).collect()
    assert row == (
        None,
        ARTICLE_HTML,
        EXPECTED_MAIN_TEXT,
        *["extra"] * len(CONFLICTING_COLUMN_NAMES),
    )


def test_fit_raises_on_empty_training_data(spark):
    with pytest.raises(ValueError, match="no text"):
        MainTextExtractor.fit(generate_example_pages(spark, range(0)))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p> a\n\t b&nbsp;c </p><p> </p>", ["a b c"]),
        ("<p>un<b>bro</b>ken &lt;p&gt; &#233;&eacute; R&D", ["unbroken <p> éé R&D"]),
        ("<div>a<p>b</p>c</div>", ["a", "b", "c"]),
        ("a<br>b<br> <br>c", ["a b", "c"]),
        ("<P>a<!-- <p>b --><![if x]>c<SCRIPT>d</SCRIPT>", ["ac"]),
        ("a<select><option>b</select><noscript><p>c</p></noscript>", ["a"]),
        ("<p>a<span class=ad>b</span>", ["a"]),
        ("<p>a<a href='cut", ["a"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_splits_html_into_text_blocks(page, expected):
    assert get_block_texts(page) == expected


def test_block_includes_neighbour_features():
    _, middle, _ = text_blocks("<p><a>one</a><p>two <a>too</a><p>a b c")
    assert middle[:7] == ("two too", 2, 0.5, 1, 1.0, 3, 0.0)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- &# ; p a td li br script = ' x hidden".split()
        )
    )
)
def test_parses_arbitrary_markup(parts):
    assert all(get_block_texts("".join(parts)))
