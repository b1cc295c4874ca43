"""Tests for main-text extraction on hand-written HTML. All pages and their text are synthetic."""

import time
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteladder.llm.html_blocks import FEATURES, Page
from quoteladder.llm.main_text import (
    extract_main_text,
    fit_block_tree,
    extract_text_blocks,
)
from quoteladder.llm.page_layouts import generate_example_blocks
from tests.building import create_df
from tests.llm.corpora import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, html string"
FIRST, SECOND, ASIDE = (
    prose(Random(seed), count) for seed, count in [(1, 70), (2, 90), (3, 30)]
)
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>All news</a></ul>"
BODY_HTML = f"<h1>The title</h1><p>{FIRST}</p><h2>Next</h2><p>Yes.</p><p>{SECOND}</p>"
ARTICLE_TEXT = f"The title {FIRST} Next Yes. {SECOND}"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><p>{ASIDE}</p></header><nav>{MENU_HTML}</nav>
        <main><article>{BODY_HTML}
        <aside>{ASIDE}</aside><footer>{ASIDE}</footer></article><section id=comments><article>
        <p>{FIRST} {SECOND} {ASIDE}</article></section></main><form><p>{ASIDE}</p></form>""",
    "named": f"""<body class=has-sidebar><div class=cookieBar>{ASIDE}</div><div id=menu>{MENU_HTML}</div>
        <div class="entry-content">{BODY_HTML}<div class="share-tools">{ASIDE}</div></div>
        <div role=complementary><p>{FIRST}</p></div><div id=footer>{ASIDE}</div>""",
    "bare": f"""<div>{MENU_HTML}</div><div>{ASIDE}</div><div class=x1>{BODY_HTML}</div>
        <div><div><a href=u>Kim</a>
        <p>{ASIDE}</p></div><div><a href=v>Lee</a><p>{ASIDE}</p></div></div><div>© Site</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<td>Sale ends soon
        <tr><td>All rights reserved</table>""",
    "wrapped": f"""<form><div class=with-sidebar>{MENU_HTML}<div>{BODY_HTML}</div>
        <aside>{ASIDE}</aside></div></form>""",
    "bare comments": f"""<main><article>{BODY_HTML}</article>
        <div><h3>Replies</h3><p>{FIRST}</p></div></main>""",
    "long comments": f"<div>{BODY_HTML}</div><div>{f'<p>{FIRST}</p>' * 9}</div>",
    "split": f"""{MENU_HTML}<div><h1>The title</h1><div><p>{FIRST}</p></div><div><h2>Next</h2><p>Yes.</p>
        <p>{SECOND}</p></div></div><div>{ASIDE}</div>""",
    "div paragraphs": f"{MENU_HTML}<div>{BODY_HTML.replace('p>', 'div>')}</div><div>{ASIDE}</div>",
    "topic classes": f"""<div class='post tag-social category-ads'>{BODY_HTML}</div>
        <aside>{FIRST} {SECOND} {ASIDE}</aside>""",
    "long sidebar": f"""<div class='page has-sidebar'><article>{BODY_HTML}</article>
        <aside>{ASIDE}</aside></div><footer>{FIRST} {SECOND} {FIRST}</footer>""",
    "commentary": f"<div class=commentary>{BODY_HTML}</div><aside>{FIRST} {SECOND} {ASIDE}</aside>",
    "parted by an advert": f"""{MENU_HTML}<div class=story><h1>The title</h1><p>{FIRST}</p></div>
        <div class=ad>{ASIDE}</div><div class=story><h2>Next</h2><p>Yes.<p>{SECOND}</div>""",
    "comments within": f"""<article>{BODY_HTML}<section><h3>2 Comments</h3>
        <article><p>{ASIDE}</article><article><p>{ASIDE}</article></section></article>""",
    "linked": f"""{MENU_HTML}<article><h1><a href=/p>The title</a></h1><p>{FIRST}</p>
        <h2 id=related-work><a href=#r>Next</a></h2><p><a href=/y>Yes</a>.<p>{SECOND}</article>""",
}


@pytest.fixture(scope="module")
def tree():
    return fit_block_tree()


def predict_main_text(tree, markup):
    page = Page(markup)
    return " ".join(
        block.text
        for block, is_content in zip(page.blocks, tree.predict(page.features()))
        if is_content
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(tree, layout):
    assert predict_main_text(tree, LAYOUTS[layout]) == ARTICLE_TEXT


def test_empty_article_does_not_fall_back_to_boilerplate(tree):
    assert (
        predict_main_text(
            tree, f"{MENU_HTML}<div>{ASIDE}</div><article><p></p></article>"
        )
        == ""
    )
    assert (
        predict_main_text(tree, f"{MENU_HTML}<div>{BODY_HTML}</div><article></article>")
        == ARTICLE_TEXT
    )


def test_block_classifier_is_accurate_on_held_out_pages(tree):
    features, labels = generate_example_blocks(pages=200, seed=1)
    assert (tree.predict(features) == labels).mean() > 0.98


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>un<b>broken</B> \n\t word<br>next<hr>last",
            ["unbroken word next", "last"],
        ),
        (
            "&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;a < b & c",
            ["<b> &amp; ééé a < b & c"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</script><STYLE>p{}</style>a<!-- <p>c -->b",
            ["ab"],
        ),
        (
            "<p title='a > b' data-x=\"<i>\">text</p></div></span>more<p",
            ["text", "more"],
        ),
        ("<div hidden>a</div><p style='display: none'>b<p>c<button>d</button>", ["c"]),
        (
            "a <span hidden>b <span>c</span> d</span>e<span class=advert>f</span>",
            ["a e", "f"],
        ),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", ["\ufffd A"]),
        ("<p>a<div style='visibility: hidden'>b</div>", ["a"]),
        ("<svg/>kept<script>never closed", ["kept"]),
    ],
)
def test_strips_markup_and_decodes_html_entities_once(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_features_include_word_count_and_link_density_of_block_and_neighbours():
    features = Page(
        "<p>one <a href=x>two</a><p>a b c<div><a href=y>open</div>end"
    ).features()
    assert features[:, :6].tolist() == [
        [2, 0.5, 0, 0, 3, 0],
        [3, 0, 2, 0.5, 1, 1],
        [1, 1, 3, 0, 1, 0],
        [1, 0, 1, 1, 0, 0],
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/=\"' &;#!-x",
                "<p>",
                "</p>",
                "<a href>",
                "</a>",
                "<li>",
                "</div>",
                "<nav>",
            ]
        )
    )
)
def test_arbitrary_markup_yields_one_feature_row_per_block(fragments):
    page = Page("".join(fragments))
    assert page.features().shape == (len(page.blocks), len(FEATURES))


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<div>x", "</p>", "<p a='", "<!--", "&", "<ul><li>x", '<b x="1" '],
)
def test_pathological_markup_takes_linear_time(tree, unit):
    start_time = time.process_time()
    predict_main_text(tree, unit * 30_000)
    assert time.process_time() - start_time < 5


def test_edge_case_pages_each_yield_one_complete_text(spark, tree):
    long_html = f"<article>{f'<p>{FIRST}</p>' * 3000}</article>"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU_HTML}</nav>"),
        *[(None, LAYOUTS["named"])] * 2,
        (4, long_html),
        (5, "Plain."),
    ]
    pages = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)).withColumn(
        "text", F.lit(0)
    )
    extracted_df = extract_main_text(pages, tree)
    assert extracted_df.columns == pages.columns
    assert [row.text for row in extracted_df.collect()] == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        " ".join([FIRST] * 3000),
        "Plain.",
    ]
    assert extract_main_text(pages.limit(0), tree).collect() == []


def test_fits_tree_on_custom_labelled_blocks(spark):
    pages = create_df(spark, PAGES_SCHEMA, enumerate([None, *[LAYOUTS["named"]] * 10]))
    labelled_df = extract_text_blocks(pages).withColumn(
        "label", F.col("text").isin("Home", "All news")
    )
    menus_df = extract_main_text(pages, fit_block_tree(labelled_df))
    assert {row.text for row in menus_df.collect()} == {"", "Home All news"}
    assert (
        predict_main_text(fit_block_tree(labelled_df.limit(0)), MENU_HTML)
        == "Home All news"
    )
