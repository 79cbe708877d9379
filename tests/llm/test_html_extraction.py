"""Test main-text extraction on hand-written synthetic pages and check its held-out accuracy."""

import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from pyspark.sql.functions import lit

from licentia.llm.html_blocks import FEATURES, extract_blocks
from licentia.llm.html_extraction import extract_main_text, fit_block_tree, label_blocks
from licentia.llm.html_layouts import generate_labelled_pages
from licentia.llm.queries import page_texts
from tests.llm.corpus import prose, read_stored_rows, with_conflicting_columns
from tests.support import to_multiset, create_df

FIRST, SECOND, REMARK, BLURB = (
    " ".join(prose(seed, words).split()) for seed, words in enumerate([70, 45, 60, 25])
)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a>'
        for name in ("Home", "Local news", "About us")
    )
    + "</ul>"
)
STORY = f"""<h1>A title</h1><p>{FIRST}<h2>Next</h2><p>See <a href=/x>this</a> too.
    <ul><li>One<li>Two</ul><p>{SECOND}<p>End."""
MAIN_TEXT = "\n".join(
    ["A title", FIRST, "Next", "See this too.", "One", "Two", SECOND, "End."]
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>
        <section id=comments><article><p>{REMARK}</article></section></main><aside><p>{BLURB}</aside>
        <footer>{BLURB}</footer>""",
    "classes": f"""<body class="has-sidebar"><div class="cookie-notice"><p>{BLURB}</div><div id=topMenu>{LINKS}</div>
        <div class="entry-content">{STORY}<div class="advert">{BLURB}</div></div>
        <div class="comment-list"><div class="content"><p>{REMARK}<p>{REMARK}<p>{REMARK}</div></div>""",
    "unnamed": f"""<div class=a1>{LINKS}</div><div class=a2><div class=a3>{STORY}</div>
        <div class=a4><p>{BLURB}{LINKS}</div>
        </div><div class=a5>Made by us, 2020</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td><a href=/a>Imprint</a> | <a href=/b>Contact</a></table>",
    "wrapped": f"""<form><div class="with-sidebar"><nav>{LINKS}</nav><article>{STORY}
        <form><label>Your mail<input></label>
        <button>Send</button></form></article><div>{BLURB}</div></div></form>""",
    "sections": f"""<div>{LINKS}</div><div class="no-sidebar"><div><h1>A title</h1></div><div><div>{FIRST}</div></div>
        <div><h2>Next</h2><div>See <a href=/x>this</a> too.</div><ul><li>One<li>Two</ul><div>{SECOND}</div>
        <p>End.</div></div><div><div>{REMARK}</div><div>{REMARK}</div></div>""",
    "bare": STORY,
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(label_blocks(generate_labelled_pages(spark)))


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a &amp;lt; &eacute;&#x1F600; <b>b</b>c\n\t d<br>e",
            ["a &lt; é😀 bc d", "e"],
        ),
        (
            "<title>t</title><SCRIPT>x='</p>'</Script ><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<p title='a>b' data-x=\"<\">1 < 2<span hidden>no</span><svg/> > 0",
            ["1 < 2 > 0"],
        ),
        (
            "</div>one<div style='display: none'><p>no</div>two<a href='cut",
            ["one", "two"],
        ),
        ("<script>never closed<p>no", []),
        pytest.param(
            f"&#{'0' * 5_000}65;&#{'9' * 5_000};",
            ["A\ufffd"],
            id="very long references",
        ),
    ],
)
def test_extracts_text_blocks(html, blocks):
    assert extract_blocks(html)[0] == blocks


def test_block_features_include_adjacent_blocks():
    _, feature_rows = extract_blocks(
        "<p><a href=/>one two</a><p>abc <a href=/>d</a><p>x y z"
    )
    assert dict(zip(FEATURES[:6], feature_rows[1], strict=False)) == {
        "words": 2,
        "link_density": 0.25,
        "previous_words": 2,
        "previous_link_density": 1,
        "next_words": 3,
        "next_link_density": 0,
    }


@pytest.mark.parametrize(
    "fragment", ["<div>", "<b></i>", "<a x='", "<!--", "<", "<li><b>", "<a b=\"c' "]
)
def test_parses_long_malformed_html(fragment):
    assert extract_blocks("start<p>" + fragment * 30_000)[0][0] == "start"


def test_extracts_main_text_from_hand_written_layouts(spark, tree):
    pages_df = create_df(spark, "name string, html string", *LAYOUTS.items())
    pages_df = with_conflicting_columns(pages_df).withColumn("text", lit(1))
    extracted_df = extract_main_text(pages_df, tree)
    assert extracted_df.columns == pages_df.columns
    assert dict(extracted_df.select("name", "text").collect()) == dict.fromkeys(
        LAYOUTS, MAIN_TEXT
    )


def test_held_out_accuracy(spark, tree):
    blocks_pdf = label_blocks(
        generate_labelled_pages(spark, pages=200, seed=1)
    ).toPandas()
    assert (
        np.mean(
            (tree.predict(blocks_pdf[list(FEATURES)].to_numpy()) >= 0.5)
            == blocks_pdf["is_main"]
        )
        > 0.99
    )


def test_untrained_tree_keeps_all_blocks(spark):
    untrained_tree = fit_block_tree(
        label_blocks(create_df(spark, "html string, main_text string", (None, None)))
    )
    assert (
        extract_main_text(
            create_df(spark, "html string", ("<nav>a</nav>b",)), untrained_tree
        )
        .first()
        .text
        == "a\nb"
    )


def test_query_extracts_article_text_from_every_page(spark, corpus_dir):
    expected = []
    for page_id, url, html in read_stored_rows(
        corpus_dir, "pages", "page_id", "url", "html"
    ):
        article = (html or "").partition("<article>")[2].partition("</article>")[0]
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block).split())
                    for block in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(page_texts(spark, corpus_dir)) == Counter(expected)
