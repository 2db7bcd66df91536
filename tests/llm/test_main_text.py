"""Tests for main-text extraction on hand-written, held-out and malformed pages. All pages are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest

from streetflux.llm import jobs
from streetflux.llm.block_features import FEATURES, extract_block_features
from streetflux.llm.decision_tree import Tree
from streetflux.llm.html_blocks import extract_text_blocks
from streetflux.llm.labelled_pages import generate_labelled_pages
from streetflux.llm.main_text import (
    default_classifier,
    extract_main_text,
    extract_page_text,
    train_classifier,
)
from tests.llm.corpora import generate_text
from tests.llm.written_pages import PAGE_TEMPLATES, block_accuracy
from tests.support import assert_rows, read_input_table

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
CHATTER = generate_text(3, 40)
ARTICLE = f"<h1>Title</h1><p>{FIRST}<p>Short one.</p><h2>Part</h2><ul><li>Point</ul><p><a href=x>See</a> {SECOND}</p>"
EXPECTED = f"Title\n{FIRST}\nShort one.\nPart\nPoint\nSee {SECOND}"
MENU = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
LINKED, ADVERT = (
    r"<a href=#>\g<0></a>",
    '<ins class="ad">Buy now and save a fortune</ins>',
)
PAGES = {
    "html5": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}<aside>{CHATTER}</aside>
        <p class="ad-slot">{CHATTER}</p><form><p>Sign up today</p></form><section id=comments><article><p>{CHATTER}
        </article></section></article></main><div>We use cookies.</div><footer>{CHATTER}</footer>""",
    "named": f"""<body class="sidebar-left"><form><div class="page has-sidebar"><div id=topMenu>{MENU}</div>
        <div class=postBody>{ARTICLE}</div><div class=sidebar><p>{CHATTER}</div><div id=footer>Legal</div></div>""",
    "anonymous": f"""<div>{MENU}</div><div>We use cookies here.</div><div>{ARTICLE}</div>
        <div><div><a href=u>ann</a><p>{CHATTER}</div></div><div>Legal notice</div>""",
    "teasers beside a post": f"""<div class=content-sidebar-wrap><div class=post>{ARTICLE}</div><aside>{MENU}</aside>
        </div><article><h2>Other</h2><p>{CHATTER}</article><form><p>{CHATTER}</form>""",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE}<tr><td>Legal notice</table>",
    "nothing but an article": f"<article>{ARTICLE}</article>",
    "nothing but its text": ARTICLE,
    "cut off after the article": f"<nav>{MENU}</nav><div class=ad>Buy</div><article>{ARTICLE}</arti",
    "a misleading class and a lower title": f"""<nav>{MENU}</nav>
        <article class="post comments-open">{ARTICLE.replace("h1", "h2")}</article><footer>Legal</footer>""",
    "a form around everything": f"<form><nav>{MENU}</nav><article>{ARTICLE.replace('h1', 'h2')}</article></form>",
    "a link that is never closed": f"<nav>{MENU}</nav><a href=/>Back<article>{ARTICLE}</article><footer>Legal</footer>",
    "linked headings": f"<nav>{MENU}</nav><article>{re.sub('Title|Part', LINKED, ARTICLE)}</article>",
    "the title before the article": f"<nav>{MENU}</nav><main>{ARTICLE.replace('</h1>', '</h1><article>')}</main>",
    "an inline advert": f"""<nav>{MENU}</nav><article>{ARTICLE.replace(" one.", f" {ADVERT}one.")}{ADVERT}</article>""",
}


def extract_block_texts(page: str) -> list[str]:
    return [block.text for block in extract_text_blocks(page)]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(PAGES[layout], default_classifier()) == EXPECTED


@pytest.mark.parametrize("name", ["side-effects", "social-history", "related-work"])
def test_keeps_sections_with_boilerplate_like_ids(name):
    section = f'<section id="{name}"><h2>More</h2><p>{CHATTER}</p></section>'
    page = (
        f"<nav>{MENU}</nav><article>{ARTICLE}{section}</article><footer>Legal</footer>"
    )
    assert (
        extract_page_text(page, default_classifier()) == f"{EXPECTED}\nMore\n{CHATTER}"
    )


@pytest.mark.parametrize("depth", [10, 70, 1_000])
def test_extraction_is_independent_of_nesting_depth(depth):
    assert {
        extract_page_text("<div>" * depth + page, default_classifier())
        for page in PAGES.values()
    } == {EXPECTED}


def test_element_ids_affect_only_name_features():
    with_ids, without_ids = (
        extract_block_features(extract_text_blocks(page))
        for page in (PAGES["html5"], PAGES["html5"].replace("id=", "x="))
    )
    assert np.array_equal(with_ids[:, :-3], without_ids[:, :-3]) and not np.array_equal(
        with_ids, without_ids
    )


@pytest.mark.parametrize("with_names, least", [(True, 0.9), (False, 0.85)])
def test_block_accuracy_on_hand_written_pages(with_names, least):
    assert block_accuracy(PAGE_TEMPLATES, default_classifier(), with_names) >= least


@pytest.mark.parametrize(
    "before", ["", f"<nav>{MENU}</nav>", "<div class=ad>Buy now</div>"]
)
@pytest.mark.parametrize("after", ["", f"<footer>{CHATTER}</footer>"])
def test_extracts_very_short_articles_in_full(before, after):
    for blocks in ("<p>Word", "<h1>Word</h1>", "<p>One<p>Two", ""):
        page = f"{before}<article>{blocks}</article>{after}"
        assert extract_page_text(page, default_classifier()) == "\n".join(
            extract_block_texts(blocks)
        )


def test_decodes_entities_and_strips_markup_scripts_and_hidden_text():
    page = """\ufeff<title>T</title><style>p{}</style><p>a&amp;lt;b &nbsp;\n c<b>d</b><script>x="</p>"</script>e
        <!-- f --><br>g<br> <br>h &#x1F600; 1 < 2<div hidden><p>i</div>
        <p style="display: none">j<p title="a>b">k &copy"""
    assert extract_block_texts(page) == ["a&lt;b cde g", "h 😀 1 < 2", "k ©"]


def test_block_features_include_neighbour_word_counts_and_link_density():
    middle = extract_block_features(
        extract_text_blocks("<p><a href=x>ab</a> cd<p>one two three<p><a href=y>x</a>")
    )[1]
    assert dict(zip(FEATURES[:6], middle)) == {
        "words": 3,
        "link_density": 0,
        "previous_words": 2,
        "previous_link_density": 0.5,
        "next_words": 1,
        "next_link_density": 1,
    }


def test_handles_malformed_and_deeply_nested_markup():
    fragments = "<p> </p> <a href=x> </a> <div </div> <![x]> <![CDATA[ <!-- --> <?x <script> </script> <br/> & &#9 w"
    for seed in range(500):
        extract_page_text(
            "".join(Random(seed).choices(fragments.split(), k=30)), default_classifier()
        )
    assert extract_block_texts("<div><b>" * 50_000 + "deep &#" + "9" * 5_000) == [
        "deep \ufffd"
    ]


def test_block_accuracy_on_held_out_pages():
    is_correct = []
    for page, text in generate_labelled_pages(pages_per_layout=20, seed=1):
        blocks = extract_text_blocks(page)
        expected = [block.text in text.split("\n") for block in blocks]
        is_correct += list(
            default_classifier().predict(extract_block_features(blocks)) == expected
        )
    assert np.mean(is_correct) >= 0.97


def test_tree_learns_rule_without_overfitting_label_noise():
    features = np.random.default_rng(0).uniform(size=(2_000, 3))
    labels = (features[:, 0] > 0.6) & (features[:, 2] < 0.5)
    tree = Tree.fit(
        features, labels ^ (np.arange(2_000) % 50 == 0), max_depth=8, min_leaf=5
    )
    assert (tree.predict(features) == labels).mean() > 0.995 and (
        tree.low.feature,
        tree.high.feature,
    ) == (None, 2)


def test_page_texts_job_extracts_exact_article_text(spark, small_data):
    def build_expected_row(page: dict) -> tuple:
        parts = re.split(
            "<[^>]+>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        return page["page_id"], page["url"], text, len(text)

    assert_rows(
        jobs.page_texts(spark, small_data),
        map(build_expected_row, read_input_table(small_data, "pages").to_pylist()),
    )


def test_custom_classifier_is_applied_to_every_row(spark):
    labelled = [(PAGES["table"], "Home\nAbout us")] * 10 + [(None, ""), ("<p>x", None)]
    menu_classifier = train_classifier(
        spark.createDataFrame(labelled, "html STRING, text STRING")
    )
    rows = [(1, "u", PAGES["named"])] * 2 + [(None, None, None), (3, "v", "")]
    pages = spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).selectExpr("*", "0 AS text")
    assert_rows(
        extract_main_text(pages, menu_classifier),
        [(1, "u", "Home\nAbout us")] * 2 + [(None, None, ""), (3, "v", "")],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()
