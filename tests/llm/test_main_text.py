"""Tests for leaf block parsing, the CRF and main text extraction on held-out pages. All pages are synthetic."""

import itertools
import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, strategies

from kerbsight.llm import queries
from kerbsight.llm.crf import LinearChainCrf
from kerbsight.llm.html_blocks import extract_leaf_blocks
from kerbsight.llm.main_text import extract_main_text, main_text, train_extractor
from tests.llm.corpus import get_executed_plan, random_text, with_conflicting_columns
from tests.llm.layouts import ARTICLE_LAYOUTS, generate_page
from tests.support import get_data_dir, rows

PAGE_SCHEMA = "page_id BIGINT, html STRING"
TITLE = random_text(1, 6)
FIRST = random_text(2, 60) + "."
SECOND = random_text(3, 45) + "."
CHATTER = random_text(4, 50) + "."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU_HTML = (
    "<ul><li><a href='/'>Home</a></li><li><a href='/news'>All news</a></li></ul>"
)
HTML_TAGS = [
    f"<{slash}{tag}>"
    for tag in "title div article main nav h1 h2 p a b td tr".split()
    for slash in ("", "/")
]


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(queries.read_corpus(spark, get_data_dir("sf0.001"), "pages"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>a <b>b</b>c<br>d\n e<p>f", ["a bc d e", "f"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600; &bogus; 1 < 2</p>",
            ["<b> &amp; é😀 &bogus; 1 < 2"],
        ),
        (
            '<script>x="</p>"</script><STYLE>p{}</STYLE><title>t</title><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<div>one<div>two</div>three</span></div></div>four",
            ["one", "two", "three", "four"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("\ufeff<!DOCTYPE html><p>cut<a href='x", ["cut"]),
        ("<p>a&#" + "1" * 5000 + ";</p><script>never closed<p>b", ["a\ufffd"]),
        ("", []),
    ],
)
def test_extracts_leaf_blocks_from_malformed_and_edge_case_html(html, texts):
    assert [block.text for block in extract_leaf_blocks(html)] == texts


def score_label_sequences(
    model: LinearChainCrf, features: np.ndarray
) -> dict[tuple, float]:
    emissions = np.unpackbits(features, axis=1, bitorder="little") @ model.weights
    return {
        labels: emissions @ labels
        + sum(model.transitions[pair] for pair in itertools.pairwise(labels))
        for labels in itertools.product((0, 1), repeat=len(features))
    }


def test_viterbi_and_gradients_match_brute_force():
    rng = np.random.default_rng(5)
    model = LinearChainCrf(rng.normal(size=8), rng.normal(size=(2, 2)))
    examples = [
        (rng.integers(256, size=(n, 1), dtype=np.uint8), rng.random(n) < 0.5)
        for n in (1, 2, 5, 7)
    ]
    for features, _ in examples:
        scores = score_label_sequences(model, features)
        assert tuple(model.decode(features)) == max(scores, key=scores.get)

    def compute_loss() -> float:
        scored = [
            (score_label_sequences(model, features), tuple(labels))
            for features, labels in examples
        ]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[labels]
            for scores, labels in scored
        )

    for weights, gradient in zip(
        (model.weights, model.transitions), model.gradients(examples)
    ):
        for index in np.ndindex(weights.shape):
            base_loss = compute_loss()
            weights[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_extracts_exact_article_text_from_held_out_pages(spark, model):
    pages = queries.read_corpus(spark, get_data_dir("sf0.01"), "pages")
    for html, text in rows(extract_main_text(pages, model), "html", "text"):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        assert text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1>{MENU_HTML}</header><main>{ARTICLE_HTML}</main><aside><p>{CHATTER}</p></aside>",
        f"<article>{ARTICLE_HTML}<section id='comments'><article><p>{CHATTER}</p></article></section></article>",
        f"<div class='cookie-notice'><p>{CHATTER}</p></div><div class='post has-comments'>{ARTICLE_HTML}</div>",
        f"<form><div>{MENU_HTML}</div><article>{ARTICLE_HTML}<form><label>Your mail</label></form></article></form>",
        f"<article><header><h1>{TITLE}</h1>By us</header><p>{FIRST}<div class=ad>{CHATTER}</div><p>{SECOND}</article>",
        f"<article>{ARTICLE_HTML}<p hidden>{CHATTER}</p><button>Share</button></article><div><p>{CHATTER}</p></div>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>© Example, all rights reserved</div>",
    ],
    ids=[
        "landmarks",
        "comments",
        "class names",
        "forms",
        "advert within",
        "hidden",
        "no markup",
    ],
)
def test_generalizes_to_unseen_layouts(model, html):
    assert main_text(html, model) == f"{TITLE} {FIRST} {SECOND}"


@pytest.mark.parametrize(
    "html",
    [
        f"<div class='layout sidebar-right'><article>{ARTICLE_HTML}</article><div class=sidebar><p>{CHATTER}</div></div>",
        f"<main><article class='post comments-open'>{ARTICLE_HTML}<div class=comments><p>{CHATTER}</div></article></main>",
        f"<div class=related><article><h1>Also</h1><p>{CHATTER}</article></div><article>{ARTICLE_HTML}</article>",
        f"<article>{ARTICLE_HTML}<div class=commentList><p>{CHATTER}</div><DIV ID=SideBar><p>{CHATTER}</DIV></article>",
        f"<div class=hasSidebar><div itemprop=articleBody>{ARTICLE_HTML}<p class=adSlot>{CHATTER}</div></div>",
    ],
    ids=["layout", "state", "teaser", "camel case", "camel case modifier"],
)
def test_handles_misleading_class_names(model, html):
    assert main_text(html, model) == f"{TITLE} {FIRST} {SECOND}"


@pytest.mark.parametrize("shape", ARTICLE_LAYOUTS)
def test_falls_back_to_layout_without_semantic_markup(model, shape):
    pages = [generate_page(seed, shape) for seed in range(40)]
    assert sum(main_text(html, model) == article for html, article in pages) >= 38


@pytest.mark.parametrize(
    "html",
    [
        f"<article>{ARTICLE_HTML}{f'<article><p>{CHATTER}</article>' * 5}</article>",
        f"<main><article>{ARTICLE_HTML}</article><section><h2>Said</h2>{f'<article><p>{CHATTER}</article>' * 5}</main>",
        f"<div><article><h3>Also</h3><p>{CHATTER}</article></div><article>{ARTICLE_HTML}</article>",
        f"<article><h1>{TITLE}</h1><article><p>{FIRST}</article><article><p>{SECOND}</article></article>",
    ],
    ids=["comments within", "comments after", "teaser before", "entries of one story"],
)
def test_selects_main_content_among_multiple_article_tags(model, html):
    assert main_text(html, model) == f"{TITLE} {FIRST} {SECOND}"


@given(
    strategies.lists(
        strategies.sampled_from([*HTML_TAGS, TITLE, FIRST]), max_size=30
    ).map("".join)
)
def test_main_text_is_subsequence_of_page_words(model, html):
    words = iter(" ".join(block.text for block in extract_leaf_blocks(html)).split())
    assert all(word in words for word in main_text(html, model).split())


def test_learns_custom_layout_from_annotations(spark):
    def build_page(seed: int, annotation: str) -> str:
        return f"<p>{random_text(seed, 30)}</p><table><tr><td {annotation}>{random_text(seed + 100, 30)}</table><p>{CHATTER}</p>"

    annotated = spark.createDataFrame(
        [(seed, build_page(seed, 'data-label="content"')) for seed in range(30)],
        PAGE_SCHEMA,
    )
    assert main_text(build_page(99, ""), train_extractor(annotated)) == random_text(
        199, 30
    )


def test_handles_edge_case_rows(spark, model):
    long_html = f"<article>{f'<p>{FIRST}' * 6000}</article>"
    nested_html = "<article>" + "<div>" * 20_000 + FIRST
    pages = [
        (1, None),
        (2, ""),
        (None, f"<main>{ARTICLE_HTML}"),
        (3, long_html),
        (4, nested_html),
        (5, MENU_HTML),
        (5, MENU_HTML),
    ]
    extracted = extract_main_text(
        with_conflicting_columns(
            spark.createDataFrame(pages, PAGE_SCHEMA), "text", "labels"
        ),
        model,
    )
    assert rows(extracted, "page_id", "text") == [
        (None, f"{TITLE} {FIRST} {SECOND}"),
        (1, ""),
        (2, ""),
        (3, " ".join([FIRST] * 6000)),
        (4, FIRST),
        *[(5, "")] * 2,
    ]
    assert "Exchange" not in get_executed_plan(extracted)


def test_falls_back_to_markup_without_training_data(spark):
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    untrained = train_extractor(empty_df)
    assert extract_main_text(empty_df, untrained).isEmpty()
    assert (
        main_text(f"{MENU_HTML}{ARTICLE_HTML}<footer>Imprint</footer>", untrained)
        == f"{TITLE} {FIRST} {SECOND}"
    )
