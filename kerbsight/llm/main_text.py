"""Main-text extraction: a conditional random field labels each leaf block of a page as article or boilerplate.

Training labels come from two sources. On annotated pages, article elements have ``data-label="content"``, and any
other value excludes a nested element. Other pages are weakly labelled if they declare an ``<article>`` or ``<main>``:
its content, excluding menus, adverts, forms and comments, is treated as the article.

Where there is no semantic markup, the model falls back to the block's position in the page layout.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from kerbsight.llm import crf
from kerbsight.llm.frames import bounded_sample
from kerbsight.llm.html_blocks import (
    ARTICLE,
    MAIN,
    PLAIN,
    TAG_BITS,
    Block,
    extract_leaf_blocks,
)
from kerbsight.llm.page_layout import BEYOND, INSET, STORY, classify_blocks

# A block's features are five 32-bit masks: ancestor tags, own tag, region, text features and layout position.
_WIDTH = 5
_ANCESTORS, _TAG, _REGION, _TEXT, _PLACE = range(_WIDTH)
_UNDECLARED, _INSIDE, _OUTSIDE, _FURNITURE = range(4)
_N_WORDS = 0
_LINK_SHARE = 8
_SENTENCE = 12
_COPYRIGHT = 13
_COMMA = 14
_LANDMARKS = sum(
    TAG_BITS[tag] for tag in "article main nav aside header footer form".split()
)
_MAY_BE_LABELLED = r"(?i)<article|<main|role=.?(?:main|article)|articlebody|data-label"


def _region(zone: int, best_zone: int) -> int:
    if zone < PLAIN:
        return _FURNITURE
    if best_zone > PLAIN and zone == best_zone:
        return _INSIDE
    return _OUTSIDE if best_zone >= MAIN and zone == PLAIN else _UNDECLARED


def _text_features(block: Block) -> int:
    text = block.text
    return (
        1 << _N_WORDS + min(text.count(" ").bit_length(), 7)
        | 1
        << _LINK_SHARE
        + (block.link_share > 0)
        + (block.link_share > 0.3)
        + (block.link_share > 0.7)
        | (text[-1] in ".!?。") << _SENTENCE
        | ("©" in text) << _COPYRIGHT
        | ("," in text) << _COMMA
    )


def _resolve_zones(blocks: Sequence[Block], layout: Sequence[int]) -> list[int]:
    """If some articles hold the main content, demote the rest to ``PLAIN``, as they are often comments or teasers."""
    primary = {
        block.box.article
        for block, pos in zip(blocks, layout)
        if pos != BEYOND and block.zone == ARTICLE
    }
    return [
        (
            PLAIN
            if primary and b.zone == ARTICLE and b.box.article not in primary
            else b.zone
        )
        for b in blocks
    ]


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    layout = classify_blocks(blocks)
    best_zone = max((block.zone for block in blocks), default=PLAIN)
    rows = [
        (
            block.ancestors,
            TAG_BITS.get(block.tag, 0),
            1 << _region(zone, best_zone),
            _text_features(block),
            1 << pos,
        )
        for block, zone, pos in zip(blocks, _resolve_zones(blocks, layout), layout)
    ]
    return np.array(rows, "<u4").reshape(-1, _WIDTH)


def _to_crf_input(features: np.ndarray) -> np.ndarray:
    """Return a copy of the features with the layout position masked out for blocks that have a declared region."""
    masked = features.copy()
    masked[features[:, _REGION] != 1 << _UNDECLARED, _PLACE] = 0
    return masked


def _infer_labels(blocks: Sequence[Block], features: np.ndarray) -> list[bool] | None:
    if any(block.annotated for block in blocks):
        return [block.annotated for block in blocks]
    if any(block.zone >= MAIN for block in blocks):
        return (features[:, _REGION] == 1 << _INSIDE).tolist()
    return None


def _random_slice(n_blocks: int, rng: np.random.Generator) -> slice:
    start = rng.integers(n_blocks)
    return slice(start, start + rng.integers(1, 4))


def _augment_page(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[crf.Example]:
    """Yield the original page and augmented variants, so the model generalizes to layouts missing from the sample."""
    yield _to_crf_input(features), labels

    # Strip landmarks to simulate a <div>-only site, where the model must rely on tags, text and layout position.
    stripped = features.copy()
    stripped[:, [_ANCESTORS, _TAG]] &= ~np.uint32(_LANDMARKS)
    stripped[stripped[:, _TAG] == 0, _TAG] = TAG_BITS["div"]
    stripped[:, _ANCESTORS] |= TAG_BITS["div"]
    stripped[:, _REGION] = 1 << _UNDECLARED
    yield stripped, labels

    # On such sites, article text can appear in any tag, and the same text outside the main content is boilerplate.
    retagged = stripped.copy()
    retagged_labels = labels.copy()
    retagged[:, [_ANCESTORS, _TAG]] = rng.permutation(stripped[:, [_ANCESTORS, _TAG]])
    span = _random_slice(len(labels), rng)
    retagged[span, _PLACE], retagged_labels[span] = 1 << BEYOND, False
    yield retagged, retagged_labels

    # Reassign regions: prose in the comments is still boilerplate, and a link list in the article is still content.
    reassigned = features.copy()
    reassigned_labels = labels.copy()
    for region in (_INSIDE, _OUTSIDE, _FURNITURE, _INSIDE, _FURNITURE):
        span = _random_slice(len(labels), rng)
        reassigned[span, _REGION], reassigned_labels[span] = (
            1 << region,
            region == _INSIDE,
        )
    yield _to_crf_input(reassigned), reassigned_labels


def _prior_weights() -> np.ndarray:
    weights = np.zeros((_WIDTH, 32))
    weights[_REGION, [_INSIDE, _OUTSIDE, _FURNITURE]] = 4, -4, -4
    weights[_PLACE, [STORY, INSET, BEYOND]] = 3, 0, -4
    weights[_TEXT, _LINK_SHARE + 3] = -1
    return weights.ravel()


def train_extractor(
    pages: DataFrame,
    html_col: str = "html",
    max_pages: int = 500,
    max_blocks: int = 2000,
) -> crf.LinearChainCrf:
    """Fit the model on a sample of at most ``max_pages`` labelled pages with at most ``max_blocks`` blocks each.

    Pages are parsed on the executors, and only features and labels are collected to the driver. With no labelled
    pages, the result is the prior, which uses semantic markup where present and falls back to the layout.
    """

    def extract_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch["html"]:
                blocks = extract_leaf_blocks(html.as_py().decode(errors="replace"))
                features = block_features(blocks)
                if len(blocks) <= max_blocks and (
                    labels := _infer_labels(blocks, features)
                ):
                    yield pa.record_batch(
                        {"features": [features.tobytes()], "labels": [labels]}
                    )

    html = col(html_col)
    labelled = pages.filter(html.rlike(_MAY_BE_LABELLED)).select(
        html.cast("binary").alias("html")
    )
    sample = bounded_sample(labelled, max_pages).mapInArrow(
        extract_examples, "features BINARY, labels ARRAY<BOOLEAN>"
    )
    rng, examples = np.random.default_rng(0), []
    for features, labels in sorted(sample.collect()):
        examples += _augment_page(
            np.frombuffer(features, "<u4").reshape(-1, _WIDTH), np.array(labels), rng
        )
    return crf.fit(examples, _prior_weights())


def main_text(html: str, model: crf.LinearChainCrf) -> str:
    blocks = extract_leaf_blocks(html)
    return " ".join(
        block.text
        for block in compress(
            blocks, model.decode(_to_crf_input(block_features(blocks)))
        )
    )


def extract_main_text(
    pages: DataFrame, model: crf.LinearChainCrf, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with all of the page's article blocks, space-separated and in order. Does not shuffle.

    Scripts, styles and HTML comments are always excluded. Null or empty pages, and pages with no article blocks, give
    an empty string. Malformed markup is repaired, and there is no limit on page length or nesting depth. Rows are
    processed independently, so duplicates are preserved.
    """

    def extract(column: pa.Array) -> pa.Array:
        pages = ((html.as_py() or b"").decode(errors="replace") for html in column)
        return pa.array((main_text(html, model) for html in pages), pa.string())

    return pages.withColumn(
        "text", arrow_udf(extract, "string")(col(html_col).cast("binary"))
    )
