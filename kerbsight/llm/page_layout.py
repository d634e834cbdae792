"""Classify a page's blocks by position relative to the main article, using DOM structure rather than naming.

An article starts at its headline, and its text is concentrated in one container or in sibling containers with the
same style. A comment thread may have more text in total, but each comment has its own container.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from kerbsight.llm.html_blocks import PLAIN, Block, Box

# STORY: headline and body text. INSET: blocks between them in other containers. BEYOND: blocks outside the article.
STORY, INSET, BEYOND = range(3)

_HEADLINE_TAGS = ("h1", "h2")
_LINK_DENSITY_THRESHOLD = 0.7
# Minimum text for a headline's ancestor to count as the article, as a fraction of the page's largest text container.
_MIN_ARTICLE_SHARE = 0.3


def _find_main_container(
    blocks: Sequence[Block], content_lengths: Sequence[int], indices: range
) -> tuple[Box, int]:
    container_lengths: Counter[Box] = Counter()
    for i in indices:
        container_lengths[blocks[i].box] += content_lengths[i]
    return container_lengths.most_common(1)[0]


def _find_headline(
    blocks: Sequence[Block], content_lengths: Sequence[int], main_container: Box
) -> int | None:
    """Return the index of the page title block, or else of the last highest-level heading up to ``main_container``."""
    if titles := [
        i for i, block in enumerate(blocks) if block.is_title and content_lengths[i]
    ]:
        return min(titles, key=lambda i: blocks[i].tag not in _HEADLINE_TAGS)
    start = next(
        i
        for i, block in enumerate(blocks)
        if block.box is main_container and content_lengths[i]
    )
    headings = [
        i
        for i in range(start, -1, -1)
        if blocks[i].tag in _HEADLINE_TAGS and content_lengths[i]
    ]
    # Skip headings not followed by body text: a heading above a navigation menu is the site name.
    headings = [i for i in headings if any(content_lengths[i + 1 : i + 3])]
    return min(headings, key=lambda i: blocks[i].tag, default=None)


def _find_article_range(
    blocks: Sequence[Block],
    content_lengths: Sequence[int],
    headline_idx: int,
    min_length: float,
) -> range:
    """Return the block range after the headline, within its nearest ancestor with ``min_length`` of text after it."""
    prefix_sums = list(accumulate(content_lengths, initial=0))
    container = blocks[headline_idx].box
    while (
        container.stop is not None
        and prefix_sums[container.stop] - prefix_sums[headline_idx + 1] < min_length
    ):
        container = container.parent
    return range(headline_idx + 1, container.stop or len(blocks))


def classify_blocks(blocks: Sequence[Block]) -> list[int]:
    """Label each block :data:`STORY`, :data:`INSET` or :data:`BEYOND`.

    If a page contains only links and boilerplate, every block is labelled :data:`BEYOND`.
    """
    content_lengths = [
        len(block.text)
        * (block.zone >= PLAIN and block.link_share <= _LINK_DENSITY_THRESHOLD)
        for block in blocks
    ]
    labels, article_range = [BEYOND] * len(blocks), range(len(blocks))
    if not any(content_lengths):
        return labels
    main_container, main_length = _find_main_container(
        blocks, content_lengths, article_range
    )
    headline_idx = _find_headline(blocks, content_lengths, main_container)
    if headline_idx is not None and any(content_lengths[headline_idx + 1 :]):
        article_range = _find_article_range(
            blocks, content_lengths, headline_idx, _MIN_ARTICLE_SHARE * main_length
        )
        main_container, _ = _find_main_container(blocks, content_lengths, article_range)

    def is_article_block(i: int) -> bool:
        container = blocks[i].box
        return i == headline_idx or (
            i in article_range
            and container.parent is main_container.parent
            and container.style == main_container.style
        )

    article_indices = [
        i for i in range(len(blocks)) if content_lengths[i] and is_article_block(i)
    ]
    for i in range(article_indices[0], article_indices[-1] + 1):
        labels[i] = STORY if is_article_block(i) else INSET
    return labels
