"""Tests for source mixture targets, training positions and training order."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest

from kerbsight.llm import queries
from kerbsight.llm.curriculum import (
    annealed_schedule,
    explode_in_training_order,
    named_schedule,
    with_training_positions,
)
from tests.llm.corpus import documents, get_executed_plan, with_conflicting_columns
from tests.support import rows, override_skew_thresholds


def compute_capped_targets(sizes: dict, weights: dict) -> dict:
    capped: set = set()
    while True:
        uncapped = sizes.keys() - capped
        scale = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)) / sum(
            weights[s] for s in uncapped
        )
        if not (over_cap := {s for s in uncapped if scale * weights[s] > 2 * sizes[s]}):
            return {
                s: 2 * sizes[s] if s in capped else scale * weights[s] for s in sizes
            }
        capped |= over_cap


def test_mixture_approximates_capped_targets_regardless_of_query_plan(spark, tmp_path):
    rng = random.Random(1)
    counts = {"B": 5, "a": 300, "b10": 40, "b9": 90, "é": 3, "😀": 60, None: 80}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [
            (n, "w\t" * rng.randint(0, 40), None, source)
            for n, source in enumerate(sources)
        ],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    mixture = queries.source_mixture(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas", get_executed_plan(mixture)
    ) and "rangepartitioning" in get_executed_plan(mixture)

    sizes, sampled_words = Counter(), Counter()
    for row in mixture.collect():
        sizes[sources[row.doc_id]] += row.size
        sampled_words[sources[row.doc_id]] += row.taken
        assert row.taken in (0, row.size, 2 * row.size)
    targets = compute_capped_targets(sizes, dict(zip(counts, [3, 1, 2] * 3)))
    assert all(abs(sampled_words[source] - targets[source]) <= 20 for source in counts)
    for doc_id, source_size, target in rows(mixture, "doc_id", "source_size", "target"):
        assert (source_size, target) == (
            sizes[sources[doc_id]],
            pytest.approx(targets[sources[doc_id]]),
        )
    with override_skew_thresholds(spark, window_rows=2, broadcast_rows=2):
        assert rows(
            queries.source_mixture(spark, str(tmp_path)), "doc_id", "taken"
        ) == rows(mixture, "doc_id", "taken")


def test_training_order_follows_schedule(spark):
    docs = documents(
        spark,
        [(n, "w " * 10, None, ("web", "books", "unnamed")[n % 3]) for n in range(1200)],
    )
    schedule = named_schedule({"web": [1, 0.5, 0], "books": [0, 0.5, 1]})
    ordered_rows = explode_in_training_order(
        with_training_positions(docs, schedule, budget_share=1.0)
    ).collect()
    assert len(ordered_rows) == 1200 and "unnamed" not in {
        row.source for row in ordered_rows
    }
    # The books weight ramps linearly from 0 to 1, so by training progress t books have used t * t / 2 of the word budget.
    cumulative_books = list(accumulate(row.source == "books" for row in ordered_rows))
    assert all(
        abs(n_books - (n + 1) ** 2 / 2400) <= 1
        for n, n_books in enumerate(cumulative_books)
    )
    assert all(
        abs(row.position - 10 * n - 5) <= 10 for n, row in enumerate(ordered_rows)
    )
    first_epoch = [row.doc_id for row in ordered_rows if row.source == "books"][:400]
    assert len(set(first_epoch)) == 400


def test_handles_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b c"),
        (3, "a b c"),
        (3, "d"),
        (4, "word " * 300_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts),
        "size",
        "target",
        "positions",
        "position",
        "key",
        "words",
    )
    result = with_training_positions(docs, annealed_schedule([1]), budget_share=5)
    assert rows(result.selectExpr("doc_id", "size", "size(positions)")) == [
        (None, 2, 2),
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 2),
        (3, 3, 2),
        (3, 3, 2),
        (4, 300_000, 2),
    ]
    assert set(
        rows(explode_in_training_order(result), "source_size", "target", "key")
    ) == {(300_009, 600_018.0, "extra")}


@pytest.mark.parametrize("texts", [[], [(1, " ")]])
def test_corpus_without_words_has_no_training_positions(spark, texts):
    result = with_training_positions(
        documents(spark, texts), annealed_schedule([3, 1, 2])
    )
    assert rows(result, "target", "positions") == [(0.0, [])] * len(texts)


def test_schedule_requires_at_least_two_weights():
    with pytest.raises(ValueError, match="two or more"):
        named_schedule({"web": [1]})
