"""Tests for the PPM and unigram language models against per-symbol reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from kerbsight.llm import queries
from kerbsight.llm.ppm import score_ppm, train_ppm
from kerbsight.llm.unigram import score_unigram, train_unigram
from tests.llm.corpus import (
    documents,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, rows

END = 256


class ReferencePpm:
    """Reference PPM model that backs off to shorter contexts for each symbol, using an explicit exclusion set."""

    def __init__(self, texts: list[bytes], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def steps(self, text: bytes) -> list[tuple]:
        symbols = (END,) * self.order + (*text, END)
        return [
            (symbols[offset : offset + self.order], symbols[offset + self.order])
            for offset in range(len(text) + 1)
        ]

    def probability(self, context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                total = sum(
                    count for other, count in counts.items() if other not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (END + 1 - len(excluded))

    def score(self, text: bytes) -> float:
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in Counter(self.steps(text)).items()
        )


def expected_unigram_scores(
    train_texts: list[bytes], texts: list[bytes]
) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in (*text.lower().split(), END)
    )
    total = counts.total() + len(counts) + 1
    return [
        (
            len(tokens),
            sum(t in counts for t in tokens),
            pytest.approx(sum(math.log10((counts[t] + 1) / total) for t in tokens)),
        )
        for tokens in ((*text.lower().split(), END) for text in texts)
    ]


def test_ppm_probabilities_sum_to_one_with_exclusion():
    reference = ReferencePpm([b"abracadabra", b"", b"cab"], 2)
    for context in (tuple(b"ab"), tuple(b"xa"), tuple(b"xy"), (END, END)):
        assert sum(
            reference.probability(context, symbol) for symbol in range(END + 1)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "max_broadcast"), [(0, 0), (3, 40), (6, 10**6)])
def test_ppm_scores_match_reference_for_any_broadcast_threshold(
    spark, order, max_broadcast
):
    train_texts = [random_text(seed, 30) for seed in range(20)] + [
        "abracadabra",
        "",
        "a",
    ]
    texts = [
        *train_texts[-5:],
        random_text(99, 30),
        random_text(98, 10, "east"),
        "Abra \x00😀",
    ]
    scored_df = score_ppm(
        create_documents_df(spark, texts),
        train_ppm(create_documents_df(spark, train_texts), order),
        max_broadcast,
    )
    reference = ReferencePpm([text.encode() for text in train_texts], order)
    assert rows(scored_df, "doc_id", "n_symbols", "score") == [
        (doc_id, len(text.encode()) + 1, pytest.approx(reference.score(text.encode())))
        for doc_id, text in enumerate(texts)
    ]


def test_document_scores_query_matches_reference(spark):
    data_dir = get_data_dir("sf0.001")
    texts = {
        doc_id: text.encode().lower()
        for doc_id, text in rows(queries.read_corpus(spark, data_dir), "doc_id", "text")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    reference = ReferencePpm(train_texts, 4)
    n_train_tokens = sum(len(text.split()) + 1 for text in train_texts)
    assert rows(queries.document_scores(spark, data_dir).drop("bits_per_symbol")) == [
        (
            doc_id,
            doc_id in held_out_ids,
            n_tokens,
            n_known,
            n_train_tokens,
            base_score,
            pytest.approx(reference.score(text)),
        )
        for (doc_id, text), (n_tokens, n_known, base_score) in zip(
            texts.items(), expected_unigram_scores(train_texts, list(texts.values()))
        )
    ]


def test_handles_edge_case_rows(spark):
    texts = [
        (None, "Ka ka"),
        (1, None),
        (2, ""),
        (3, "ki"),
        (3, "ki"),
        (3, "unseen ko"),
        (4, random_text(1, 60_000)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score", "key", "event", "count", "n_tokens"
    )
    train_df = docs_df.filter("doc_id IS NULL OR length(text) < 3")
    encoded = [(text or "").encode() for _, text in texts]
    scored_df = score_ppm(
        score_unigram(docs_df, train_unigram(train_df), max_broadcast=1),
        train_ppm(train_df, 2),
    )
    train_texts = [b"Ka ka", b"", b"ki", b"ki"]
    assert rows(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score", "key"
    ) == [
        (
            doc_id,
            *unigram_scores,
            pytest.approx(ReferencePpm(train_texts, 2).score(text)),
            "extra",
        )
        for (doc_id, _), text, unigram_scores in zip(
            texts, encoded, expected_unigram_scores(train_texts, encoded)
        )
    ]


def test_handles_empty_training_set(spark):
    empty_df = documents(spark, [])
    single_doc_df = create_documents_df(spark, ["ab"])
    model = train_ppm(empty_df)
    assert rows(score_ppm(single_doc_df, model), "bits_per_symbol") == [
        (pytest.approx(math.log2(257)),)
    ]
    assert rows(
        score_unigram(single_doc_df, train_unigram(empty_df)), "n_known", "base_score"
    ) == [(0, 0)]
    assert score_ppm(empty_df, model).isEmpty()
