"""Tests for the GRU's gradients and its language identification accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from kerbsight.llm import queries
from kerbsight.llm.gru import PADDING, ByteGru
from kerbsight.llm.language import identify_languages, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, rows


@pytest.fixture(scope="module")
def model(spark):
    langs = ["north"] * 200 + ["south"] * 20 + ["east"] * 5
    labelled = [(n, random_text(n, 40, lang), lang) for n, lang in enumerate(langs)]
    return train_language_model(
        documents(spark, [*labelled, (-1, "123", "digits"), (-2, "kaki", None)]),
        steps=120,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteGru(
        *(weight.astype(float) for weight in ByteGru.initial(3, 2, rng).weights)
    )
    symbols = np.array([[0, 1, 2], [1, 1, 0], [2, PADDING, 0], [0, PADDING, 1]])
    labels = np.array([0, 1, 1])

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(symbols)[:, labels, np.arange(3)][symbols != PADDING]
        ).mean()

    for weight, gradient in zip(
        network.weights, network.gradients(symbols, labels), strict=True
    ):
        for index in (index for index in np.ndindex(weight.shape) if max(index) < 4):
            base_loss = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )


def test_padding_is_masked_in_both_directions():
    network = ByteGru.initial(4, 3, np.random.default_rng(2))
    padded = network.probabilities(np.array([[5], [6], [7], [PADDING], [PADDING]]))
    assert (
        np.allclose(padded[:3], network.probabilities(np.array([[5], [6], [7]])))
        and not padded[3:].any()
    )


def test_held_out_accuracy_on_sample_data(spark):
    data_dir = get_data_dir("sf0.01")
    ground_truth = dict(rows(queries.read_corpus(spark, data_dir), "doc_id", "lang"))
    predictions = queries.document_languages(spark, data_dir).collect()
    assert len(predictions) == len(ground_truth) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == ground_truth[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.99
    )


def test_identifies_rare_languages_without_label_leakage(spark, model):
    assert model.languages == ("east", "north", "south")
    docs = documents(
        spark,
        [
            (n, random_text(1000 + n, 8, lang), "wrong", lang)
            for lang in SYLLABLES
            for n in range(30)
        ],
    )
    assert all(
        predicted == expected
        for predicted, expected in rows(
            identify_languages(docs, model), "lang_pred", "source"
        )
    )


def test_handles_edge_case_rows(spark, model):
    mostly_south = f"{random_text(1, 20_000)} {random_text(2, 60_000, 'south')}"
    texts = [
        (1, None),
        (2, ""),
        (3, "12 !? 😀"),
        (None, random_text(3, 20).upper()),
        (4, mostly_south),
        (4, mostly_south),
    ]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, texts), "score", "lang_pred"), model
    )
    long_doc_row = (4, "south", pytest.approx(0.78, abs=0.06))
    assert rows(predictions, "doc_id", "lang_pred", "score") == [
        (None, "north", pytest.approx(1, abs=0.2)),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        long_doc_row,
        long_doc_row,
    ]
    plan = get_executed_plan(predictions.filter("score > 0.5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0)), ([(1, "kaki", "north")], ("north", 1))]
)
def test_model_trained_on_zero_or_one_language(spark, labelled, expected):
    model = train_language_model(documents(spark, labelled))
    assert rows(
        identify_languages(documents(spark, [(1, "lami")]), model), "lang_pred", "score"
    ) == [expected]
    assert identify_languages(documents(spark, []), model).isEmpty()
