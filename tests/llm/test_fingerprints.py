"""Tests for the properties of multiset hash fingerprints."""

import pytest
from pyspark.sql.functions import col, lit

from kerbsight.llm.fingerprints import (
    LANES,
    fingerprint,
    group_fingerprints,
    fingerprint_similarity,
    update_fingerprint,
)
from tests.llm.corpus import (
    documents,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows

PARAGRAPHS = [random_text(seed, 12) for seed in range(10_000)]


def join_paragraphs(start: int, stop: int) -> str:
    return "\n".join(PARAGRAPHS[start:stop])


def compute_fingerprints(spark, texts) -> list[bytes]:
    return [
        value
        for _, value in rows(
            create_documents_df(spark, texts).select("doc_id", fingerprint(col("text")))
        )
    ]


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    assert (
        len(set(compute_fingerprints(spark, ["a\nb\nb", "b\na\nb", "b\r\n\r\nb\ra\n"])))
        == 1
    )
    long_text = join_paragraphs(0, 10_000)
    distinct_texts = [
        "a\nb",
        "a\nb\nb",
        "a\nb\nb\nb",
        "ab",
        "a\nB",
        "a\nb ",
        "a\n" + "b\n" * 65_537,
        long_text,
        long_text + "!",
        "",
    ]
    assert len(set(compute_fingerprints(spark, distinct_texts))) == len(distinct_texts)


def test_incremental_update_matches_full_recompute(spark):
    edits = [
        (
            join_paragraphs(0, 50),
            join_paragraphs(50, 60),
            join_paragraphs(0, 5),
            join_paragraphs(5, 60),
        )
    ]
    edits += [("a", None, "a", ""), (None, "é", "", "é")]
    edits = spark.createDataFrame(
        edits, "old STRING, inserted STRING, deleted STRING, new STRING"
    )
    incremental = update_fingerprint(
        update_fingerprint(fingerprint(col("old")), deleted=col("deleted")),
        inserted=col("inserted"),
    )
    assert rows(edits.select(incremental == fingerprint(col("new")))) == [(True,)] * 3


def test_similarity_estimates_fraction_of_shared_paragraphs(spark):
    docs = documents(
        spark,
        [
            (n_shared, join_paragraphs(100 - n_shared, 200 - n_shared))
            for n_shared in (0, 25, 50, 75, 100)
        ],
    )
    similarity = fingerprint_similarity(
        fingerprint(col("text")), fingerprint(lit(join_paragraphs(0, 100)))
    )
    estimates = [value for _, value in rows(docs.select("doc_id", similarity))]
    assert (
        estimates == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.15)
        and estimates[-1] == 1
    )


@pytest.mark.parametrize("n_words", [200, 40_000])
def test_similarity_reflects_edits_within_a_paragraph(spark, n_words):
    original_words = random_text(1, n_words).split()
    replacement_words = random_text(2, n_words).split()
    offsets = [n_words * quarters // 4 for quarters in range(5)]
    pairs = [
        (
            offset,
            " ".join(original_words),
            " ".join(original_words[:offset] + replacement_words[offset:]),
        )
        for offset in offsets
    ]
    pairs = spark.createDataFrame(pairs, "cut INT, text STRING, edited STRING")
    similarity = fingerprint_similarity(
        fingerprint(col("text")), fingerprint(col("edited"))
    )
    assert [
        value for _, value in rows(pairs.select("cut", similarity))
    ] == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.15)


def test_similarity_is_low_when_only_heading_is_shared(spark):
    first, second = (
        fingerprint(lit(f"Contents\n{random_text(seed, 300)}")) for seed in (1, 2)
    )
    assert spark.range(1).select(fingerprint_similarity(first, second)).first()[0] < 0.2


def test_group_fingerprint_matches_concatenated_text(spark):
    chunks = [(n, join_paragraphs(n, n + 10), None, "split") for n in range(0, 100, 10)]
    docs = with_conflicting_columns(
        documents(spark, [*chunks, (100, join_paragraphs(0, 100)), (101, None)]),
        "lane",
        "value",
        "group",
    )
    (expected,) = compute_fingerprints(spark, [join_paragraphs(0, 100)])
    assert rows(group_fingerprints(docs, "source")) == [
        (None, expected),
        ("split", expected),
    ]
    assert group_fingerprints(documents(spark, []), "source").collect() == []


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [(None, None), (1, ""), (1, ""), (2, "\n\n")]), "fingerprint"
    )
    doc_fp = fingerprint(col("text"))
    other_fp = fingerprint(lit("a"))
    columns = (
        doc_fp,
        fingerprint_similarity(doc_fp, other_fp),
        fingerprint_similarity(doc_fp, lit(None).cast("binary")),
    )
    assert rows(docs.select(*columns)) == [(bytes(4 * LANES), 0, 1)] * 4
    assert documents(spark, []).select(*columns).collect() == []
