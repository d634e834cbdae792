"""Tests for the run-length index and repeated substring removal against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbsight.llm import queries
from kerbsight.llm.batches import RaggedArray
from kerbsight.llm.repeats import remove_repeated_substrings
from kerbsight.llm.run_index import RunIndex
from tests.llm.corpus import (
    documents,
    create_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, rows


def brute_force_repeats(
    texts: list[str | None], window: int
) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[offset : offset + window]
        for text in encoded
        for offset in range(len(text) - window + 1)
    )
    results = []
    for text in encoded:
        repeat_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if counts[text[offset : offset + window]] > 1:
                repeat_mask[offset : offset + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(
        st.text("ab\x00", min_size=1, max_size=30).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(texts):
    query_ids = np.arange(len(texts))[::2]
    match_lengths = RunIndex.build(
        RaggedArray.of_bytes(pa.array(texts))
    ).matching_statistics(query_ids)
    suffixes = {
        (n, offset): text[offset:]
        for n, text in enumerate(texts)
        for offset in range(len(text) + 1)
    }
    assert match_lengths.values.tolist() == [
        max(
            len(os.path.commonprefix([suffix, other]))
            for other_position, other in suffixes.items()
            if other_position != position
        )
        for position, suffix in suffixes.items()
        if position[0] in query_ids
    ]


def test_index_stays_small_for_duplicate_texts():
    text = random_text(1, 200)
    single_index, duplicated_index = (
        RunIndex.build(RaggedArray.of_bytes(pa.array([text] * n))) for n in (1, 100)
    )
    assert len(duplicated_index.run_starts) <= len(single_index.run_starts) + 100


@pytest.mark.parametrize(("window", "max_variants"), [(5, 2048), (60, 2048), (60, 2)])
def test_removal_matches_brute_force_for_any_shard_size(spark, window, max_variants):
    rng = random.Random(1)
    passage = random_text(0, 40, "south")
    excerpts = [passage[rng.randrange(60) : rng.randrange(100, 250)] for _ in range(80)]
    texts = [
        random_text(100 + n, 9) + excerpt + random_text(200 + n, 9)
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [random_text(500, 30)] * 20 + [
        "a" * 300,
        "ab" * 200 + "c",
        f"{random_text(501, 20)} x {random_text(501, 20)}",
    ]
    # Boundary cases: matches that are exactly one window long, are one byte too short, or would span two documents.
    boundary_text = rng.randbytes(100).hex()
    texts += [
        boundary_text[:window],
        f"<{boundary_text[:window]}>",
        boundary_text[100 : 99 + window] + "!",
        boundary_text[100 : 99 + window],
        boundary_text[99:],
    ]
    result_df = remove_repeated_substrings(
        create_documents_df(spark, texts), window, max_variants
    )
    assert [
        row[1:] for row in rows(result_df, "doc_id", "spans", "kept")
    ] == brute_force_repeats(texts, window)


def test_detects_self_overlapping_repeats_in_short_periodic_text(spark):
    texts = [
        f"{random_text(n, 20)}|{(f'{n},' * 200)[: 395 + n % 30]}|{random_text(n + 1, 20)}"
        for n in range(100, 160)
    ]
    actual = rows(
        remove_repeated_substrings(create_documents_df(spark, texts)),
        "doc_id",
        "spans",
        "kept",
    )
    assert [row[1:] for row in actual] == brute_force_repeats(texts, 400) and sum(
        len(spans) for _, spans, _ in actual
    ) > 30


def test_repeated_passages_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    docs = rows(queries.read_corpus(spark, data_dir), "doc_id", "text")
    assert rows(queries.repeated_passages(spark, data_dir)) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (spans, deduplicated) in zip(
            docs, brute_force_repeats([text for _, text in docs], 400)
        )
    ]


def test_handles_edge_case_rows(spark):
    long_text = random.Random(2).randbytes(150_000).hex()
    texts = [
        (None, f"é{long_text[-50:]}"),
        (1, None),
        (2, ""),
        (3, random_text(1, 20)),
        (3, random_text(1, 20)),
        (4, long_text),
        (5, "©"),
    ]
    texts += [(6, f"é{long_text[:39]}"), (7, f"©{long_text[:39]}")]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(
            documents(spark, texts), "spans", "kept", "key", "bytes"
        ),
        40,
    )
    assert rows(result_df, "doc_id", "spans", "kept", "key") == [
        (doc_id, *expected, "extra")
        for (doc_id, _), expected in zip(
            texts, brute_force_repeats([text for _, text in texts], 40)
        )
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()
