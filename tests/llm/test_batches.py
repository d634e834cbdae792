"""Property-based tests comparing the batch helpers with plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbsight.llm.batches import RaggedArray, rebatch_by_key, hash_words

TEXTS = st.lists(st.none() | st.text("aAbé \t\n\x0b\x00\xa0", max_size=40), max_size=8)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(
        RaggedArray.of_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    )
    words = [(text or "").encode().lower().split() for text in texts]
    assert hashes.lengths.tolist() == [len(row_words) for row_words in words]
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 50))
def test_slices_cover_every_row_once(texts, size):
    ragged = RaggedArray.of_bytes(pa.array(texts, pa.string()))
    chunks = [chunk for _, chunk in ragged.slices(size)]
    assert [row for chunk in chunks for row in chunk.to_binary().to_pylist()] == [
        (text or "").encode() for text in texts
    ]
    assert all(len(chunk) == 1 or len(chunk.values) <= size for chunk in chunks)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    batches = pa.table({"key": np.sort(np.array(keys, np.int64))}).to_batches(
        batch_size
    )
    tables = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert sum(tables, []) == sorted(keys) and sum(
        len(set(table)) for table in tables
    ) == len(set(keys))
