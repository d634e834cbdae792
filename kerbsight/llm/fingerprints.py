"""Homomorphic fingerprints of a text's multiset of paragraphs, based on Bellare and Micciancio (1997).

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo 2**32. Fingerprints are
therefore independent of paragraph order and can be updated incrementally when a paragraph is inserted or deleted.

A paragraph's vector has two parts. The *identity* lanes are a digest of all its bytes and detect any change. The
*wording* lanes are a count sketch (Charikar et al., 2002) of its byte n-grams, which changes in proportion to the size
of an edit. The cosine similarity of two summed sketches estimates text overlap, even within a single paragraph.

A paragraph is a non-empty line, compared byte for byte. Fingerprints detect accidental changes, not tampering.
The column functions depend only on their arguments and work row by row, so duplicate rows are preserved.
"""

from __future__ import annotations

from hashlib import shake_128
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)

from kerbsight.functions.lists import build_list_array
from kerbsight.llm.batches import (
    RaggedArray,
    uint64_windows,
    rows_to_binary,
    splitmix64,
)

_IDENTITY_LANES, _WORDING_LANES = 32, 256
LANES = _IDENTITY_LANES + _WORDING_LANES

_GRAM_BYTES = 16
# Each wording lane packs two 16-bit counters. Ten bits of an n-gram's hash select a counter and a sign.
_COUNTER_BITS, _CELL_BITS = 16, 10
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PARAGRAPHS_AT_ONCE = 4096
_PIECES_AT_ONCE = 32
_GRAMS_PER_PIECE = 2048


def _identity_hash(paragraphs: list[bytes]) -> np.ndarray:
    digests = b"".join(
        [shake_128(line).digest(4 * _IDENTITY_LANES) for line in paragraphs]
    )
    return np.frombuffer(digests, "<i4").reshape(-1, _IDENTITY_LANES).sum(0, np.int32)


def _count_ngram_buckets(chunks: list[bytes]) -> np.ndarray:
    """Count the 16-byte n-grams in each hash bucket, excluding those that cross a chunk boundary."""
    halves = uint64_windows(np.frombuffer(b"".join([*chunks, bytes(7)]), np.uint8))
    n_buckets = 1 << _CELL_BITS
    buckets = (
        splitmix64(halves[:-8] * _GOLDEN_RATIO + halves[8:]) >> 64 - _CELL_BITS
    ).view(np.int64)
    ends = np.fromiter(accumulate(map(len, chunks)), np.int64)
    buckets[ends[:, None] - np.arange(1, _GRAM_BYTES)] = n_buckets
    return np.bincount(buckets)[:n_buckets]


def _ngram_sketch(paragraphs: list[bytes]) -> np.ndarray:
    """Build a count sketch: each 16-byte n-gram adds 1 or -1 to a counter. A shorter paragraph is one padded n-gram."""
    overlap = _GRAM_BYTES - 1
    chunks = [
        line[start : start + _GRAMS_PER_PIECE + overlap].ljust(_GRAM_BYTES, b"\n")
        for line in paragraphs
        for start in range(0, max(len(line) - overlap, 1), _GRAMS_PER_PIECE)
    ]
    counts = sum(
        _count_ngram_buckets(chunks[i : i + _PIECES_AT_ONCE])
        for i in range(0, len(chunks), _PIECES_AT_ONCE)
    )
    positive, negative = counts.reshape(2, 2, _WORDING_LANES)
    low, high = positive - negative
    return (low + (high << _COUNTER_BITS)).astype(np.int32)


def _unpack_counters(lanes: np.ndarray) -> np.ndarray:
    packed = lanes[:, _IDENTITY_LANES:]
    low = packed.astype(np.int16)
    return np.hstack([low, ((packed - low) >> _COUNTER_BITS).astype(np.int16)])


def _sum_paragraph_fingerprints(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), LANES), "<i4")
    for total, text in zip(sums, texts):
        paragraphs = [line for line in (text.as_py() or b"").splitlines() if line]
        for start in range(0, len(paragraphs), _PARAGRAPHS_AT_ONCE):
            batch = paragraphs[start : start + _PARAGRAPHS_AT_ONCE]
            total += np.concatenate([_identity_hash(batch), _ngram_sketch(batch)])
    return sums


def _decode_lanes(fingerprints: pa.Array) -> np.ndarray:
    raw_bytes = RaggedArray.of_bytes(fingerprints.fill_null(bytes(4 * LANES)))
    return raw_bytes.values.view("<i4").reshape(len(raw_bytes), LANES)


def fingerprint(text: Column) -> Column:
    """Return a 1,152-byte fingerprint of the whole text. A null or empty text gives all zeros."""

    def compute(texts: pa.Array) -> pa.Array:
        return rows_to_binary(_sum_paragraph_fingerprints(texts))

    return arrow_udf(compute, "binary")(text.cast("binary"))


def update_fingerprint(
    previous: Column, inserted: Column | None = None, deleted: Column | None = None
) -> Column:
    """Add the ``inserted`` paragraphs to a fingerprint and subtract the ``deleted`` ones. Null is treated as empty."""

    def compute(fingerprints: pa.Array, added: pa.Array, removed: pa.Array) -> pa.Array:
        return rows_to_binary(
            _decode_lanes(fingerprints)
            + _sum_paragraph_fingerprints(added)
            - _sum_paragraph_fingerprints(removed)
        )

    return arrow_udf(compute, "binary")(
        previous, lit(inserted).cast("binary"), lit(deleted).cast("binary")
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' n-gram counts, with a standard error below 0.05.

    Equal fingerprints score exactly 1. An empty or null one scores 0 against any non-empty one. Counters overflow at
    2**15, so the estimate is invalid for a text that repeats a single 16-byte n-gram about that many times.
    """

    def compute(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = _decode_lanes(left), _decode_lanes(right)
        is_equal, a, b = (a == b).all(1), _unpack_counters(a), _unpack_counters(b)
        ab, aa, bb = (
            np.einsum("ij,ij->i", x, y, dtype=float)
            for x, y in ((a, b), (a, a), (b, b))
        )
        return pa.array(
            np.where(is_equal, 1.0, np.clip(ab / np.maximum(np.sqrt(aa * bb), 1), 0, 1))
        )

    return arrow_udf(compute, "double")(first, second)


def group_fingerprints(
    docs: DataFrame, group_col: str, text_col: str = "text"
) -> DataFrame:
    """Return one ``fingerprint`` over all paragraphs for each value of ``group_col``, including null.

    Use it to check that a source or shard is unchanged after its documents were reordered, split or merged. Each task
    partially aggregates its own rows, so groups can be arbitrarily large. Empty input returns no rows.
    """

    def compute_lanes(texts: pa.Array) -> pa.Array:
        return build_list_array(
            pa.array(_sum_paragraph_fingerprints(texts).ravel()),
            np.full(len(texts), LANES),
        )

    def encode_lanes(sums: pa.Array) -> pa.Array:
        return rows_to_binary(
            sums.flatten().to_numpy().astype("<i4").reshape(-1, LANES)
        )

    lanes = posexplode_outer(
        arrow_udf(compute_lanes, "array<int>")(col(text_col).cast("binary"))
    )
    sums = (
        docs.select(group_col, lanes)
        .toDF("group", "lane", "value")
        .groupBy("group", "lane")
        .sum("value")
    )
    ordered_sums = sort_array(collect_list(struct("lane", "sum(value)")))["sum(value)"]
    return (
        sums.groupBy("group")
        .agg(arrow_udf(encode_lanes, "binary")(ordered_sums))
        .toDF(group_col, "fingerprint")
    )
