"""Shingling, MinHash signatures (Broder, 1997) and near-duplicate detection within a tile of candidate documents."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from kerbsight.llm.batches import (
    RaggedArray,
    factorize,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    hash_words,
)

_SIGNATURE_MISS_RATE = 1e-9


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose ``shingle_words``-word shingle sets reach ``threshold_pct`` percent Jaccard similarity.

    With the default LSH bands, a pair at exactly 80 percent has a 1 in 20 million chance of sharing no band.
    """

    shingle_words: int = 5
    threshold_pct: int = 80
    bands: int = 32
    band_rows: int = 4

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_rows

    def min_agreement(self) -> int:
        """Return how many signature values must match, for a false negative rate of at most 1e-9 at the threshold."""
        n, p = self.n_hashes, self.threshold_pct / 100
        cdf = np.cumsum(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )
        return int(np.searchsorted(cdf, _SIGNATURE_MISS_RATE))

    def shingle_sets(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's sorted, distinct 64-bit shingle hashes. Texts with too few words get one short shingle."""
        words = hash_words(texts)
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(words.lengths + padding)
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[concat_ranges(starts[:-1], words.lengths)] = words.values
        hashes = padded[: starts[-1]]
        for offset in range(1, self.shingle_words):
            hashes = splitmix64(hashes) + padded[offset : offset + starts[-1]]

        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        shingles = RaggedArray(
            hashes[concat_ranges(starts[:-1], counts)], lengths_to_offsets(counts)
        )
        for row in range(len(shingles)):
            shingles[row].sort()
        is_first = np.ones(len(shingles.values) + 1, bool)
        is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
        is_first[shingles.offsets] = True
        return shingles.keep(is_first[:-1])

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return the low 16 bits of each set's minimum under each universal hash function ``(a * x + b) mod 2**32``."""
        coefficients = (
            splitmix64(np.arange(1, 2 * self.n_hashes + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        keys = splitmix64(sets.values).astype(np.uint32)
        non_empty = sets.lengths > 0
        starts = sets.offsets[:-1][non_empty]
        hashed = np.empty_like(keys)
        minima = np.empty((self.n_hashes, len(starts)), np.uint32)
        for hash_minima, (a, b) in zip(minima, coefficients):
            np.multiply(keys, a | 1, out=hashed)
            hashed += b
            np.minimum.reduceat(hashed, starts, out=hash_minima)
        signatures = np.zeros((len(sets), self.n_hashes), "<u2")
        signatures[non_empty] = minima.T
        return signatures

    def merge_labels(
        self, texts: RaggedArray, labels: np.ndarray, tile_offsets: np.ndarray
    ) -> np.ndarray:
        """Assign each connected component within a tile its minimum label. ``tile_offsets`` are row offsets.

        Pairs that already share a label are skipped, so a near-duplicate cluster costs about one comparison per
        document. Other pairs are filtered by signature, then verified by exact Jaccard similarity on the shingle sets.
        """
        sets = self.shingle_sets(texts)
        signatures = self.signatures(sets)
        sizes = sets.lengths
        min_agreement = self.min_agreement()
        shingles, codes = factorize(sets.values)
        sets = sets.with_values(codes)
        in_current_set = np.zeros(len(shingles), bool)
        labels = labels.copy()
        for start, end in zip(tile_offsets[:-1], tile_offsets[1:]):
            tile_labels = labels[start:end]
            for row in range(start, end - 1):
                candidates = (
                    row + 1 + np.flatnonzero(labels[row + 1 : end] != labels[row])
                )
                candidates = candidates[
                    (signatures[candidates] == signatures[row]).sum(1) >= min_agreement
                ]
                if not len(candidates):
                    continue
                in_current_set[sets[row]] = True
                candidate_sets = sets.take(candidates)
                overlap = candidate_sets.with_values(
                    in_current_set[candidate_sets.values]
                ).sums(np.int64)
                in_current_set[sets[row]] = False
                matches = candidates[
                    100 * overlap
                    >= self.threshold_pct * (sizes[row] + sizes[candidates] - overlap)
                ]
                if len(matches):
                    matched_labels = labels[np.append(matches, row)]
                    tile_labels[np.isin(tile_labels, matched_labels)] = (
                        matched_labels.min()
                    )
        return labels
