"""An r-index over a shard of texts: a run-length Burrows-Wheeler transform (BWT) sampled at both ends of each run.

See Gagie, Navarro and Prezza (2018), and Rossi et al. (2022) for two-pass matching statistics. The suffix array is
only needed during construction. The index grows with the number of runs, which is small for repetitive text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from kerbsight.llm.batches import (
    RaggedArray,
    uint64_windows,
    lengths_to_offsets,
    run_offsets,
)

_EXTENDED = -1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    prefix_len = 63 // bits
    padded = np.append(symbols, np.zeros(prefix_len, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys = keys << bits | padded[offset : offset + size]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    while len(rows):
        by_key = np.argsort(keys, kind="stable")
        order[rows] = suffixes = suffixes[by_key]
        groups = run_offsets(keys[by_key])
        sizes = np.diff(groups)
        ranks[suffixes] = group_ranks = np.repeat(rows[groups[:-1]], sizes)
        tied = np.repeat(sizes > 1, sizes)
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_ranks[tied] * size + ranks[suffixes + prefix_len]
        prefix_len *= 2
    return order


@dataclass(frozen=True)
class RunIndex:
    """An r-index whose rows are the sorted suffixes of ``texts``. Each text ends in a unique terminator.

    Run ``i`` starts at row ``run_starts[i]``. The LF mapping sends its rows to consecutive rows starting at
    ``targets[i]``. The suffixes adjacent to that range come from the boundaries of two other runs, and
    ``samples[:, i]`` holds their text positions.
    """

    texts: RaggedArray
    run_starts: np.ndarray
    targets: np.ndarray
    samples: np.ndarray

    @classmethod
    def build(cls, texts: RaggedArray) -> RunIndex:
        text_ids = np.arange(len(texts))
        symbols = np.insert(
            texts.values.astype(np.int64) + len(texts), texts.offsets[1:], text_ids
        )
        preceding = suffix_array(symbols) - 1
        preceding[preceding < 0] = len(symbols) - 1
        bwt = symbols[preceding]
        run_starts = run_offsets(bwt)
        heads = bwt[run_starts[:-1]]
        by_symbol = np.argsort(
            heads.astype(np.min_scalar_type(heads.max())), kind="stable"
        )
        targets = np.empty_like(by_symbol)
        samples = np.empty((2, len(by_symbol)), np.int64)
        targets[by_symbol] = lengths_to_offsets(np.diff(run_starts)[by_symbol])[:-1]
        samples[0, by_symbol] = np.roll(preceding[run_starts[by_symbol + 1] - 1], 1)
        samples[1, by_symbol] = np.roll(preceding[run_starts[by_symbol]], -1)
        terminated = RaggedArray(
            np.insert(texts.values, texts.offsets[1:], 0),
            lengths_to_offsets(texts.lengths + 1),
        )
        return cls(terminated, run_starts, targets, samples)

    def matching_statistics(self, text_ids: np.ndarray) -> RaggedArray:
        """Return, for each position in the given indexed texts, the length of the longest match starting elsewhere.

        The longest match is always with an adjacent row. The texts are traversed backwards in lockstep. Within a run,
        both neighbours stay adjacent under the LF mapping, so their matches extend by one. At a run boundary the
        neighbour is replaced by a sample, and only then is the match length computed by comparing text.
        """
        ends = self.texts.offsets[1:] - 1
        neighbours = np.full((2, len(self.texts.values)), _EXTENDED)
        neighbours[:, ends] = ends
        lengths = self.texts.lengths[text_ids] - 1
        # Terminators sort first, so a text's id is its terminator's row. Sort longest first to slice off finished texts.
        rows = text_ids[np.argsort(-lengths)]
        positions = ends[rows]
        for n_active in len(text_ids) - np.cumsum(np.bincount(lengths))[:-1]:
            rows = rows[:n_active]
            positions = positions[:n_active] - 1
            runs = np.searchsorted(self.run_starts, rows, "right") - 1
            offset_in_run = rows - self.run_starts[runs]
            neighbours[0, positions] = np.where(
                offset_in_run == 0, self.samples[0, runs], _EXTENDED
            )
            neighbours[1, positions] = np.where(
                rows + 1 == self.run_starts[runs + 1], self.samples[1, runs], _EXTENDED
            )
            rows = self.targets[runs] + offset_in_run
        return self.texts.with_values(
            np.maximum(*map(self._match_lengths, neighbours))
        ).take(text_ids)

    def _match_lengths(self, neighbours: np.ndarray) -> np.ndarray:
        sampled = np.flatnonzero(neighbours != _EXTENDED)
        match_ends = sampled + self._common_prefixes(sampled, neighbours[sampled])
        return np.repeat(match_ends, np.diff(sampled, prepend=-1)) - np.arange(
            len(neighbours)
        )

    def _common_prefixes(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        remaining = np.repeat(
            self.texts.offsets[1:] - 1, self.texts.lengths
        ) - np.arange(len(self.texts.values))
        chunks = uint64_windows(self.texts.values)
        limits = np.minimum(remaining[first], remaining[second])
        lengths = np.zeros(len(first), np.int64)
        active = np.arange(len(first))
        while len(active):
            difference = (
                chunks[first[active] + lengths[active]]
                ^ chunks[second[active] + lengths[active]]
            )
            lengths[active] += np.bitwise_count(~difference & (difference - 1)) // 8
            active = active[(difference == 0) & (lengths[active] < limits[active])]
        return np.minimum(lengths, limits)
