"""NumPy views of Arrow record batches for vectorized processing within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and each input's index into them. Uses hashing, which is faster than sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences in a flat array. Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged byte array from a string or binary column. Nulls become empty sequences."""
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = pc.fill_null(column, b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each given position in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.offsets)

    def take(self, rows: np.ndarray) -> RaggedArray:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def keep(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values with a boolean mask, preserving the number of sequences."""
        positions = np.flatnonzero(mask)
        return RaggedArray(
            self.values[positions], np.searchsorted(positions, self.offsets)
        )

    def sums(self, dtype: type) -> np.ndarray:
        totals = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def slices(
        self, chunk_size: int, boundaries: np.ndarray | None = None
    ) -> Iterator[tuple[slice, RaggedArray]]:
        """Yield chunks of consecutive rows, with about ``chunk_size`` values per chunk, to bound memory usage.

        Rows are never split. If ``boundaries`` is given, chunks start and end only at those row indices.
        """
        boundaries = np.arange(len(self) + 1) if boundaries is None else boundaries
        boundary_offsets = self.offsets[boundaries]
        start = 0
        while start < len(boundaries) - 1:
            end = max(
                start + 1,
                np.searchsorted(
                    boundary_offsets, boundary_offsets[start] + chunk_size, "right"
                )
                - 1,
            )
            offsets = self.offsets[boundaries[start] : boundaries[end] + 1]
            chunk = RaggedArray(
                self.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            yield slice(int(boundaries[start]), int(boundaries[end])), chunk
            start = end

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array of each sequence's raw bytes, without copying the values."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(self.values)],
        )


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input sorted by an integer ``key`` so that no group is split. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def ascii_lowercase(content: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return content | (content - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def uint64_windows(content: np.ndarray) -> np.ndarray:
    """Return the zero-padded 8-byte window at every offset, including the end, as a little-endian uint64."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    return np.ndarray(len(content) + 1, "<u8", padded, strides=1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: RaggedArray) -> RaggedArray:
    """Compute a 64-bit hash of each word in each text, splitting on ASCII whitespace and ignoring ASCII case."""
    content = ascii_lowercase(texts.values)
    in_word = (content != ord(" ")) & (
        content - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    is_continuation = np.zeros(len(content) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    lengths = np.flatnonzero(in_word & ~is_continuation[1:]) + 1 - starts

    chunks = uint64_windows(content)
    hashes = splitmix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_chunks)
    byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[word_indices] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
    )
    np.add.at(
        hashes,
        word_indices,
        splitmix64(splitmix64(tail_chunks) + byte_offsets.view(np.uint64)),
    )
    return RaggedArray(
        splitmix64(hashes + lengths.view(np.uint64)),
        np.searchsorted(starts, texts.offsets),
    )
