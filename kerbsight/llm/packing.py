"""Pack tokenized documents into training sequences, splitting only documents that exceed the sequence length.

Each task packs its partition using best-fit decreasing (Ding et al., 2024) and emits the nearly full sequences.
Underfull sequences are then treated as items and repacked at each level of a merge tree. The merges use only sequence
sizes, so the tokens of finished sequences are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from kerbsight.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from kerbsight.llm.frames import limit_arrow_batch_size
from kerbsight.llm.tokens import BatchEncoder
from kerbsight.storage import checkpoint, materialize

Batches = Iterator[pa.RecordBatch]

# A sequence id holds the partition id in its high bits and a per-task counter in this many low bits.
_TASK_SHIFT = 36
_TEXT_BYTES_PER_BATCH = 5 << 20
_MAX_BUFFERED_TOKEN_BYTES = 48 << 20
_ROWS_PER_BATCH = 1024
_MOVES_SCHEMA = "node BIGINT, origin BIGINT, load BIGINT, sequence_id BIGINT, shift BIGINT, open BOOLEAN"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. A sequence holds up to ``capacity`` tokens and is finished at a fill ratio of ``nearly_full``.

    Each step passes up to ``max_carried`` of its least full sequences to the next merge and emits the rest unchanged.
    A merge combines ``fan_in`` steps, so the size of every merge is bounded, including the root.
    """

    capacity: int = 1024
    nearly_full: float = 0.97
    max_carried: int = 128
    fan_in: int = 16


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items largest first into the fullest bin with enough space."""
    bins = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    # Bit r of ``free_space_mask`` is set if some bin has a remaining capacity of exactly r.
    bins_by_free_space: dict[int, list[int]] = {}
    free_space_mask = n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack(
    sizes: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's bin and offset, and whether that bin stays open for the next merge level."""
    bins, offsets = best_fit_decreasing(sizes, config.capacity)
    bin_loads = np.bincount(bins, sizes)
    is_open = bin_loads < config.nearly_full * config.capacity
    is_open[np.argsort(bin_loads, kind="stable")[config.max_carried :]] = False
    return bins, offsets, is_open[bins]


def _split_into_pieces(
    docs: pa.RecordBatch, tokens: RaggedArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    lengths = tokens.lengths + 1
    n_pieces = -(-lengths // capacity)
    doc_idx = np.repeat(np.arange(len(tokens)), n_pieces)
    piece_idx = concat_ranges(0, n_pieces)
    ends = lengths[doc_idx] - capacity * (n_pieces[doc_idx] - 1 - piece_idx)
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "id": docs["id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": RaggedArray(
                np.insert(tokens.values, tokens.offsets[1:], eos_id),
                lengths_to_offsets(ends - starts),
            ).to_binary(),
            "phase": docs["phase"].take(doc_idx),
        }
    )


def _iter_piece_batches(
    batches: Batches, encoder: BatchEncoder, eos_id: int, capacity: int
) -> Batches:
    """Tokenize and split documents, yielding batches of pieces that each belong to a single phase."""
    for batch in batches:
        for rows, texts in RaggedArray.of_bytes(batch["text"]).slices(
            _TEXT_BYTES_PER_BATCH
        ):
            pieces = _split_into_pieces(
                batch[rows], encoder.encode(texts), eos_id, capacity
            )
            yield from (
                pieces[start:end]
                for start, end in pairwise(run_offsets(pieces["phase"].to_numpy()))
            )


def _iter_packing_pools(
    batches: Batches, capacity: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield groups of pieces to pack together. Full pieces already fill a sequence, so only short ones are buffered."""
    for _, phase_batches in groupby(batches, lambda pieces: pieces["phase"][0]):
        buffer, buffered_bytes = [], 0
        for pieces in phase_batches:
            is_full = pieces["length"].to_numpy() == capacity
            if is_full.any():
                yield [pieces.filter(is_full)]
            if not is_full.all():
                buffer.append(pieces.filter(~is_full))
                buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= _MAX_BUFFERED_TOKEN_BYTES:
                yield buffer
                buffer, buffered_bytes = [], 0
        if buffer:
            yield buffer


def _pack_partitions(
    texts: DataFrame, tokenizer_path: str, eos_id: int, config: PackingConfig
) -> DataFrame:
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Batches) -> Batches:
        next_id = TaskContext.get().partitionId() << _TASK_SHIFT
        encoder = BatchEncoder(tokenizer_broadcast.value)
        for pool in _iter_packing_pools(
            _iter_piece_batches(batches, encoder, eos_id, config.capacity),
            config.capacity,
        ):
            pieces = pa.Table.from_batches(pool)
            bins, offsets, is_open = _pack(pieces["length"].to_numpy(), config)
            for name, column in (
                ("sequence_id", next_id + bins),
                ("offset", offsets),
                ("open", is_open),
            ):
                pieces = pieces.append_column(name, pa.array(column))
            next_id += int(bins.max()) + 1
            yield from pieces.to_batches(_ROWS_PER_BATCH)

    columns_ddl = "piece INT, start LONG, length LONG, ids BINARY, phase LONG, sequence_id LONG, offset LONG, open BOOLEAN"
    return texts.mapInArrow(
        pack_partition,
        f"id {texts.schema['id'].dataType.simpleString()}, {columns_ddl}",
    )


def _merge_underfull_sequences(
    open_pieces: DataFrame, config: PackingConfig
) -> DataFrame:
    """Map each underfull sequence (``origin``) to its merged ``sequence_id`` and its offset in it (``shift``)."""

    def repack_group(group: pa.Table) -> pa.Table:
        sequence_ids, item_idx = np.unique(
            group["sequence_id"].to_numpy(), return_inverse=True
        )
        bins, offsets, is_open = _pack(
            np.bincount(item_idx, group["load"].to_numpy()).astype(np.int64), config
        )
        _, first_item_idx = np.unique(bins, return_index=True)
        updated_columns = [
            sequence_ids[first_item_idx][bins[item_idx]],
            group["shift"].to_numpy() + offsets[item_idx],
            is_open[item_idx],
        ]
        return pa.table(
            [group["node"], group["origin"], group["load"], *updated_columns],
            group.column_names,
        )

    sequence_lengths = open_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("load")
    )
    node_expr = f"shiftright(sequence_id, {_TASK_SHIFT}) AS node"
    level = checkpoint(
        sequence_lengths.selectExpr(
            node_expr,
            "sequence_id AS origin",
            "load",
            "sequence_id",
            "0L AS shift",
            "true AS open",
        )
    )
    max_node = level.agg(F.max("node")).first()[0] or 0
    finished = []
    while True:
        max_node //= config.fan_in
        merge_input = level.filter("open").withColumn(
            "node", expr(f"node div {config.fan_in}")
        )
        level = checkpoint(
            merge_input.groupBy("node").applyInArrow(repack_group, _MOVES_SCHEMA)
        )
        finished.append(level.filter("NOT open") if max_node else level)
        if not max_node:
            return reduce(DataFrame.union, finished).select(
                "origin", "sequence_id", "shift"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
    phase: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The output columns are the id, ``piece``, ``start``, ``length``, ``ids``, ``phase``, ``sequence_id`` and ``offset``.
    ``eos_id`` is appended to each document's tokens. Documents that exceed the capacity are split into full-length
    pieces, except that the first may be shorter. ``ids`` holds little-endian uint32 token ids, ``start`` is the piece's
    token offset in the document, and pieces in a sequence are contiguous from offset 0.

    ``phase`` identifies a stage of the training order and defaults to 0 if null or omitted. Phases are packed
    separately to preserve that order; only underfull sequences are merged across phases.

    A null or empty text yields just the EOS token. Rows with null or duplicate ids are still packed, and other
    columns are ignored. Pieces of equal length are placed in input order. Assignments are materialized before use,
    so they stay consistent across task retries.
    """
    phase = coalesce(lit(phase).cast("long"), lit(0))
    texts = docs.select(id_col, phase, col(text_col).cast("binary")).toDF(
        "id", "phase", "text"
    )
    with limit_arrow_batch_size(docs.sparkSession):
        pieces = materialize(_pack_partitions(texts, tokenizer_path, eos_id, config))
    open_pieces = pieces.filter("open")
    repacked = open_pieces.withColumnRenamed("sequence_id", "origin").join(
        _merge_underfull_sequences(open_pieces, config), "origin"
    )
    repacked = repacked.withColumn("offset", col("offset") + col("shift")).select(
        *pieces.columns
    )
    return (
        pieces.filter("NOT open")
        .union(repacked)
        .drop("open")
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id`` with its earliest ``phase``, token ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.min("phase").alias("phase"), sorted_pieces.alias("parts")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "phase",
        token_ids.alias("ids"),
        col("parts.offset").alias("offsets"),
    )
