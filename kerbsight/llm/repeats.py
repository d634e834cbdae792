"""Exact substring deduplication: find and remove long repeated passages using sharded run-length indexes.

A *window* is ``min_bytes`` consecutive bytes, and its *anchor* is its minimizer, the smallest hash of its k-grams.
Identical windows have the same anchor, so indexing all text with a given anchor finds all their duplicates. A *piece*
is the text covered by consecutive windows that share an anchor.

1. Split the texts into pieces and emit their hashes. A piece whose anchor occurs only once contains no duplicates.
2. Mark identical pieces as duplicates and pass on one representative. This collapses large duplicate groups.
3. Fetch the remaining pieces and shuffle them by anchor. Each shard builds an r-index, streams the pieces through it,
   and marks the positions whose matching statistic is at least ``min_bytes``.
4. If an anchor has too many distinct pieces for one shard, split them again using longer k-grams to separate them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from kerbsight.llm.batches import (
    RaggedArray,
    uint64_windows,
    concat_ranges,
    run_offsets,
    splitmix64,
    rebatch_by_key,
)
from kerbsight.llm.frames import left_join_results, let, row_key
from kerbsight.llm.run_index import RunIndex
from kerbsight.operators.skew import allow_skew_split
from kerbsight.storage import Store, scratch_tables, materialize

_CHUNK_BYTES = 1 << 16
_SHARD_BYTES = 1 << 19
_SLACK_DIVISOR = 16


def _hash_windows(content: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes by repeatedly doubling the hashed length."""
    covered = min(width, 8)
    hashes = uint64_windows(content)[: len(content) - covered + 1] << np.uint64(
        64 - 8 * covered
    )
    while covered < width:
        step = min(covered, width - covered)
        mixed = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15)
        hashes = (mixed ^ (mixed >> 29)) + hashes[step:]
        covered = covered + step
    return splitmix64(hashes).view(np.int64)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _piece_bounds(
    texts: RaggedArray, window: int, slack: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and anchor of each piece. Every window within a text belongs to exactly one piece."""
    hashes = _hash_windows(texts.values, window - slack)
    anchors = _sliding_minima(hashes, slack + 1)
    last_starts = texts.offsets[1:] - window
    bounds = np.concatenate(
        [run_offsets(anchors), texts.offsets[:-1], last_starts + 1]
    ).clip(0, len(anchors))
    # A run extending past its anchor's first occurrence may repeat itself. Split it there so the anchor counts twice.
    past_anchor = np.append(
        np.flatnonzero(hashes[: len(anchors)] == anchors) + 1, len(anchors)
    )
    bounds = np.union1d(
        bounds,
        past_anchor.take(np.searchsorted(past_anchor, bounds, "right"), mode="clip"),
    )
    within_text = bounds[:-1] <= last_starts[texts.rows_at(bounds[:-1])]
    run_starts = bounds[:-1][within_text]
    run_ends = bounds[1:][within_text]
    # In periodic text the same anchor can recur indefinitely, so split long runs.
    n_parts = -(-(run_ends - run_starts) // window)
    starts = np.repeat(run_starts, n_parts) + window * concat_ranges(0, n_parts)
    return (
        starts,
        np.minimum(np.repeat(run_ends, n_parts) - starts, window) + window - 1,
        anchors[starts],
    )


def _iter_overlapping_chunks(
    texts: RaggedArray, window: int
) -> Iterator[tuple[int, RaggedArray]]:
    """Yield overlapping chunks of bounded size with their offsets. Each window is fully contained in exactly one."""
    for start in range(0, len(texts.values) - window + 1, _CHUNK_BYTES):
        content = texts.values[start : start + _CHUNK_BYTES + window - 1]
        first_row, last_row = texts.rows_at(np.array([start, start + len(content) - 1]))
        yield start, RaggedArray(
            content,
            np.clip(texts.offsets[first_row : last_row + 2] - start, 0, len(content)),
        )


def _split_into_pieces(texts: DataFrame, window: int, slack: int) -> DataFrame:
    """Split texts into pieces and return only their metadata. ``origin`` is a text's offset within its document."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch_texts = RaggedArray.of_bytes(batch["bytes"])
            parts = []
            for start, chunk in _iter_overlapping_chunks(batch_texts, window):
                starts, lengths, anchors = _piece_bounds(chunk, window, slack)
                parts.append((start + starts, lengths, anchors))
            starts, lengths, anchors = map(np.concatenate, zip(*parts))
            content, rows = memoryview(batch_texts.values), batch_texts.rows_at(starts)
            pieces = (
                content[start:end]
                for start, end in zip(starts.tolist(), (starts + lengths).tolist())
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(rows)
                        for name in ("key", "origin", "copied")
                    },
                    "start": (starts - batch_texts.offsets[rows]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor": anchors,
                    "digest": np.fromiter(
                        map(xxhash.xxh3_64_intdigest, pieces), np.uint64
                    ).view(np.int64),
                }
            )

    columns = "origin INT, copied BOOLEAN, start INT, length INT, anchor BIGINT, digest BIGINT"
    return texts.mapInArrow(
        split_batches, f"key {texts.schema['key'].dataType.simpleString()}, {columns}"
    )


def _fetch_piece_bytes(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch piece bytes for anchors with multiple distinct pieces, unless all of them are known duplicates."""
    anchors = variants.groupBy("anchor").agg(
        count("*").alias("n_variants"), bool_and("copied").alias("settled")
    )
    candidates = variants.join(
        allow_skew_split(anchors.filter("n_variants > 1 AND NOT settled"), "anchor"),
        "anchor",
    )
    requests = candidates.groupBy("key", "origin").agg(
        collect_list(struct("start", "length", "anchor", "n_variants", "copied")).alias(
            "pieces"
        )
    )

    def with_bytes(content: Column) -> Column:
        return transform(
            "pieces",
            lambda piece: piece.withField(
                "bytes", substring(content, piece["start"] + 1, piece["length"])
            ),
        )

    joined = texts.join(requests.hint("shuffle_hash"), ["key", "origin"])
    pieces = joined.select("key", "origin", inline(let(col("bytes"), with_bytes)))
    return pieces.withColumn("origin", col("origin") + col("start")).drop(
        "start", "length"
    )


def _find_long_matches(pieces: DataFrame, window: int) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "anchor"):
            anchor_offsets = run_offsets(table["anchor"].to_numpy())
            for rows, texts in RaggedArray.of_bytes(table["bytes"]).slices(
                _SHARD_BYTES, anchor_offsets
            ):
                candidates = np.flatnonzero(~table["copied"][rows].to_numpy())
                statistics = RunIndex.build(texts).matching_statistics(candidates)
                edges = np.flatnonzero(
                    np.diff(statistics.values >= window, prepend=False, append=False)
                )
                run_starts, run_ends = edges[0::2], edges[1::2]
                match_rows = statistics.rows_at(run_starts)
                matched = table.select(["key", "origin"]).take(
                    rows.start + candidates[match_rows]
                )
                starts = (
                    matched["origin"].to_numpy()
                    + run_starts
                    - statistics.offsets[match_rows]
                )
                ends = starts + run_ends - run_starts + window - 1
                ranges = {
                    "key": matched["key"],
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                }
                yield from pa.table(ranges).to_batches()

    # Indexing is expensive relative to the data size, so set the partition count explicitly to prevent AQE coalescing.
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = pieces.repartition(n_partitions, "anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(
        match_batches,
        f"key {pieces.schema['key'].dataType.simpleString()}, start INT, end INT",
    )


def _find_repeated_ranges(
    texts: DataFrame, window: int, max_variants: int, store: Store
) -> Iterator[DataFrame]:
    """Yield DataFrames of byte ranges whose union covers exactly the repeated windows."""
    slack = 3 * window // 4
    while True:
        pieces = store(_split_into_pieces(texts, window, slack))
        shared_anchors = allow_skew_split(
            pieces.groupBy("anchor").count().filter("count > 1"), "anchor"
        )
        pieces = store(
            pieces.join(shared_anchors.hint("shuffle_hash"), "anchor", "left_semi")
        )
        variants = pieces.groupBy("anchor", "digest").agg(
            F.min(struct("key", "origin", "start", "length")).alias("first"),
            ((count("*") > 1) | bool_or("copied")).alias("copied"),
        )
        variants = store(variants.select("anchor", "digest", "copied", "first.*"))
        duplicates = pieces.join(
            variants.filter("copied"), ["anchor", "digest"], "left_semi"
        )
        yield duplicates.selectExpr(
            "key", "origin + start AS start", "origin + start + length AS end"
        )

        fetched = store(_fetch_piece_bytes(variants, texts))
        # With zero slack the anchor hashes the entire window, so a skewed anchor cannot be split further.
        is_skewed = (col("n_variants") > max_variants) & lit(slack > 0)
        yield store(_find_long_matches(fetched.filter(~is_skewed), window))
        texts = fetched.filter(is_skewed).select(*texts.columns)
        if texts.isEmpty():
            return
        slack //= _SLACK_DIVISOR


def _merge_overlapping_spans(ranges: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges = ranges.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    ranges = ranges.withColumn(
        "first", F.max(when(col("opens"), col("start"))).over(window_spec)
    )
    spans = ranges.groupBy("key", col("first").alias("start")).agg(
        F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(content)))
    # Joining as strings copies the bytes once, without decoding them.
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    max_variants: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``spans``, the maximal removed UTF-8 byte ranges (``start``, ``end``), and ``kept``, the remaining bytes.

    A byte is removed if it is part of a ``min_bytes`` substring that also occurs elsewhere, in the same document or
    another. All occurrences are removed, including overlapping ones, and matches never cross documents. ``kept`` is
    binary because a span may end mid-character. ``max_variants`` limits shard size and does not affect the result.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. All input rows are preserved,
    even with null or duplicate ids; duplicate rows count as repeats of each other.
    """
    key = row_key(id_col, text_col)
    content = coalesce(col(text_col).cast("binary"), lit(b""))
    texts = docs.select(key, lit(0), lit(False), content).toDF(
        "key", "origin", "copied", "bytes"
    )
    with scratch_tables(docs.sparkSession, "repeats") as store:
        range_dfs = _find_repeated_ranges(
            texts.filter(length("bytes") >= min_bytes), min_bytes, max_variants, store
        )
        spans = materialize(
            _merge_overlapping_spans(reduce(DataFrame.union, range_dfs))
        )
    doc_spans = coalesce("spans", array().cast("ARRAY<STRUCT<start: INT, end: INT>>"))
    deduplicated = when(col("spans").isNull(), content).otherwise(
        let(content, lambda data: _remove_spans(data, doc_spans))
    )
    return left_join_results(docs, key, spans).withColumns(
        {"kept": deduplicated, "spans": doc_spans}
    )
