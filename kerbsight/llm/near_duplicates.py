"""Near-duplicate detection using MinHash LSH banding, candidate verification and connected components.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Nodes that share a band fall into the same bucket. Buckets with the same minimum node id (the *hub*) are merged
   into a *neighbourhood*, which avoids comparing a pair once per shared band.
3. Neighbourhoods are split into tiles of bounded size. Verifying a tile yields a spanning forest instead of all pairs.
4. If a neighbourhood spans several tiles, cross-tile pairs that could still connect two components are also
   verified. Buckets are never capped, so no edges are lost in large buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from kerbsight.llm.batches import (
    RaggedArray,
    rows_to_binary,
    run_offsets,
    rebatch_by_key,
)
from kerbsight.llm.components import connected_components
from kerbsight.llm.frames import unique_column_name
from kerbsight.llm.minhash import MinHash
from kerbsight.operators.skew import allow_skew_split
from kerbsight.storage import Store, scratch_tables, materialize

_SLICE_BYTES = 1 << 19
# Fixed per-document cost added to the shingle count. Limits the number of short documents in a tile.
_DOCUMENT_OVERHEAD = 256


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per ``node`` with its ``content`` hash and shingle set ``size``, ``digest`` and ``signature``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in RaggedArray.of_bytes(batch["text"]).slices(_SLICE_BYTES):
                shingle_sets = minhash.shingle_sets(chunk)
                yield pa.record_batch(
                    {
                        "node": batch["node"][rows],
                        "content": batch["content"][rows],
                        "size": shingle_sets.lengths,
                        "digest": [
                            xxhash.xxh3_128_digest(shingle_sets[row])
                            for row in range(len(shingle_sets))
                        ],
                        "signature": rows_to_binary(minhash.signatures(shingle_sets)),
                    }
                )

    sketches = texts.mapInArrow(
        sketch_batches,
        "node BIGINT, content BIGINT, size BIGINT, digest BINARY, signature BINARY",
    )
    first_sketch = F.min(struct("content", "size", "digest", "signature"))
    return (
        sketches.groupBy("node")
        .agg(first_sketch.alias("first"))
        .select("node", "first.*")
    )


def _find_lsh_neighbourhoods(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``hub``, ``node`` and ``size`` for every node that shares an LSH band with another node."""
    band_bytes = 2 * minhash.band_rows
    bucket_keys = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(minhash.bands)
    ]
    node_buckets = sketches.select(
        "node", "size", explode(array(*bucket_keys)).alias("bucket")
    )
    hubs = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("hub"), count("*").alias("n"))
        .filter("n > 1")
    )
    members = node_buckets.join(
        allow_skew_split(hubs, "bucket").hint("shuffle_hash"), "bucket"
    )
    return members.select("hub", "node", "size").distinct()


def _n_blocks(shingles_per_block: int, condition: Column | bool = True) -> Column:
    # Documents cannot be split, so cap their weight to keep the block count from exceeding the document count.
    weight = least(col("size") + _DOCUMENT_OVERHEAD, lit(shingles_per_block / 2))
    return ceil(F.sum(when(lit(condition), weight).otherwise(0)) / shingles_per_block)


def _assign_block(n_blocks_col: str) -> Column:
    return pmod(xxhash64("hub", "node"), col(n_blocks_col))


def _verify_candidate_edges(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between the labels of similar nodes. ``assignments`` maps ``node`` to ``label`` and ``tiles``."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            tiles = table["tile"].to_numpy()
            labels = table["label"].to_numpy()
            for rows, chunk in RaggedArray.of_bytes(table["text"]).slices(
                _SLICE_BYTES, run_offsets(tiles)
            ):
                merged = minhash.merge_labels(
                    chunk, labels[rows], run_offsets(tiles[rows])
                )
                changed = merged != labels[rows]
                yield pa.record_batch(
                    {"node": labels[rows][changed], "component": merged[changed]}
                )

    tiled_texts = texts.join(assignments.hint("shuffle_hash"), "node").select(
        explode("tiles").alias("tile"), "label", "text"
    )
    return (
        tiled_texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_tiles, "node BIGINT, component BIGINT")
    )


def _assign_intra_block_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign one tile per neighbourhood block. The hub is replicated to each to connect duplicates across blocks."""
    assignments = members.join(block_counts, "hub")
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    hashed_block = array(_assign_block("n_blocks"))
    node_blocks = when(col("node") == col("hub"), all_blocks).otherwise(hashed_block)
    tiles = transform(node_blocks, lambda block: xxhash64("hub", block))
    return assignments.select("node", col("node").alias("label"), tiles.alias("tiles"))


def _find_unmatchable_nodes(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return nodes with too many unshared shingles to reach the similarity threshold with any other member.

    This prunes large buckets caused by a passage that otherwise different documents have in common.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in RaggedArray.of_bytes(batch["text"]).slices(_SLICE_BYTES):
                shingle_sets = minhash.shingle_sets(chunk)
                nodes = np.repeat(batch["node"][rows].to_numpy(), shingle_sets.lengths)
                yield pa.record_batch(
                    {"shingle": shingle_sets.values.view(np.int64), "node": nodes}
                )

    sizes = members.select("node", "size").distinct()
    shingles = texts.join(sizes, "node", "left_semi").mapInArrow(
        explode_shingles, "shingle BIGINT, node BIGINT"
    )
    unshared = (
        shingles.groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("n"))
        .filter("n = 1")
    )
    unshared_counts = unshared.groupBy("node").count().join(sizes, "node")
    return unshared_counts.filter(
        f"100 * (size - count) < {minhash.threshold_pct} * size"
    ).select("node")


def _assign_cross_block_tiles(
    members: DataFrame, shingles_per_block: int, store: Store
) -> DataFrame:
    """Assign tiles covering all pairs in a neighbourhood, except pairs that share its most common ``label``."""
    label_counts = members.groupBy("hub", "label").count()
    top_labels = label_counts.groupBy("hub").agg(
        F.max(struct("count", "label"))["label"].alias("leading")
    )
    members = store(members.join(allow_skew_split(top_labels, "hub"), "hub"))
    is_unresolved = col("label") != col("leading")
    block_counts = members.groupBy("hub").agg(
        _n_blocks(shingles_per_block, is_unresolved).alias("n_open"),
        _n_blocks(shingles_per_block, ~is_unresolved).alias("n_settled"),
    )
    assignments = members.join(
        allow_skew_split(block_counts.filter("n_open > 0"), "hub"), "hub"
    ).withColumn(
        "block",
        when(is_unresolved, _assign_block("n_open")).otherwise(
            col("n_open") + _assign_block("n_settled")
        ),
    )
    n_paired_blocks = col("n_open") + when(is_unresolved, col("n_settled")).otherwise(0)
    paired_blocks = array_remove(sequence(lit(0), n_paired_blocks - 1), col("block"))
    tiles = transform(
        paired_blocks,
        lambda other: xxhash64("hub", least("block", other), greatest("block", other)),
    )
    return assignments.select("node", "label", tiles.alias("tiles"))


def _find_duplicate_components(
    sketches: DataFrame,
    all_texts: DataFrame,
    minhash: MinHash,
    shingles_per_block: int,
    store: Store,
) -> DataFrame:
    members = store(_find_lsh_neighbourhoods(sketches, minhash))
    candidate_keys = (
        sketches.select("node", "content")
        .join(members, "node", "left_semi")
        .hint("shuffle_hash")
    )
    texts = all_texts.join(
        candidate_keys, ["node", "content"], "left_semi"
    ).dropDuplicates(["node", "content"])
    texts = store(texts.drop("content"))
    block_counts = store(
        members.groupBy("hub").agg(_n_blocks(shingles_per_block).alias("n_blocks"))
    )
    components = connected_components(
        _verify_candidate_edges(
            _assign_intra_block_tiles(members, block_counts), texts, minhash
        ),
        store,
    )

    split_hubs = block_counts.filter("n_blocks > 1")
    if split_hubs.isEmpty():
        return components
    split_members = store(members.join(split_hubs, "hub", "left_semi"))
    split_members = split_members.join(
        _find_unmatchable_nodes(split_members, texts, minhash), "node", "left_anti"
    ).join(components, "node", "left")
    split_members = store(
        split_members.select(
            "hub", "node", "size", coalesce("component", "node").alias("label")
        )
    )
    edges = _verify_candidate_edges(
        _assign_cross_block_tiles(split_members, shingles_per_block, store),
        texts,
        minhash,
    )
    return connected_components(components.unionByName(edges), store)


def find_near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    shingles_per_block: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning ``n_shingles``, ``component_id`` and ``kept`` per integer id.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that document. Every edge
    is verified on full shingle sets, and the similarity threshold is inclusive. ``shingles_per_block`` is the
    approximate block size; it bounds task memory and does not affect the result.

    Texts that are null or contain no words have no shingles and match nothing. Long texts are not truncated. Rows with
    the same id are deduplicated to the text with the smallest hash. Rows with a null id are dropped.
    """
    texts = docs.filter(col(id_col).isNotNull()).select(
        col(id_col).cast("long").alias("node"),
        xxhash64(text_col).alias("content"),
        col(text_col).cast("binary").alias("text"),
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_sketches(texts, minhash))
        first_sketch = F.min(struct("node", "content", "size", "signature")).alias(
            "first"
        )
        unique_sketches = store(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(first_sketch)
            .select("digest", "first.*")
        )
        labelled = unique_sketches.join(
            _find_duplicate_components(
                unique_sketches, texts, minhash, shingles_per_block, store
            ),
            "node",
            "left",
        )
        labels = labelled.select(
            "digest", coalesce("component", "node").alias("component")
        )
        component = coalesce("component", "node")
        return materialize(
            sketches.join(labels, "digest", "left").select(
                col("node").alias(id_col),
                col("size").alias("n_shingles"),
                component.alias("component_id"),
                (component == col("node")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group found by :func:`find_near_duplicate_groups`."""
    canonical_ids = (
        find_near_duplicate_groups(docs, minhash, id_col=id_col, text_col=text_col)
        .filter("kept")
        .select(id_col)
    )
    canonical_docs = docs.join(
        canonical_ids.hint("shuffle_hash"),
        docs[id_col] == canonical_ids[id_col],
        "left_semi",
    )
    row_num_col = unique_column_name(docs)
    window = Window.partitionBy(id_col).orderBy(xxhash64(text_col))
    return (
        canonical_docs.withColumn(row_num_col, row_number().over(window))
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )
