"""Exact k-nearest-neighbour search using a block matrix join on 8-bit quantised vectors.

Queries and candidates are hash-partitioned into blocks, with one task per block pair. A vector ``x`` is quantised to
``x'``, and by the triangle inequality ``|q - x|`` is within ``|q - q'| + |x - x'|`` of ``|q' - x'|``. One product of
code matrices therefore bounds all distances in a tile. Only pairs whose lower bound could place them in the top ``k``
are recomputed in double precision. The bounds always hold, so no true neighbour is pruned. Bounds cannot distinguish
duplicate vectors, but ties are broken by smallest id, so only the first few duplicates in a block need to be searched.

The cost is proportional to queries times candidates, but nothing is broadcast and task size is bounded.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from kerbsight.llm.batches import concat_ranges, rows_to_binary

NeighbourList = list[tuple[float, int]]

_TILE_QUERIES, _TILE_CANDIDATES = 128, 4096
_MERGE_FAN_IN = 16
# Up to this many dimensions, dot products of codes stay below 2**24, so float32 matrix products are exact integers.
_EXACT_SINGLE_DIMENSIONS = 1040
_ROUNDING_TOLERANCE = 1e-6
_NEIGHBOUR_LIST_SCHEMA = (
    "block BIGINT, query_id BIGINT, scores ARRAY<DOUBLE>, ids ARRAY<BIGINT>"
)


@dataclass(frozen=True)
class QuantisedVectors:
    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squared_norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> QuantisedVectors:
        vectors = (
            pc.list_flatten(table["vector"])
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )
        scales = np.maximum(np.abs(vectors).max(1) / 127, np.finfo(float).tiny)
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        dequantised = codes * scales[:, None]
        squared_norms = (dequantised * dequantised).sum(1)
        errors = np.linalg.norm(
            vectors - dequantised, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(squared_norms)
        return cls(
            table["id"].to_numpy(), vectors, codes, scales, squared_norms, errors
        )


def distance_bounds(
    queries: QuantisedVectors, candidates: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper distance bounds for every query-candidate pair."""
    dtype = np.float32 if queries.codes.shape[1] <= _EXACT_SINGLE_DIMENSIONS else float
    dot_products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    squared_distances = dot_products * (-2 * queries.scales[:, None])
    squared_distances *= candidates.scales
    squared_distances += queries.squared_norms[:, None]
    squared_distances += candidates.squared_norms
    estimates = np.sqrt(
        np.maximum(squared_distances, 0, out=squared_distances), out=squared_distances
    )
    errors = queries.errors[:, None] + candidates.errors
    return estimates - errors, np.add(estimates, errors, out=errors)


def _merge_top_k(
    sorted_lists: Iterable[Iterable[tuple[float, int]]], k: int
) -> NeighbourList:
    return list(islice(heapq.merge(*sorted_lists), k))


def _search_tile(
    queries: QuantisedVectors,
    candidates: QuantisedVectors,
    k: int,
    skip_self: bool,
    top_k: dict[int, NeighbourList],
) -> None:
    lower, upper = distance_bounds(queries, candidates)
    is_self = (queries.ids[:, None] == candidates.ids) & skip_self
    upper[is_self] = np.inf
    query_ids = queries.ids.tolist()
    thresholds = np.array(
        [
            top_k[query_id][-1][0] if len(top_k[query_id]) == k else np.inf
            for query_id in query_ids
        ]
    )
    improved_rows = np.flatnonzero(
        np.count_nonzero(upper < thresholds[:, None], axis=1) >= k
    )
    if len(improved_rows):
        thresholds[improved_rows] = np.partition(upper[improved_rows], k - 1, axis=1)[
            :, k - 1
        ]
    needs_rescore = ~(lower > thresholds[:, None]) & ~is_self
    for row in np.flatnonzero(needs_rescore.any(1)):
        columns = np.flatnonzero(needs_rescore[row])
        diffs = candidates.vectors[columns] - queries.vectors[row]
        distances = np.sqrt((diffs * diffs).sum(1))
        ids = candidates.ids[columns]
        nearest = np.lexsort((ids, distances))[:k]
        top_k[query_ids[row]] = _merge_top_k(
            [
                top_k[query_ids[row]],
                zip(distances[nearest].tolist(), ids[nearest].tolist()),
            ],
            k,
        )


def _to_neighbour_table(block: int, top_k: dict[int, NeighbourList]) -> pa.Table:
    return pa.table(
        {
            "block": pa.array([block] * len(top_k), pa.int64()),
            "query_id": pa.array(list(top_k), pa.int64()),
            "scores": pa.array(
                [[pair[0] for pair in neighbours] for neighbours in top_k.values()],
                pa.list_(pa.float64()),
            ),
            "ids": pa.array(
                [[pair[1] for pair in neighbours] for neighbours in top_k.values()],
                pa.list_(pa.int64()),
            ),
        }
    )


def _limit_duplicate_vectors(table: pa.Table, n_copies: int) -> pa.Table:
    """Keep the ``n_copies`` rows with the smallest ids per distinct vector. All vectors must have the same length."""
    vectors = rows_to_binary(
        pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
    )
    codes = vectors.dictionary_encode().indices.to_numpy()
    order = np.lexsort((table["id"].to_numpy(), codes))
    within_limit = concat_ranges(0, np.bincount(codes)) < n_copies
    return table if within_limit.all() else table.take(order[within_limit])


def _build_tiles(
    table: pa.Table, dimensions: int, tile_size: int, n_copies: int | None = None
) -> list[QuantisedVectors]:
    table = table.filter(pc.equal(pc.list_value_length(table["vector"]), dimensions))
    if n_copies and len(table):
        table = _limit_duplicate_vectors(table, n_copies)
    return [
        QuantisedVectors.of(table.slice(start, tile_size))
        for start in range(0, len(table), tile_size)
    ]


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = col(vector_col)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    df = df.filter(
        col(id_col).isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return df.groupBy(col(id_col).cast("long").alias("id")).agg(
        F.min(vector).alias("vector")
    )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_self: bool = True,
    block_values: int = 1 << 23,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the ``k`` nearest candidates for each query by Euclidean distance.

    The output columns are ``query_id``, ``rank`` (1-based), the candidate id and ``score`` (the distance). Ties are
    broken by smallest id. If there are fewer than ``k`` candidates, all are returned. ``skip_self`` excludes the
    candidate with the same id as the query. ``block_values`` is the approximate number of vector components per block.

    Rows are ignored if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Only vectors of equal length are compared. For duplicate ids, the vector that sorts first is used.
    """

    def count_blocks(df: DataFrame) -> int:
        return max(
            1,
            math.ceil(
                (df.agg(F.sum(array_size(vector_col))).first()[0] or 0) / block_values
            ),
        )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        df = _select_valid_vectors(df, id_col, vector_col).withColumn(
            partition_col, pmod(xxhash64("id"), lit(n_partitions))
        )
        return df.withColumn(
            replica_col, explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        )

    def search_block_pair(
        key: tuple, query_rows: pa.Table, candidate_rows: pa.Table
    ) -> pa.Table:
        results = [_to_neighbour_table(0, {})]
        for dimensions in pc.unique(
            pc.list_value_length(query_rows["vector"])
        ).to_pylist():
            # Keep k + 1 duplicates because one of them may be the query itself.
            candidate_tiles = _build_tiles(
                candidate_rows, dimensions, _TILE_CANDIDATES, n_copies=k + 1
            )
            for query_tile in _build_tiles(query_rows, dimensions, _TILE_QUERIES):
                top_k: dict[int, NeighbourList] = defaultdict(list)
                for candidate_tile in candidate_tiles:
                    _search_tile(query_tile, candidate_tile, k, skip_self, top_k)
                results.append(_to_neighbour_table(key[0].as_py(), top_k))
        return pa.concat_tables(results)

    def merge_neighbour_lists(key: tuple, table: pa.Table) -> pa.Table:
        by_query = defaultdict(list)
        for row in table.to_pylist():
            by_query[row["query_id"]].append(zip(row["scores"], row["ids"]))
        return _to_neighbour_table(
            key[0].as_py(),
            {
                query_id: _merge_top_k(partials, k)
                for query_id, partials in by_query.items()
            },
        )

    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_batches = count_blocks(queries)
    n_blocks = max(count_blocks(candidates), math.ceil(parallelism / n_batches))
    query_blocks = partition_and_replicate(
        queries, "batch", n_batches, "block", n_blocks
    ).groupBy("block", "batch")
    candidate_blocks = partition_and_replicate(
        candidates, "block", n_blocks, "batch", n_batches
    ).groupBy("block", "batch")
    neighbour_lists = query_blocks.cogroup(candidate_blocks).applyInArrow(
        search_block_pair, _NEIGHBOUR_LIST_SCHEMA
    )

    query_bucket = pmod(xxhash64("query_id"), lit(64 * n_batches))
    while n_blocks > 1:
        n_blocks = math.ceil(n_blocks / _MERGE_FAN_IN)
        merge_input = neighbour_lists.withColumns(
            {"block": expr(f"block div {_MERGE_FAN_IN}"), "share": query_bucket}
        )
        neighbour_lists = merge_input.groupBy("block", "share").applyInArrow(
            merge_neighbour_lists, _NEIGHBOUR_LIST_SCHEMA
        )
    ranked = neighbour_lists.select("query_id", posexplode(arrays_zip("ids", "scores")))
    return ranked.selectExpr("query_id", "pos + 1", "col.ids", "col.scores").toDF(
        "query_id", "rank", id_col, "score"
    )
