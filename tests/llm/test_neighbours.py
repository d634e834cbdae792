"""Tests for nearest neighbour search against a brute-force reference. Recall must be 1."""

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from kerbsight.llm import queries
from kerbsight.llm.neighbours import (
    QuantisedVectors,
    distance_bounds,
    find_nearest_neighbours,
)
from tests.llm.corpus import get_executed_plan, with_conflicting_columns
from tests.support import assert_same_table, get_data_dir, rows

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


@pytest.mark.parametrize("dimensions", [1, 64, 1500])
def test_distance_bounds_hold_at_any_scale(dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(60, dimensions)) * 10.0 ** rng.integers(-20, 20, (60, 1))
    quantised = QuantisedVectors.of(
        pa.table({"id": np.arange(60), "vector": vectors.tolist()})
    )
    lower, upper = distance_bounds(quantised, quantised)
    exact = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    assert (
        quantised.codes.dtype == np.int8
        and (lower <= exact).all()
        and (exact <= upper).all()
    )
    assert np.median((upper - lower)[exact > 0] / exact[exact > 0]) < 0.05


@pytest.mark.parametrize("block_values", [1 << 23, 400])
def test_full_recall_with_duplicates_and_tight_clusters(spark, block_values):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 12))
    vectors[:300], vectors[300:500] = vectors[0], vectors[300] + rng.normal(
        0, 1e-4, (200, 12)
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 15 = 0"),
        embeddings_df,
        block_values=block_values,
    )
    expected = []
    for query_id in range(0, 900, 15):
        candidates = sorted(
            (math.dist(vectors[query_id], vector), n)
            for n, vector in enumerate(vectors)
            if n != query_id
        )
        expected += [
            (query_id, rank, n, pytest.approx(distance, rel=1e-12))
            for rank, (distance, n) in enumerate(candidates[:10], 1)
        ]
    assert rows(neighbours_df) == expected
    assert not any(
        operator in get_executed_plan(neighbours_df)
        for operator in ("Cartesian", "NestedLoop", "Broadcast")
    )


def test_ties_between_duplicate_vectors_are_broken_by_id_for_any_query(spark):
    embeddings_df = spark.range(20_000).selectExpr(
        "id AS vec_id", "array(1F, 2F) AS embedding"
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id < 40 OR vec_id = 19999"), embeddings_df, k=1
    )
    assert rows(neighbours_df) == [
        (query_id, 1, int(query_id == 0), 0) for query_id in (*range(40), 19_999)
    ]


def test_embedding_neighbours_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.EMBEDDING_NEIGHBOURS_SQL).to_arrow_table()
    assert_same_table(queries.embedding_neighbours(spark, data_dir).toArrow(), expected)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [0.0, -4.0]),
        (4, [1.0] * 5000),
    ]
    df = spark.createDataFrame(
        [*valid_rows, (None, [3.0, 0.0]), *enumerate(invalid_vectors, 10)],
        EMBEDDING_SCHEMA,
    )
    df = with_conflicting_columns(df, "id", "vector", "block", "score", "rank")
    assert rows(find_nearest_neighbours(df, df)) == [
        (1, 1, 2, 5),
        (1, 2, 3, 5),
        (2, 1, 1, 5),
        (2, 2, 3, 8),
        (3, 1, 1, 5),
        (3, 2, 2, 8),
    ]
    assert rows(
        find_nearest_neighbours(df.filter("vec_id = 4"), df, skip_self=False)
    ) == [(4, 1, 4, 0)]
    assert (
        find_nearest_neighbours(df, df.limit(0)).isEmpty()
        and find_nearest_neighbours(df.limit(0), df).isEmpty()
    )
