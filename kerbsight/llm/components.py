"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step uses a per-node minimum, partially aggregated before the shuffle, and a join whose skewed keys are split by
adaptive query execution. A node's neighbours are never collected into a single adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from kerbsight.operators.skew import allow_skew_split
from kerbsight.storage import Store


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return allow_skew_split(
        edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest")),
        node_col,
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").isEmpty()


def connected_components(input_edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable node.

    Each component's smallest node is omitted. Every iteration is persisted, so executor loss recomputes at most one.
    """
    canonical_edges = (
        input_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = store(canonical_edges.distinct())
    while not _is_star_forest(edges):
        edges = store(small_star(large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")
