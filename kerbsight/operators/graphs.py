"""Connected components and ancestry as iterative joins. Both take O(log n) iterations in the size of the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from kerbsight.storage import Store, checkpoint, scratch_tables


def _compress_paths(pointers: DataFrame, store: Store) -> DataFrame:
    """Map every ``node`` of a forest directly to its root. Roots have no row."""
    while True:
        parent_pointers = pointers.selectExpr("node AS label", "label AS higher")
        joined = store(pointers.join(parent_pointers, "label", "left"))
        pointers = joined.selectExpr("node", "coalesce(higher, label) AS label")
        if joined.filter("higher IS NOT NULL").isEmpty():
            return pointers


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``label``, the smallest node in its component, given edges from ``a`` to ``b``.

    The smallest node of each component has no row. Each iteration links every node to its smallest lower neighbour,
    contracts the resulting trees to their roots, and repeats on the remaining edges.
    """
    labels = edges.selectExpr("a AS node", "b AS label").limit(0)
    with scratch_tables(edges.sparkSession, "components") as store:
        while True:
            edges = store(
                edges.filter("a != b")
                .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
                .distinct()
            )
            if edges.isEmpty():
                return checkpoint(labels)
            roots = _compress_paths(
                store(edges.groupBy("a").agg(F.min("b")).toDF("node", "label")), store
            )
            labels = store(relabel(labels, "label", roots).unionByName(roots))
            edges = relabel(relabel(edges, "a", roots), "b", roots)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.selectExpr(f"node AS {column}", "label AS new_label")
    return (
        df.join(mapping, column, "left")
        .withColumn(column, coalesce("new_label", column))
        .select(*df.columns)
    )


def _pointer_jump(paths: DataFrame) -> DataFrame:
    """Extend each node's ancestor and descendant aggregates from ``k`` levels to ``2 * k``."""
    ancestors = paths.select(
        col("node").alias("next"),
        struct("next", "last", "smallest", "steps", "total").alias("far"),
    )
    descendants = (
        paths.filter("next IS NOT NULL")
        .groupBy(col("next").alias("node"))
        .agg(expr("sum(family) AS deeper"))
    )
    updated = paths.join(descendants, "node", "left").withColumn(
        "family", expr("family + coalesce(deeper, 0)")
    )
    extended = updated.join(ancestors, "next").selectExpr(
        "node",
        "parent",
        "far.next AS next",
        "far.last AS last",
        "least(smallest, far.smallest) AS smallest",
        "steps + far.steps AS steps",
        "total + far.total AS total",
        "family",
    )
    return extended.unionByName(updated.filter("next IS NULL").drop("deeper"))


def ancestry(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links from every ``node`` by pointer doubling. A parent must be an existing node or null.

    Returns ``root``, ``depth`` and ``total`` (the sum of ``weight`` over the node and its ancestors), all null if the
    path enters a cycle, and ``n_descendants``, the number of other nodes whose path reaches this node.
    """
    paths = nodes.selectExpr(
        "node",
        "parent",
        "parent AS next",
        "node AS last",
        "node AS smallest",
        "1L AS steps",
        "weight AS total",
        "1L AS family",
    )
    with scratch_tables(nodes.sparkSession, "ancestry") as store:
        paths = store(paths)
        hops, n_active, prev_n_active = (
            1,
            paths.filter("next IS NOT NULL").count(),
            None,
        )
        # If no path finishes in an iteration, the rest are cyclic. Continue until each has traversed its full cycle.
        while n_active and (n_active != prev_n_active or hops < n_active):
            paths = store(_pointer_jump(paths))
            hops, n_active, prev_n_active = (
                2 * hops,
                paths.filter("next IS NOT NULL").count(),
                n_active,
            )
        paths = checkpoint(paths)

    rooted = paths.filter("next IS NULL").selectExpr(
        "node",
        "parent",
        "last AS root",
        "int(steps - 1) AS depth",
        "total",
        "family - 1 AS n_descendants",
    )
    if not n_active:
        return rooted
    cyclic = paths.filter("next IS NOT NULL")
    target_counts = (
        cyclic.groupBy(col("next").alias("node"))
        .count()
        .join(cyclic.select("node", "smallest"), "node")
    )
    component_sizes = target_counts.groupBy("smallest").agg(
        F.sum("count").alias("reaching_cycle")
    )
    cycle_nodes = target_counts.join(component_sizes, "smallest").select(
        "node", "reaching_cycle"
    )
    unrooted = cyclic.join(cycle_nodes, "node", "left").selectExpr(
        "node", "parent", "coalesce(reaching_cycle, family) - 1 AS n_descendants"
    )
    return rooted.unionByName(unrooted, allowMissingColumns=True)
