"""Connected components for graphs with 64-bit node IDs and potentially highly skewed degrees."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from aerotally.llm.frames import null_safe_join
from aerotally.workspace import materialize_columnar

LINK_SCHEMA = "node long, root long"


def build_spanning_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Link each non-root node to the smallest node reachable through the edges ``(left, right)``.

    Tasks emit this spanning forest instead of all pairs, so near-duplicates never form a clique.
    """
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``root``; roots get no row.

    Each edge points from a ``node`` to a smaller ``root``. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until the graph is a star forest. Each step is an aggregation
    and a join, so no single task has to collect all the edges of a high-degree node.
    """
    node = col("node")
    root = col("root")
    min_root = col("lowest")
    while True:
        edges = materialize_columnar(edges.distinct())
        if _is_star_forest(edges):
            return edges
        root_lookup = _min_root_per_node(edges).withColumnRenamed("node", "root")
        large_star = null_safe_join(edges, root_lookup, ["root"], "left")
        large_star = large_star.select(node, coalesce(min_root, root).alias("root"))
        # Small-star: link each node and its other smaller neighbours to its smallest neighbour.
        source_node = when(root == min_root, node).otherwise(root)
        small_star = null_safe_join(
            large_star, _min_root_per_node(large_star), ["node"]
        )
        edges = small_star.select(source_node.alias("node"), min_root.alias("root"))


def with_component(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add the ``component`` of ``node_col``, using the :func:`find_connected_components` result."""
    joined = null_safe_join(
        df, roots.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return joined.withColumn("component", coalesce("root", node_col)).drop("root")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_lower)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("n"), F.max("has_lower").alias("inner")
    )
    return degrees.filter(col("inner") & (col("n") > 1)).count() == 0
