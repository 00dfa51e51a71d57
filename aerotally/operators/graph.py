"""Graph algorithms implemented as iterative joins, run on many graphs at once.

``edges`` has the columns ``origin`` and ``dest``, plus the ``graph_keys`` columns that identify each
graph. All must be non-null. Iterations are checkpointed to limit recomputation after executor loss.
"""

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, lit, when

from aerotally.operators.broadcast import broadcast_if_small
from aerotally.workspace import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def nodes(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Return the distinct ``airport`` nodes of each graph."""
    return edges.select(
        *graph_keys, explode(array("origin", "dest")).alias("airport")
    ).distinct()


def pagerank(
    edges: DataFrame, graph_keys: Sequence[str], iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each airport's weighted PageRank ``score`` after ``iterations`` iterations.

    Edges must be distinct and have a ``weight``. The score of a dangling node (an airport with no
    outgoing edges) is redistributed evenly across its graph.
    """
    edges = materialize(edges)
    airports = nodes(edges, graph_keys)
    normalized_weight = col("weight") / F.sum("weight").over(
        Window.partitionBy(*graph_keys, "origin")
    )
    routes = edges.select(
        *graph_keys,
        col("origin").alias("airport"),
        "dest",
        normalized_weight.alias("share"),
    )
    # Zero-weight self-loops keep airports with no incoming edges in the result.
    self_loops = airports.withColumns({"dest": col("airport"), "share": lit(0.0)})
    transitions = broadcast_if_small(materialize(routes.unionByName(self_loops)))

    graph_window = Window.partitionBy(*graph_keys)
    incoming_score = (damping * F.sum(col("score") * col("share"))).alias("received")
    # Scores sum to 1, so any mass not propagated along an edge is redistributed evenly.
    score = col("received") + (1 - F.sum("received").over(graph_window)) / F.count(
        "*"
    ).over(graph_window)

    scores = airports.withColumn("score", 1 / F.count("*").over(graph_window))
    for iteration in range(1, iterations + 1):
        scores = (
            scores.join(transitions, [*graph_keys, "airport"])
            .groupBy(*graph_keys, "dest")
            .agg(incoming_score)
            .select(*graph_keys, col("dest").alias("airport"), score.alias("score"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores


def shortest_paths(
    direct_paths: DataFrame,
    keys: Sequence[str],
    cost_col: str,
    extend_paths: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find the minimum path cost per ``keys``, and the fewest ``legs`` that achieve it.

    ``direct_paths`` holds the one-leg paths, and ``extend_paths`` extends paths by one leg. Only
    paths that improved in the previous iteration are extended, until convergence (Bellman-Ford).
    """
    paths = direct_paths.select(*keys, cost_col, lit(1).alias("legs"))
    for legs in count(1):
        previous_cost = F.min(when(col("legs") < legs, col(cost_col)))
        min_legs = when(F.min(cost_col) == previous_cost, F.min("legs")).otherwise(legs)
        paths = materialize(
            paths.groupBy(*keys).agg(
                F.min(cost_col).alias(cost_col), min_legs.alias("legs")
            )
        )
        improved_paths = paths.filter(col("legs") == legs).drop("legs")
        if improved_paths.isEmpty():
            return paths
        extended_paths = extend_paths(improved_paths).select(
            *keys, cost_col, lit(legs + 1).alias("legs")
        )
        paths = paths.unionByName(extended_paths)


def hop_counts(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Find the fewest ``legs`` from each ``origin`` to every other reachable airport ``dest``.

    While the frontier (the longest paths found so far) is large, it is extended by one edge. Once
    it is small, it is extended by all known paths, which doubles the depth in one iteration.
    """
    endpoints_differ = col("origin") != col("dest")
    paths = direct_paths = materialize(
        edges.filter(endpoints_differ).distinct().withColumn("legs", lit(1))
    )
    depth = 1
    frontier_size = edge_count = direct_paths.count()
    while frontier_size:
        extensions, depth_increment = (
            (paths, depth) if frontier_size <= edge_count else (direct_paths, 1)
        )
        extended_paths = (
            paths.filter(col("legs") == depth)
            .select(*graph_keys, "origin", col("dest").alias("via"))
            .join(extensions.withColumnRenamed("origin", "via"), [*graph_keys, "via"])
            .filter(endpoints_differ)
            .select(*graph_keys, "origin", "dest", (col("legs") + depth).alias("legs"))
        )
        paths_by_pair = paths.unionByName(extended_paths).groupBy(
            *graph_keys, "origin", "dest"
        )
        paths = materialize(paths_by_pair.agg(F.min("legs").alias("legs")))
        depth += depth_increment
        frontier_size = paths.filter(col("legs") == depth).count()
    return paths


def connected_components(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Label each ``airport`` with the minimum airport of its weakly connected ``component``.

    Alternates large-star and small-star operations until every component is a star centred on its
    minimum node. This converges in few iterations even on long chains (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014).
    """
    edges = materialize(edges.distinct())
    current_edges = edges.filter(col("origin") != col("dest"))
    origin, dest = col("origin"), col("dest")
    min_node = least(
        origin, F.min(dest).over(Window.partitionBy(*graph_keys, "origin"))
    )
    while True:
        large_stars = (
            _symmetrize_edges(current_edges, graph_keys)
            .withColumn("lowest", min_node)
            .filter(dest > origin)
            .select(*graph_keys, dest.alias("origin"), col("lowest").alias("dest"))
        )
        small_stars = large_stars.withColumn("lowest", min_node).select(
            *graph_keys,
            explode(array(origin, dest)).alias("origin"),
            col("lowest").alias("dest"),
        )
        current_edges = materialize(small_stars.filter(origin != dest).distinct())
        if _is_star_forest(current_edges, graph_keys):
            break
    roots = current_edges.withColumnRenamed("origin", "airport")
    members = nodes(edges, graph_keys).join(roots, [*graph_keys, "airport"], "left")
    return members.select(
        *graph_keys, "airport", coalesce(dest, "airport").alias("component")
    )


def _symmetrize_edges(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    return edges.selectExpr(
        *graph_keys, "stack(2, origin, dest, dest, origin) AS (origin, dest)"
    )


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every airport with multiple neighbours sorts before all of them."""
    return (
        _symmetrize_edges(edges, graph_keys)
        .groupBy(*graph_keys, "origin")
        .agg(F.count("*").alias("neighbours"), F.min("dest").alias("lowest"))
        .filter("neighbours > 1 AND lowest < origin")
        .isEmpty()
    )
