"""Approximate nearest neighbours by inner product, using greedy search on an NN-descent graph.

``vectors`` and ``queries`` have a ``vec_id`` and an ``embedding``; other columns are ignored. A row
is skipped if its id or vector is null, or the vector is all zeros or has a null or non-finite
component. Rows are deduplicated by id, keeping the lexicographically smallest vector. Vectors of
different lengths are treated as zero-padded.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    get,
    greatest,
    inline,
    lit,
    size,
    transform,
    xxhash64,
    zip_with,
)

from aerotally.llm.corpus import read_corpus
from aerotally.llm.frames import null_safe_join, releasing_shuffles, stored_for_now
from aerotally.llm.graph_search import beam_search
from aerotally.llm.neighbour_graph import (
    NNDescentConfig,
    build_adjacency_lists,
    to_matrix,
)
from aerotally.operators.ranking import top_k_per_group
from aerotally.workspace import materialize_columnar

# Number of queries checked against brute-force search to measure recall.
_RECALL_SAMPLE_SIZE = 100
# Relative tolerance within which single-precision scores count as tied.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class NeighbourIndex:
    """A graph index for approximate nearest-neighbour search.

    ``rows`` maps each ``vec_id`` to a ``node``; identical vectors share a node. ``graph`` holds
    each node's ``links`` and its original vector as ``point``. ``scale`` is the maximum absolute
    value of any component.
    """

    rows: DataFrame
    graph: DataFrame
    nodes: int
    dimensions: int
    blocks: int
    scale: float


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``recall`` on sampled queries, and the ``beam`` width used."""

    neighbours: DataFrame
    recall: float
    beam: int


def build_index(
    vectors: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourIndex:
    """Build a nearest-neighbour index over all valid vectors."""
    with releasing_shuffles(vectors.sparkSession), ExitStack() as stack:
        with stored_for_now(_get_valid_vectors(vectors)) as valid_df:
            min_ids_df = valid_df.groupBy("vector").agg(F.min("vec_id").alias("node"))
            nodes_df = stack.enter_context(stored_for_now(min_ids_df))
            id_to_node_df = materialize_columnar(_map_ids_to_nodes(valid_df, nodes_df))
        agg_exprs = F.count("*"), F.max(size("vector")), F.max(_max_abs("vector"))
        num_nodes, dimensions, scale = nodes_df.agg(*agg_exprs).first()
        dimensions, scale = dimensions or 1, scale or 1.0
        points_df = nodes_df.withColumnRenamed("vector", "point")
        graph_df = materialize_columnar(
            build_adjacency_lists(points_df, num_nodes, config, scale).drop("edges")
        )
    return NeighbourIndex(
        id_to_node_df, graph_df, num_nodes, dimensions, config.blocks(num_nodes), scale
    )


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    beam: int = 192,
    min_recall: float = 0.93,
) -> SearchResult:
    """Find each query's ``k`` nearest rows (or all, if there are fewer), excluding its own id.

    Each neighbour has a ``query_id``, a 1-based ``rank``, a ``vec_id`` and a double-precision
    ``score`` computed from the original vectors; ties go to the smaller id. Recall is measured
    against brute force on up to 100 queries, and the beam width is doubled until recall reaches
    ``min_recall``.
    """
    if k < 1 or not 0 <= min_recall <= 1:
        raise ValueError(
            f"need k of 1 or more and a recall from 0 to 1: {k}, {min_recall}"
        )
    id_to_node_df = index.rows.select("vec_id", col("node").alias("own"))
    queries_df = (
        _get_valid_vectors(queries)
        .join(id_to_node_df, "vec_id", "left")
        .withColumnRenamed("vec_id", "query")
    )
    queries_df = queries_df.withColumn("scale", _max_abs("vector"))
    frontier = array_compact(array("own")).alias("frontier")
    point = _scale_vector(col("scale"), index.dimensions)
    with releasing_shuffles(queries.sparkSession):
        queries_df = materialize_columnar(
            queries_df.select("query", "vector", point, frontier)
        )
    # Fetch one extra candidate because the results may include the query's own node.
    num_candidates = k + 1
    thresholds = _compute_exact_thresholds(index, queries_df, num_candidates)

    def run_beam_search(df: DataFrame, beam_width: int) -> DataFrame:
        return beam_search(
            index.graph, df, index.blocks, beam_width, 2 * num_candidates, index.scale
        )

    beam = max(beam, 2 * num_candidates)
    while True:
        beams_df = run_beam_search(
            queries_df.filter(col("query").isin(list(thresholds))), beam
        )
        recall = _compute_recall(beams_df, thresholds, min(num_candidates, index.nodes))
        if recall >= min_recall or beam >= index.nodes * index.blocks:
            break
        beam *= 2
    if queries_df.count() > len(thresholds):
        beams_df = run_beam_search(queries_df, beam)
    candidates_df = _select_candidates(beams_df, num_candidates, index.dimensions)
    return SearchResult(_rerank(index, queries_df, candidates_df, k), recall, beam)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return search(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    ).neighbours


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding AS v")
    if dict(typed_df.dtypes)["v"] != "array<float>":
        typed_df = typed_df.withColumn("v", col("v").cast("array<double>"))
    is_finite = forall("v", lambda x: F.abs(x) < float("inf"))
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & is_finite & exists("v", lambda x: x != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("v").alias("vector"))


def _map_ids_to_nodes(valid_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Map each id to its vector's node.

    The first join key is a hash, which sorts much faster than an array.
    """
    hashed_dfs = (
        df.withColumn("hash", xxhash64("vector")) for df in (valid_df, nodes_df)
    )
    return null_safe_join(*hashed_dfs, ["hash", "vector"]).select("vec_id", "node")


def _max_abs(vector_col: str) -> Column:
    return greatest(array_max(vector_col), -array_min(vector_col))


def _scale_vector(scale: Column, dimensions: int) -> Column:
    """Pad or truncate ``vector`` to ``dimensions`` and scale it so products fit in float32."""
    padded = F.slice(
        concat("vector", array_repeat(lit(0.0), dimensions)), 1, dimensions
    )
    return transform(padded, lambda x: (x / scale).cast("float")).alias("point")


def _compute_exact_thresholds(
    index: NeighbourIndex, queries_df: DataFrame, k: int
) -> dict[int, float]:
    """Compute the score of each sampled query's ``k``-th nearest node by brute force."""
    sample = (
        queries_df.orderBy(xxhash64("query"))
        .select("query", "point")
        .limit(_RECALL_SAMPLE_SIZE)
        .toArrow()
    )
    if not len(sample):
        return {}
    query_ids = sample["query"].to_numpy()
    query_matrix = to_matrix(sample["point"])
    scale, dimensions = index.scale, index.dimensions

    def compute_top_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.sort(
                query_matrix @ to_matrix(batch["point"], scale, dimensions).T
            )[:, -k:]
            yield pa.record_batch(
                {"query": query_ids.repeat(scores.shape[1]), "score": scores.ravel()}
            )

    scored_df = index.graph.select("point").mapInArrow(
        compute_top_scores, "query long, score float"
    )
    nearest_df = top_k_per_group(scored_df, ["query"], [-col("score")], k)
    return dict(nearest_df.groupBy("query").agg(F.min("score")).collect())


def _compute_recall(beams_df: DataFrame, thresholds: dict[int, float], k: int) -> float:
    if not thresholds:
        return 1.0
    hits = dict.fromkeys(thresholds, 0)
    for query_id, loss in beams_df.select("query", explode("beam.loss")).collect():
        hits[query_id] += -loss >= thresholds[query_id] - _TOLERANCE * abs(
            thresholds[query_id]
        )
    return sum(min(count, k) for count in hits.values()) / (k * len(thresholds))


def _select_candidates(beams_df: DataFrame, k: int, dimensions: int) -> DataFrame:
    """Select each beam's top ``k`` nodes, plus any within rounding error of the cutoff."""
    # Scaled components are at most 1 in magnitude, so a score's error is at most half of this.
    tolerance = dimensions * (dimensions + 2) * float(np.finfo(np.float32).eps)
    max_loss = get("beam", k - 1)["loss"] + tolerance
    entries_df = beams_df.select("query", max_loss.alias("bar"), inline("beam"))
    return entries_df.filter("bar IS NULL OR loss <= bar").select("query", "node")


def _rerank(
    index: NeighbourIndex, queries_df: DataFrame, candidates_df: DataFrame, k: int
) -> DataFrame:
    pairs_df = null_safe_join(
        candidates_df, index.graph.select("node", "point"), ["node"]
    )
    pairs_df = pairs_df.join(queries_df.select("query", "vector"), "query")
    query_vector, candidate_vector = (
        col(name).cast("array<double>") for name in ("vector", "point")
    )
    products = zip_with(
        query_vector, candidate_vector, lambda a, b: coalesce(a * b, lit(0.0))
    )
    score = aggregate(products, lit(0.0), lambda total, product: total + product)
    scored_df = pairs_df.select(
        col("query").alias("query_id"), "node", score.alias("score")
    )
    # Identical vectors have equal scores, so only a node's smallest ids can appear in the top k.
    smallest_ids_df = top_k_per_group(index.rows, ["node"], ["vec_id"], k + 1).drop(
        "rank"
    )
    scored_df = null_safe_join(scored_df, smallest_ids_df, ["node"]).filter(
        "vec_id != query_id"
    )
    ranked_df = top_k_per_group(scored_df, ["query_id"], [-col("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")
