"""Batched greedy beam search over a graph that is partitioned across tasks.

Links never cross blocks, so each query is sent to each block once and searched there to completion.
The search keeps a beam of the best visited nodes and expands the best unexpanded ones until none
remain. The per-block results are then merged by query.

Blocks are processed in waves, and each wave's files are released before the next starts. Disk usage
is therefore a fixed number of copies of the queries, regardless of the number of blocks.

``graph`` has a ``node``, its ``point`` and its ``links``. ``queries`` has a ``query`` id, a
``point`` with at least as many dimensions as any in the graph, and a ``frontier`` of entry nodes
used in addition to each block's own entry points.
"""

import math
from collections.abc import Callable
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from aerotally.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    pad_ragged,
    to_list_array,
)
from aerotally.llm.frames import releasing_shuffles, stored_for_now
from aerotally.llm.neighbour_graph import (
    get_block_id,
    decode_score_keys,
    to_matrix,
    encode_score_keys,
)
from aerotally.workspace import materialize_columnar

_RESULT_SCHEMA = "query long, loss array<float>, node array<long>"
_BLOCKS_PER_WAVE = 12
_QUERIES_PER_TASK = 1 << 15
_QUERY_BATCH_SIZE = 64
_EXPANSIONS_PER_STEP = 4
# Each beam slot packs a score key, a node's row index and an "expanded" bit into one integer.
_EMPTY_SLOT = np.uint64(2**64 - 1)


def beam_search(
    graph: DataFrame,
    queries: DataFrame,
    blocks: int,
    width: int,
    top_k: int | None = None,
    scale: float = 1,
) -> DataFrame:
    """Return each ``query`` with its final ``beam``: nodes sorted by ``loss``, the negated score.

    Nodes are randomly assigned to blocks, so each block searches with only slightly more than its
    share of ``width``. The result contains the best ``top_k`` (default ``width``) of all visited
    nodes, even if they are all in one block. Graph points are divided by ``scale``.
    """
    top_k = top_k or width
    block_width = math.ceil(width / blocks + 3 * math.sqrt(width / blocks) + 3)
    num_query_shards = max(1, math.ceil(queries.count() / _QUERIES_PER_TASK))

    def search_fn(requests: pa.Table, block: pa.Table) -> pa.Table:
        return _search_block(requests, block.sort_by("node"), block_width, top_k, scale)

    def run_wave(beams: DataFrame | None, start: int) -> DataFrame:
        wave = range(blocks)[start : start + _BLOCKS_PER_WAVE]
        results = _search_wave(
            _build_requests(queries, beams, top_k),
            graph,
            blocks,
            wave,
            num_query_shards,
            search_fn,
        )
        return _merge_beams(results, beams, top_k)

    *wave_starts, last_start = range(0, blocks, _BLOCKS_PER_WAVE)
    beams = None
    with releasing_shuffles(graph.sparkSession), ExitStack() as stack:
        for start in wave_starts:
            with stack.pop_all():
                beams = stack.enter_context(stored_for_now(run_wave(beams, start)))
        return materialize_columnar(run_wave(beams, last_start))


def _build_requests(
    queries: DataFrame, beams: DataFrame | None, top_k: int
) -> DataFrame:
    """Add each query's ``floor``: the minimum score to enter its beam, or null if there is none."""
    requests = queries.select("query", col("point").alias("sought"), "frontier")
    if beams is None:
        return requests.withColumn("floor", lit(None).cast("float"))
    min_scores = beams.select("query", (-get("beam", top_k - 1)["loss"]).alias("floor"))
    return requests.join(min_scores, "query", "left")


def _search_wave(
    requests: DataFrame,
    graph: DataFrame,
    blocks: int,
    wave: range,
    num_query_shards: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Run ``search_fn`` on every (block, query shard) pair in the wave, one task per pair."""
    num_tiles = len(wave) * num_query_shards
    block_offset = get_block_id(col("node"), blocks).cast("int") - wave.start
    block_tiles = explode(
        sequence(block_offset, lit(num_tiles - 1), lit(len(wave)))
    ).alias("tile")
    tiled_nodes = graph.filter(block_offset.between(0, len(wave) - 1)).select(
        block_tiles, "node", "point", "links"
    )

    first_tile = pmod(F.hash("query"), lit(num_query_shards)) * len(wave)
    tiled_requests = requests.withColumn(
        "asked", explode(sequence(first_tile, first_tile + len(wave) - 1))
    )
    grouped_requests = tiled_requests.repartitionById(num_tiles, "asked").groupBy(
        "asked"
    )
    grouped_nodes = tiled_nodes.repartitionById(num_tiles, "tile").groupBy("tile")
    return grouped_requests.cogroup(grouped_nodes).applyInArrow(
        search_fn, _RESULT_SCHEMA
    )


def _merge_beams(results: DataFrame, beams: DataFrame | None, top_k: int) -> DataFrame:
    if beams is not None:
        results = results.union(beams.select("query", "beam.loss", "beam.node"))
    parts = results.groupBy("query").agg(
        collect_list(struct("loss", "node")).alias("parts")
    )
    candidates = arrays_zip(
        *(flatten(f"parts.{name}").alias(name) for name in ("loss", "node"))
    )
    return parts.select(
        "query", F.slice(sort_array(candidates), 1, top_k).alias("beam")
    )


def _search_block(
    requests: pa.Table, block: pa.Table, block_width: int, top_k: int, scale: float
) -> pa.Table:
    """Return each request's best ``top_k`` visited nodes that score at least its ``floor``."""
    nodes = block["node"].to_numpy()
    beams = np.full((len(requests), top_k), _EMPTY_SLOT)
    if len(requests) and len(block):
        # Append a sentinel row with no point or links, used to pad the node lists.
        points = to_matrix(requests["sought"])
        matrix = np.pad(
            to_matrix(block["point"], scale, points.shape[1]), ((0, 1), (0, 0))
        )
        links = np.pad(
            _ids_to_indices(block["links"], nodes),
            ((0, 1), (0, 0)),
            constant_values=len(nodes),
        )
        frontiers = _ids_to_indices(requests["frontier"], nodes)
        for start in range(0, len(points), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            beams[batch] = _traverse_graph(
                matrix, links, points[batch], frontiers[batch], block_width, top_k
            )
    scores = decode_score_keys(beams >> 32)
    min_scores = requests["floor"].fill_null(-np.inf).to_numpy()
    mask = (beams != _EMPTY_SLOT) & (scores >= min_scores[:, None])
    offsets = sizes_to_offsets(mask.sum(1))
    return pa.table(
        {
            "query": requests["query"],
            "loss": to_list_array(offsets, -scores[mask]),
            "node": to_list_array(offsets, nodes[_unpack_row_index(beams[mask])]),
        }
    )


def _ids_to_indices(id_lists: pa.ChunkedArray, nodes: np.ndarray) -> np.ndarray:
    """Map id lists to rows of indices into ``nodes``; unknown ids and padding get ``len(nodes)``."""
    sizes, ids = from_list_array(id_lists)
    indices = np.searchsorted(nodes, ids.to_numpy())
    indices[nodes.take(indices, mode="clip") != ids.to_numpy()] = len(nodes)
    return pad_ragged(sizes, indices.astype(np.int32), len(nodes))


def _traverse_graph(
    matrix: np.ndarray,
    links: np.ndarray,
    points: np.ndarray,
    frontiers: np.ndarray,
    block_width: int,
    top_k: int,
) -> np.ndarray:
    """Return each query point's ``top_k`` nodes once its best ``block_width`` are all expanded."""
    num_nodes, beam_size, rows = (
        len(matrix) - 1,
        max(block_width, top_k),
        np.arange(len(points)),
    )
    beams = np.full((len(points), beam_size), _EMPTY_SLOT)
    visited = np.zeros((len(points), len(matrix)), bool)
    visited[:, num_nodes] = True

    def visit(rows: np.ndarray, candidates: np.ndarray) -> None:
        offsets = rows[:, None] * len(matrix)
        unvisited = np.sort(
            np.maximum(
                candidates, visited.take(candidates + offsets) * np.int32(num_nodes)
            )
        )
        unvisited = unvisited[:, : np.searchsorted(unvisited.min(0), num_nodes)].astype(
            np.int64
        )
        visited.ravel()[unvisited + offsets] = True
        scores = (matrix.take(unvisited, 0) @ points[rows, :, None])[:, :, 0]
        entries = encode_score_keys(scores) << 32 | unvisited.view(np.uint64) << 1
        entries[(unvisited == num_nodes) | (np.diff(unvisited, prepend=-1) == 0)] = (
            _EMPTY_SLOT
        )
        beams[rows] = np.sort(np.concatenate([beams[rows], entries], 1))[:, :beam_size]

    entry_nodes = (
        np.linspace(0, num_nodes - 1, min(beam_size, num_nodes))
        .round()
        .astype(np.int32)
    )
    for start in range(0, len(entry_nodes), top_k):
        visit(rows, np.tile(entry_nodes[start : start + top_k], (len(rows), 1)))
    for frontier_nodes in frontiers.T:
        visit(rows, np.column_stack([frontier_nodes, links[frontier_nodes]]))
    while True:
        unexpanded = beams[rows, :block_width] & 1 == 0
        active = unexpanded.any(1)
        if not active.any():
            return beams[:, :top_k]
        rows, unexpanded, neighbours = rows[active], unexpanded[active], []
        for _ in range(_EXPANSIONS_PER_STEP):
            best = unexpanded.argmax(1)
            unexpanded[np.arange(len(rows)), best] = False
            beams[rows, best] |= 1
            neighbours.append(links[_unpack_row_index(beams[rows, best])])
        visit(rows, np.concatenate(neighbours, 1))


def _unpack_row_index(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.uint32) >> 1
