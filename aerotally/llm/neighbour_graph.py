"""Build an inner-product nearest-neighbour graph with NN-descent (Dong et al., 2011).

Nodes are randomly partitioned into blocks of bounded size, and edges never cross blocks. Each
vector is therefore shuffled only once, regardless of how many neighbourhoods contain it.

A neighbour of a neighbour is likely to be a neighbour, so each round scores the pairs within every
node's neighbourhood and keeps the top candidates for each node.

``points`` has a ``node`` id and a numeric ``point`` vector. Scores are computed in single precision
after dividing the points by ``scale``.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode

from aerotally.llm.arrays import (
    from_list_array,
    pad_ragged,
    slice_by_cost,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)

_ADJACENCY_SCHEMA = (
    "links array<long>, edges array<struct<neighbour: long, score: float>>"
)
# Split even small tables into this many blocks, unless each block would have very few rows.
_FEWEST_BLOCKS, _FEW_ROWS = 12, 1024
_PRIME, _MULTIPLIER = 2**31 - 1, 950_706_376
_SCORE_BATCH_SIZE = 1 << 17
_PROPOSAL_BATCH_SIZE = 1 << 21
# Stop iterating once the fraction of new neighbourhood members drops to this threshold.
_CONVERGENCE_THRESHOLD = 0.02

# (sources, targets, scores). Nodes are identified by row index in the block's matrix.
Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings.

    Each node has ``degree`` edges, initialized from two random groups of about ``group_rows`` nodes
    and refined for at most ``rounds`` rounds. Each task processes about ``block_rows`` nodes.
    """

    degree: int = 32
    group_rows: int = 1024
    rounds: int = 4
    block_rows: int = 32768

    def blocks(self, num_nodes: int) -> int:
        min_blocks = min(_FEWEST_BLOCKS, math.ceil(num_nodes / _FEW_ROWS))
        return max(1, min_blocks, math.ceil(num_nodes / self.block_rows))


def get_block_id[Nodes: (Column, np.ndarray)](node: Nodes, num_blocks: int) -> Nodes:
    """Hash a node to its block id, with identical results in Spark and NumPy."""
    return (node % _PRIME + _PRIME) * _MULTIPLIER % _PRIME % num_blocks


def to_matrix(
    points: pa.Array | pa.ChunkedArray, scale: float = 1, width: int = 0
) -> np.ndarray:
    """Convert a column of points to a scaled float32 matrix, zero-padding rows to equal length."""
    sizes, values = from_list_array(points)
    return pad_ragged(
        sizes, (values.to_numpy() / scale).astype(np.float32, copy=False), 0, width
    )


def encode_score_keys(scores: np.ndarray) -> np.ndarray:
    """Encode scores as 32-bit integer sort keys that order the highest score first."""
    return _flip_positive_float_bits(scores.view(np.uint32)).astype(np.uint64)


def decode_score_keys(keys: np.ndarray) -> np.ndarray:
    """Convert keys from :func:`encode_score_keys` back to scores."""
    return _flip_positive_float_bits(keys.astype(np.uint32)).view(np.float32)


def build_adjacency_lists(
    points: DataFrame,
    num_nodes: int,
    config: NNDescentConfig = NNDescentConfig(),
    scale: float = 1,
) -> DataFrame:
    """Return each ``node`` and ``point`` with its ``edges`` (highest score first) and ``links``.

    ``links`` is used for graph search and holds all outgoing neighbours plus the top incoming ones.
    """

    def build_block_graph(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        ids = block["node"].to_numpy()
        row_indices = np.arange(len(block) + 1)
        sources, targets, scores = edges = _run_nn_descent(
            to_matrix(block["point"], scale), config
        )
        centres, members = np.divmod(
            _build_neighbourhoods(edges, len(ids), config.degree), len(ids)
        )
        edge_structs = pa.record_batch(
            {"neighbour": ids[targets], "score": scores}
        ).to_struct_array()
        return pa.table(
            {
                "node": ids,
                "point": block["point"],
                "links": to_list_array(
                    np.searchsorted(centres, row_indices), ids[members]
                ),
                "edges": to_list_array(
                    np.searchsorted(sources, row_indices), edge_structs
                ),
            }
        )

    num_blocks = config.blocks(num_nodes)
    block_id = get_block_id(col("node"), num_blocks).cast("int").alias("block")
    partitioned_df = points.select("node", "point", block_id).repartitionById(
        num_blocks, "block"
    )
    schema = f"node long, point {dict(points.dtypes)['point']}, {_ADJACENCY_SCHEMA}"
    return partitioned_df.groupBy("block").applyInArrow(build_block_graph, schema)


def build_neighbour_graph(
    points: DataFrame, num_nodes: int, config: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Return the top within-block edges as ``node``, ``neighbour``, ``score`` and ``rank``."""
    edges_df = build_adjacency_lists(points, num_nodes, config).select(
        "node", posexplode("edges")
    )
    return edges_df.select("node", "col.*", (col("pos") + 1).alias("rank"))


def _run_nn_descent(matrix: np.ndarray, config: NNDescentConfig) -> Edges:
    num_nodes = len(matrix)
    prev_members = np.empty(0, np.int64)
    edges = _select_top_edges(
        _propose_initial_edges(matrix, config), num_nodes, config.degree
    )
    for _ in range(config.rounds):
        members = _build_neighbourhoods(edges, num_nodes, config.degree)
        is_new = np.isin(members, prev_members, assume_unique=True, invert=True)
        if is_new.sum() <= _CONVERGENCE_THRESHOLD * len(members):
            break
        out_degrees = np.bincount(edges[0], minlength=num_nodes)
        thresholds = pad_ragged(out_degrees, edges[2], -np.inf, config.degree)[:, -1]
        proposals = _local_joins(matrix, members, is_new, thresholds)
        edges = _select_top_edges(chain([edges], proposals), num_nodes, config.degree)
        prev_members = members
    return edges


def _propose_initial_edges(
    matrix: np.ndarray, config: NNDescentConfig
) -> Iterator[Edges]:
    """Yield each node's top edges within each of two random groups."""
    rng = np.random.default_rng(0)
    num_groups = math.ceil(len(matrix) / config.group_rows)
    for _ in range(min(2, num_groups)):
        for group in np.array_split(rng.permutation(len(matrix)), num_groups):
            products = matrix[group] @ matrix[group].T
            k = min(config.degree, len(group) - 1)
            np.fill_diagonal(products, -np.inf)
            top_indices = np.argpartition(-products, k)[:, :k]
            scores = np.take_along_axis(products, top_indices, 1)
            yield group.repeat(k), group[top_indices].ravel(), scores.ravel()


def _build_neighbourhoods(edges: Edges, num_nodes: int, degree: int) -> np.ndarray:
    """Return sorted ``centre * num_nodes + member`` keys for outgoing and top incoming edges."""
    sources, targets, scores = edges
    centres, members, _ = _select_top_edges(
        [(targets, sources, scores)], num_nodes, degree
    )
    pairs = np.sort(
        np.concatenate([sources * num_nodes + targets, centres * num_nodes + members])
    )
    return pairs[find_run_offsets(pairs)[:-1]]


def _local_joins(
    matrix: np.ndarray, members: np.ndarray, is_new: np.ndarray, thresholds: np.ndarray
) -> Iterator[Edges]:
    """Yield edges within each neighbourhood that score above their source's threshold.

    Pairs with no new member are skipped because they were compared in an earlier round.
    """
    offsets = find_run_offsets(members // len(matrix))
    sizes = np.diff(offsets)
    member_nodes = members % len(matrix)
    for size in np.unique(sizes):
        starts = offsets[:-1][sizes == size]
        diagonal = np.arange(size)
        for chunk in slice_by_cost(
            np.full(len(starts), size * size), _SCORE_BATCH_SIZE
        ):
            indices = starts[chunk, None] + diagonal
            chunk_nodes = member_nodes[indices]
            chunk_is_new = is_new[indices]
            vectors = matrix.take(chunk_nodes, 0)
            products = vectors @ vectors.transpose(0, 2, 1).copy()
            products[:, diagonal, diagonal] = -np.inf
            hits = np.flatnonzero(products > thresholds[chunk_nodes][:, :, None])
            source = hits // size
            target = hits - (source - source // size) * size
            new_pairs = np.flatnonzero(
                chunk_is_new.take(source) | chunk_is_new.take(target)
            )
            yield chunk_nodes.take(source[new_pairs]), chunk_nodes.take(
                target[new_pairs]
            ), products.take(hits[new_pairs])


def _select_top_edges(proposals: Iterable[Edges], num_nodes: int, degree: int) -> Edges:
    """Return each source's top ``degree`` distinct edges, sorted by source and descending score.

    Each edge is packed into one integer, because integers sort much faster than records.
    """
    node_bits = num_nodes.bit_length()
    score_bits = min(32, 64 - 2 * node_bits)
    node_mask = (1 << node_bits) - 1
    score_mask = (1 << score_bits) - 1

    def pack_edges(
        sources: np.ndarray, targets: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        pairs = (sources << node_bits | targets).view(np.uint64)
        return pairs << score_bits | encode_score_keys(scores) >> (32 - score_bits)

    def merge_top_edges(batches: list[np.ndarray]) -> Edges:
        keys = np.sort(np.concatenate(batches))
        keys = keys[find_run_offsets(keys >> score_bits)[:-1]]
        sources = keys >> (node_bits + score_bits)
        targets = keys >> score_bits & node_mask
        keys = np.sort(
            (sources << score_bits | keys & score_mask) << node_bits | targets
        )
        offsets = find_run_offsets(sources)
        top_indices = concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), degree))
        scores = decode_score_keys(
            (keys[top_indices] >> node_bits & score_mask) << (32 - score_bits)
        )
        return (
            sources[top_indices].view(np.int64),
            (keys[top_indices] & node_mask).view(np.int64),
            scores,
        )

    batches, num_pending = [], 0
    for edges in proposals:
        if num_pending > _PROPOSAL_BATCH_SIZE:
            batches, num_pending = [pack_edges(*merge_top_edges(batches))], 0
        batches.append(pack_edges(*edges))
        num_pending += len(batches[-1])
    return merge_top_edges(batches)


def _flip_positive_float_bits(bits: np.ndarray) -> np.ndarray:
    """Invert all but the sign bit of positive floats, leaving negative floats unchanged."""
    return bits ^ (((bits >> 31) - 1) >> 1)
