"""Verify MinHash candidate paragraphs using exact Jaccard similarity.

Buckets are grouped by their minimum paragraph key, the leader, and each member is compared with
the leader first. This resolves almost all members of a large near-duplicate group. Members that do
not match the leader are compared with the rest of their group in tiles, so no link is missed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from aerotally.llm.arrays import from_list_array, sizes_to_row_indices, find_run_offsets
from aerotally.llm.components import LINK_SCHEMA, build_spanning_links
from aerotally.llm.frames import (
    null_safe_join,
    checkpoint_and_release_shuffles,
    repartition_fixed,
)

_COLUMNS_AT_ONCE = 2048


def link_similar_paragraphs(
    candidates: DataFrame, shingles: DataFrame, threshold: float, tile_words: int
) -> DataFrame:
    """Return links connecting all paragraph pairs in a group with similarity >= ``threshold``.

    ``candidates`` has distinct pairs of a ``leader`` and another ``paragraph``. ``shingles`` has
    one row per ``paragraph``, with its distinct ``hashes``.
    """
    leaders = shingles.select("paragraph", "hashes").toDF("leader", "theirs")
    pairs = null_safe_join(
        null_safe_join(candidates, shingles, ["paragraph"]), leaders, ["leader"]
    )
    overlap = size(array_intersect("hashes", "theirs"))
    matches_leader = overlap / (size("hashes") + size("theirs") - overlap) >= threshold
    members = checkpoint_and_release_shuffles(
        pairs.select("leader", "paragraph", "hashes", matches_leader.alias("near"))
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                yield _compute_links(left.values, right.values, threshold)

    leader_links = (
        members.filter("near").select("paragraph", "leader").toDF("node", "root")
    )
    return leader_links.union(
        _build_tile_pairs(members, tile_words).mapInArrow(compare_tiles, LINK_SCHEMA)
    )


def _build_tile_pairs(members: DataFrame, tile_words: int) -> DataFrame:
    """Pair each unmatched tile (``left``) with itself and its group's later tiles (``right``)."""

    def count_tiles(condition: Column) -> Column:
        word_count = F.sum(when(condition, size("hashes")))
        return least(ceil(word_count / tile_words), count_if(condition))

    matches_leader = col("near")
    tile_counts = members.groupBy("leader").agg(
        count_tiles(~matches_leader).alias("stray_tiles"),
        count_tiles(matches_leader).alias("near_tiles"),
        count("*").alias("members"),
    )
    unmatched_tiles = col("stray_tiles")
    paragraph_hash = xxhash64("paragraph")
    tile = when(
        matches_leader, unmatched_tiles + pmod(paragraph_hash, "near_tiles")
    ).otherwise(pmod(paragraph_hash, unmatched_tiles))
    partner_count = when(matches_leader, unmatched_tiles).otherwise(
        unmatched_tiles + col("near_tiles")
    )
    replicated = (
        null_safe_join(
            members, tile_counts.filter("stray_tiles > 0 AND members > 1"), ["leader"]
        )
        .withColumn("tile", tile)
        .withColumn("partner", explode(sequence(lit(0), partner_count - 1)))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
    )
    entry = struct("paragraph", "hashes")
    side_aggs = (
        collect_list(when(col("tile") == col(tile_col), entry)).alias(side)
        for side, tile_col in (("left", "low"), ("right", "high"))
    )
    return (
        repartition_fixed(replicated, "leader", "low", "high")
        .groupBy("leader", "low", "high")
        .agg(*side_aggs)
    )


def _compute_links(
    left: pa.StructArray, right: pa.StructArray, threshold: float
) -> pa.RecordBatch:
    """Link similar pairs, counting shared shingles as a product of two incidence matrices."""
    sizes, hashes = zip(
        *(from_list_array(side.field("hashes")) for side in (left, right))
    )
    hashes = [side.to_numpy() for side in hashes]
    common_hashes = np.intersect1d(*hashes)
    overlap = np.zeros((len(left), len(right)))
    for left_block, right_block in zip(
        *(_iter_incidence_matrices(*side, common_hashes) for side in zip(sizes, hashes))
    ):
        overlap += left_block @ right_block.T
    left_rows, right_rows = np.nonzero(
        overlap / (np.add.outer(*sizes) - overlap) >= threshold
    )
    return build_spanning_links(
        left.field("paragraph").to_numpy()[left_rows],
        right.field("paragraph").to_numpy()[right_rows],
    )


def _iter_incidence_matrices(
    sizes: np.ndarray, hashes: np.ndarray, common_hashes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the paragraph-by-shingle incidence matrix for ``common_hashes`` in column blocks."""
    indices = np.flatnonzero(np.isin(hashes, common_hashes))
    indices = indices[np.argsort(hashes[indices])]
    rows = sizes_to_row_indices(sizes)[indices]
    block_ids, columns = np.divmod(
        np.searchsorted(common_hashes, hashes[indices]), _COLUMNS_AT_ONCE
    )
    for start, end in pairwise(find_run_offsets(block_ids)):
        block = np.zeros((len(sizes), columns[end - 1] + 1), np.float32)
        block[rows[start:end], columns[start:end]] = 1
        yield block
