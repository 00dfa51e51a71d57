"""Near-duplicate detection using SimHash and exact, tiled Hamming distance comparisons.

Fingerprints are deduplicated, then split into tiles that each have a single popcount. Two tiles
are compared using XOR and bit count, unless their popcounts differ by more than the Hamming
radius. To keep the work proportional to the corpus size, tiles are only compared within groups,
built so that every matching pair shares at least one group (see :func:`build_group_masks`).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    format_string,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aerotally.llm.arrays import sizes_to_offsets, sizes_to_row_indices, concat_ranges
from aerotally.llm.components import (
    LINK_SCHEMA,
    find_connected_components,
    build_spanning_links,
    with_component,
)
from aerotally.llm.corpus import document_key, read_corpus, sanitize_text
from aerotally.llm.frames import unused_column_name, null_safe_join, repartition_fixed
from aerotally.llm.words import Words, slice_texts_by_bytes
from aerotally.workspace import materialize, materialize_columnar

_HASH_SEED = 42
# Comparisons per chunk, sized so the operands fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
# More intact blocks would need hundreds of masks.
_MAX_INTACT_BLOCKS = 4
_CELL_KEYS = ("mask", "masked", "ones")


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    ``tile_rows`` and ``group_rows`` only affect performance, not the result.
    """

    shingle_words: int = 4
    radius: int = 4
    tile_rows: int = 4096
    group_rows: int = 32_768


def simhash_components(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``.

    The component id is the smallest id reachable through fingerprints within ``config.radius``
    bits of each other. A text that is null or has no words gets fingerprint zero and is matched
    like any other; one shorter than a shingle is treated as a single shingle. Duplicate rows are
    preserved. A row with a null id still links other rows, and its component is null only if no id
    is reachable. Other columns are ignored.
    """
    fingerprinted = _fingerprint_documents(docs, config)
    members = _cluster_fingerprints(fingerprinted, config)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled = null_safe_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return null_safe_join(fingerprinted.drop("key"), labeled, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`simhash_components` group, unchanged.

    If several rows tie on the id, exactly one is kept.
    """
    key_col = unused_column_name("key", docs)
    members = _cluster_fingerprints(_fingerprint_documents(docs, config), config)
    canonical_keys = members.groupBy("component").agg(F.min("key").alias(key_col))
    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash_components(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes."""

    @arrow_udf("long")
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(Words.of(texts[s]), shingle_words)
            for s in slice_texts_by_bytes(texts)
        ]
        return pa.array(np.concatenate(chunks))

    return fingerprint_batch(text)


def build_group_masks(num_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Build bit masks such that any two matching fingerprints are equal under at least one.

    Given ``radius + n`` disjoint bit blocks, a matching pair agrees on at least ``n``. The masks
    are just wide enough to give groups of about ``config.group_rows`` and to save more comparisons
    than the extra masks add. If the radius is too large for that, fall back to a zero mask, which
    puts everything in one group.
    """
    min_bits = math.log2(max(1, num_fingerprints / config.group_rows))
    for num_intact in range(1, _MAX_INTACT_BLOCKS + 1):
        num_blocks = config.radius + num_intact
        width = math.ceil(
            max(min_bits, math.comb(num_blocks, num_intact).bit_length()) / num_intact
        )
        if width * num_blocks < 64:
            block_masks = [
                (2**width - 1) << (width * block) for block in range(num_blocks)
            ]
            return [sum(subset) for subset in combinations(block_masks, num_intact)]
    return [0]


def _fingerprint_documents(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprint_col = fingerprint(sanitize_text(), config.shingle_words).alias(
        "fingerprint"
    )
    return materialize_columnar(
        docs.select("doc_id", document_key().alias("key"), fingerprint_col)
    )


def _cluster_fingerprints(fingerprinted: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return the minimum ``doc_id`` and ``key``, and the ``component``, per fingerprint."""
    min_exprs = (F.min(name).alias(name) for name in ("doc_id", "key"))
    distinct = materialize_columnar(
        fingerprinted.groupBy("fingerprint").agg(*min_exprs)
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["tile"]):
                yield _compute_links(
                    left.values.to_numpy(), right.values.to_numpy(), config.radius
                )

    links = _build_tile_pairs(distinct.select("fingerprint"), config).mapInArrow(
        compare_tiles, LINK_SCHEMA
    )
    return with_component(distinct, "fingerprint", find_connected_components(links))


def _build_tile_pairs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Build candidate tile pairs (``left``, ``tile``) whose popcounts are within the radius."""
    masks = lit(build_group_masks(fingerprints.count(), config)).cast("array<long>")
    keyed = fingerprints.withColumn("mask", explode(masks)).withColumns(
        {
            "masked": col("fingerprint").bitwiseAND(col("mask")),
            "ones": bit_count("fingerprint"),
        }
    )
    num_tiles = ceil(count("*") / config.tile_rows).alias("parts")
    tile_counts = materialize(keyed.groupBy(*_CELL_KEYS).agg(num_tiles))
    tiles = materialize(
        null_safe_join(keyed, tile_counts, _CELL_KEYS)
        .groupBy(*_CELL_KEYS, pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list("fingerprint").alias("tile"))
    )
    left_tiles = (
        tiles.withColumnsRenamed({"tile": "left", "part": "left_part"})
        .withColumn("gap", explode(sequence(lit(0), lit(config.radius))))
        .withColumn("ones", col("ones") + col("gap"))
        .join(tile_counts, list(_CELL_KEYS))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .filter("gap > 0 OR left_part <= part")
    )
    join_keys = [*_CELL_KEYS, "part"]
    return (
        repartition_fixed(left_tiles, *join_keys)
        .join(tiles.hint("merge"), join_keys)
        .select("left", "tile")
    )


def _compute_links(left: np.ndarray, right: np.ndarray, radius: int) -> pa.RecordBatch:
    step = max(1, _CHUNK_SIZE // len(right))
    matches = []
    for start in range(0, len(left), step):
        diff_bits = (left[start : start + step, None] ^ right).view(np.uint64)
        matches.append(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius) + start * len(right)
        )
    rows, columns = np.divmod(np.concatenate(matches), len(right))
    return build_spanning_links(left[rows], right[columns])


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    shingle_counts, hashes = _hash_shingles(words, shingle_words)
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = sizes_to_row_indices(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + column, minlength=len(shingle_counts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for column in hash_bytes.T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )


def _hash_shingles(words: Words, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle count per text and a flat array of all shingle hashes."""
    keep_mask = words.in_word.copy()
    keep_mask[words.ends] = True
    normalized = words.letters[keep_mask]
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    normalized[offsets[1:] - 1] = ord(" ")

    width = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(width > 0, words.counts - width + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    ends = offsets[first_words + np.repeat(width, shingle_counts)] - 1
    shingles = map(
        normalized.tobytes().__getitem__,
        map(slice, offsets[first_words].data, ends.data),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    return shingle_counts, np.fromiter(hashes, np.uint64, len(first_words))
