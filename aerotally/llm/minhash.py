"""MinHash LSH buckets for paragraphs and for sliding windows that ignore paragraph breaks.

A *unit* is ``count`` consecutive phrases beginning at word ``start``. In a paragraph unit, the
phrases are the paragraph's shingles and ``paragraph`` is the hash of its words. In a window unit,
``paragraph`` is null and the phrases are windows of ``min_words`` words with the same MinHash.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aerotally.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    sizes_to_row_indices,
    concat_ranges,
    find_run_offsets,
    to_list_array,
)
from aerotally.llm.words import PhraseHasher, Words, mix64

UNIT_SCHEMA = "id long, digest long, start long, count long, paragraph long"

# Limit the windows per unit so that a bitmask with one bit per window fits in a long.
_MAX_WINDOWS = 62


@dataclass(frozen=True)
class RepeatConfig:
    """Duplicate detection settings. ``tile_words`` affects how work is split, not the result."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    band_rows: int = 4
    miss_rate: float = 0.001
    tile_words: int = 100_000

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.min_words
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                f"need shingles within min_words and a similarity in (0, 1]: {self}"
            )

    @property
    def bands(self) -> int:
        """Minimum LSH bands for a false negative rate of at most ``miss_rate`` at the threshold."""
        band_miss_prob = 1 - self.similarity**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )


def bucket_units(docs: pa.RecordBatch, config: RepeatConfig) -> list[pa.RecordBatch]:
    """Return paragraph and window units with the ``buckets`` used to find candidate duplicates."""
    words = Words.of(docs["text"])
    hasher = PhraseHasher(words.hashes())

    def build_batch(
        starts: np.ndarray,
        counts: np.ndarray,
        paragraph_hashes: pa.Array,
        buckets: np.ndarray,
    ):
        row_indices = np.searchsorted(words.bounds, starts, "right") - 1
        offsets = np.arange(len(starts) + 1) * buckets.shape[1]
        return pa.record_batch(
            {
                "id": docs["id"].take(row_indices),
                "digest": docs["digest"].take(row_indices),
                "start": starts - words.bounds[row_indices],
                "count": counts,
                "paragraph": paragraph_hashes,
                "buckets": to_list_array(offsets, buckets.ravel().view(np.int64)),
            }
        )

    return [
        build_batch(*_build_paragraph_units(words, hasher, config)),
        build_batch(*_build_window_units(words, hasher, config)),
    ]


def compute_phrase_hashes(docs: pa.RecordBatch, config: RepeatConfig) -> pa.RecordBatch:
    """Explode ``units`` to one row per unit and add its phrase ``hashes``."""
    words = Words.of(docs["text"])
    sizes, units = from_list_array(docs["units"])
    row_indices = sizes_to_row_indices(sizes)
    counts = units.field("count").to_numpy()
    is_window = units.field("paragraph").is_null().to_numpy(zero_copy_only=False)
    lengths = np.repeat(
        np.where(is_window, config.min_words, config.shingle_words), counts
    )
    starts = concat_ranges(
        words.bounds[row_indices] + units.field("start").to_numpy(), counts
    )
    hashes = PhraseHasher(words.hashes())(starts, lengths).view(np.int64)
    columns = {name: docs[name].take(row_indices) for name in ("id", "digest")}
    columns |= {name: units.field(name) for name in ("start", "count", "paragraph")}
    return pa.record_batch(
        columns | {"hashes": to_list_array(sizes_to_offsets(counts), hashes)}
    )


def _build_paragraph_units(
    words: Words, hasher: PhraseHasher, config: RepeatConfig
) -> tuple:
    line_offsets = words.line_bounds()
    has_min_words = np.diff(line_offsets) >= config.min_words
    starts = line_offsets[:-1][has_min_words]
    lengths = np.diff(line_offsets)[has_min_words]
    counts = lengths - config.shingle_words + 1
    shingles = hasher(concat_ranges(starts, counts), config.shingle_words).astype(
        np.uint32
    )
    shingle_offsets = sizes_to_offsets(counts)[:-1]

    seeds = mix64(np.arange(1, config.bands * config.band_rows + 1, dtype=np.uint64))
    buckets = np.zeros((len(starts), config.bands), np.uint64)
    for i, seed in enumerate(seeds):
        permuted = shingles * np.uint32(seed >> 32 | 1) + np.uint32(seed & 0xFFFFFFFF)
        band = buckets[:, i // config.band_rows]
        band[:] = mix64(band + seed + np.minimum.reduceat(permuted, shingle_offsets))
    return starts, counts, pa.array(hasher(starts, lengths).view(np.int64)), buckets


def _build_window_units(
    words: Words, hasher: PhraseHasher, config: RepeatConfig
) -> tuple:
    """Group consecutive windows into units by their long shingle with the minimum hash.

    Identical windows have the same minimum, so one bucket per unit finds every exact match.
    """
    shingles_per_window = min(config.min_words // 2 + 1, _MAX_WINDOWS)
    shingle_length = config.min_words - shingles_per_window + 1
    positions = np.arange(max(len(words.starts) - shingle_length + 1, 0))
    min_hashes = hasher(positions, shingle_length)
    span = 1
    while span < shingles_per_window:
        step = min(span, shingles_per_window - span)
        right_is_smaller = min_hashes[step:] < min_hashes[:-step]
        positions = np.where(right_is_smaller, positions[step:], positions[:-step])
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        span = span + step

    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - config.min_words + 1, 0)
    )
    run_offsets = find_run_offsets(positions[window_starts])
    starts = window_starts[run_offsets[:-1]]
    return (
        starts,
        np.diff(run_offsets),
        pa.nulls(len(starts), pa.int64()),
        min_hashes[starts, None],
    )
