"""Feature extraction for the quality model: bag of words, text statistics and metadata."""

import string

import numpy as np
import pyarrow as pa

from aerotally.llm.arrays import (
    from_list_array,
    sizes_to_row_indices,
    concat_ranges,
    find_run_offsets,
)
from aerotally.llm.features import BUCKETS, Features
from aerotally.llm.words import PhraseHasher, Words, concat_texts

_SENTENCE_MARKS = ".,;:?"
_CHARACTER_CLASSES = [
    bytes(chr(byte) in chars for byte in range(256))
    for chars in (
        string.ascii_uppercase,
        string.digits,
        _SENTENCE_MARKS,
        set(string.punctuation) - set(_SENTENCE_MARKS),
    )
]
_PHRASE_WORDS = (1, 2, 5)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + len(_PHRASE_WORDS) + 4
_NUM_BINS = 10
_METADATA_BUCKETS = 4096

# Feature vector layout: word buckets, bias term, statistics, binned statistics, metadata buckets.
_BIAS_INDEX = BUCKETS
_BIN_OFFSET = _BIAS_INDEX + 1 + _NUM_STATISTICS
_METADATA_OFFSET = _BIN_OFFSET + _NUM_STATISTICS * (_NUM_BINS + 1)
FEATURE_COUNT = _METADATA_OFFSET + _METADATA_BUCKETS


def extract_quality_features(texts: pa.Array, metadata: pa.Array) -> Features:
    """Extract features from full texts, each with a list of hashed metadata values.

    Each statistic is included both as a continuous value and as one of ten bins, so the model
    can learn nonlinear effects.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    keys = sizes_to_row_indices(words.counts) * BUCKETS + (hashes % BUCKETS).astype(
        np.int64
    )
    statistics = _compute_statistics(texts, words, PhraseHasher(hashes))
    bins = np.arange(_NUM_STATISTICS) * (_NUM_BINS + 1) + (
        statistics * _NUM_BINS
    ).astype(int)
    numeric_features = np.column_stack([np.ones(len(texts)), statistics])
    sizes, values = from_list_array(metadata)
    categories = _METADATA_OFFSET + values.to_numpy() % _METADATA_BUCKETS
    return Features.side_by_side(
        Features.bag(len(texts), keys.astype(np.uint32)),
        Features.dense(_BIAS_INDEX + np.arange(1 + _NUM_STATISTICS), numeric_features),
        Features.dense(_BIN_OFFSET + bins, 1 / np.sqrt(_NUM_STATISTICS)),
        Features(
            sizes, categories, np.full(len(categories), 1 / np.sqrt(_NUM_STATISTICS))
        ),
    )


def _compute_statistics(
    texts: pa.Array, words: Words, hasher: PhraseHasher
) -> np.ndarray:
    """Compute character class, repetition and length statistics per text, scaled to [0, 1]."""
    content, text_offsets = concat_texts(texts)

    def count(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, text_offsets[:-1], dtype=np.int64)

    num_bytes = np.maximum(count(words.in_word), 1)
    ratios = [
        count(np.frombuffer(content.translate(c), bool)) / num_bytes
        for c in _CHARACTER_CLASSES
    ]
    for n in _PHRASE_WORDS:
        num_ngrams = np.maximum(words.counts - n + 1, 0)
        ratios.append(
            _duplicate_ratio(
                num_ngrams, hasher(concat_ranges(words.bounds[:-1], num_ngrams), n)
            )
        )
    line_bounds = words.line_bounds()
    num_lines = np.diff(np.searchsorted(line_bounds, words.bounds))
    ratios.append(
        _duplicate_ratio(num_lines, hasher(line_bounds[:-1], np.diff(line_bounds)))
    )

    word_length = num_bytes / np.maximum(words.counts, 1)
    line_length = num_bytes / np.maximum(num_lines, 1)
    lengths = [
        np.log1p(word_length) / 4,
        np.log1p(line_length) / 10,
        np.log1p(words.counts) / 12,
    ]
    return np.minimum(np.column_stack([*np.sqrt(ratios), *lengths]), 1)


def _duplicate_ratio(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the fraction of each row's hashes that duplicate an earlier hash in that row."""
    keys = np.sort(
        (sizes_to_row_indices(sizes) << 40) | (hashes >> 24).astype(np.int64)
    )
    num_distinct = np.bincount(
        keys[find_run_offsets(keys)[:-1]] >> 40, minlength=len(sizes)
    )
    return (sizes - num_distinct) / np.maximum(sizes, 1)
