"""A positional inverted index, stored as a Parquet table of postings.

Each task indexes the texts it reads in size-bounded segments, so building needs no shuffle and
posting lists stay bounded even for the most frequent terms. Word positions are numbered across all
texts in a segment. Each row holds a ``segment``, a ``term`` and the term's delta-encoded positions
in ``gaps``. The row with the empty term is the segment header: it stores the text ``ids``, and
their word counts in ``gaps``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode
from pyspark.sql.types import ArrayType, StructType

from aerotally.llm.arrays import (
    sizes_to_offsets,
    from_list_array,
    sizes_to_row_indices,
    find_run_offsets,
    to_list_array,
)
from aerotally.llm.corpus import sanitize_text
from aerotally.llm.words import ALPHANUMERIC, Words, chunk_batches

SEGMENT_BYTES = 16 << 20

# Bit shift for packing (term id, position) or (partition id, segment number) into one long.
_LOW_BITS = 32


def build_postings(
    texts: DataFrame, id_col: Column | str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build postings for every word of ``text``. Write the result out before searching it.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each row is
    indexed as a separate text, regardless of ``id_col``. A null text has no words.
    """
    inputs = texts.select(id_col, sanitize_text()).toDF("id", "text")
    schema = StructType.fromDDL("segment long, term string, gaps array<int>")
    schema.add("ids", ArrayType(inputs.schema["id"].dataType))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << _LOW_BITS
        for segment_id, chunk in enumerate(
            chunk_batches(batches, segment_bytes), first_segment_id
        ):
            yield _build_segment(
                segment_id, chunk["id"], Words.of(chunk["text"], ALPHANUMERIC)
            )

    return inputs.mapInArrow(index_partition, schema)


def get_indexed_texts(postings: DataFrame) -> DataFrame:
    """Return each text's ``segment``, index within it (``place``), ``id`` and ``n_words``."""
    entries = posexplode(arrays_zip("ids", "gaps")).alias("place", "entry")
    return (
        postings.filter(col("term") == "")
        .select("segment", entries)
        .selectExpr(
            "segment", "place", "entry.ids AS id", "bigint(entry.gaps) AS n_words"
        )
    )


@dataclass(frozen=True)
class Segment:
    """An in-memory subset of one segment's posting lists. Term ids follow row order."""

    ids: pa.Array
    text_bounds: np.ndarray
    list_bounds: np.ndarray
    positions: np.ndarray
    # Packed (term id, position) keys in ascending order, with a sentinel at each end.
    _keys: np.ndarray

    @classmethod
    def of(cls, gaps: pa.ChunkedArray, ids: pa.ChunkedArray) -> "Segment":
        """Decode posting rows. The first row must be the segment header."""
        sizes, deltas = from_list_array(gaps[1:])
        bounds = sizes_to_offsets(sizes)
        prefix_sums = sizes_to_offsets(deltas.to_numpy())
        positions = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], sizes)
        keys = np.concatenate(
            [
                [-(2**62)],
                (sizes_to_row_indices(sizes) << _LOW_BITS) + positions,
                [2**62],
            ]
        )
        return cls(
            ids[0].values,
            sizes_to_offsets(gaps[0].values.to_numpy()),
            bounds,
            positions,
            keys,
        )

    @property
    def frequencies(self) -> np.ndarray:
        return np.diff(self.list_bounds)

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position >= ``min_positions``, or a value far past the end."""
        base = terms << _LOW_BITS
        return self._keys[np.searchsorted(self._keys[:-1], base + min_positions)] - base

    def previous_position(
        self, terms: np.ndarray, max_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's last position <= ``max_positions``, or a large negative value."""
        base = terms << _LOW_BITS
        return (
            self._keys[np.searchsorted(self._keys[1:], base + max_positions, "right")]
            - base
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position."""
        return np.searchsorted(self.text_bounds, positions, "right") - 1

    def term_sequence(self) -> np.ndarray:
        """Return the term id at each position, or -1 if its posting list is not loaded."""
        terms = np.full(self.text_bounds[-1], -1)
        terms[self.positions] = sizes_to_row_indices(self.frequencies)
        return terms


def _build_segment(segment_id: int, ids: pa.Array, words: Words) -> pa.RecordBatch:
    terms, term_ids = words.vocabulary()
    keys = np.sort((term_ids.astype(np.int64) << _LOW_BITS) + np.arange(len(term_ids)))
    bounds = find_run_offsets(keys >> _LOW_BITS)
    positions = keys.astype(np.int32)
    gaps = np.diff(positions, prepend=np.int32(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    all_gaps = np.concatenate([words.counts, gaps], dtype=np.int32)
    return pa.record_batch(
        {
            "segment": np.full(len(terms) + 1, segment_id),
            "term": pa.concat_arrays([pa.array([""]), terms.cast(pa.string())]),
            "gaps": to_list_array(np.append(0, len(ids) + bounds), all_gaps),
            "ids": to_list_array(np.append(0, np.full(len(bounds), len(ids))), ids),
        }
    )
