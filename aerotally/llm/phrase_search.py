"""Exact and proximity phrase search for the word windows of query items in a positional index.

The items are also indexed, and the two indexes are joined on the term. Each task therefore gets one
item segment and only the posting lists it needs from one corpus segment. A window's candidates are
the positions of its rarest term. They are filtered against the other posting lists, shifted by
their offsets, in ascending order of term frequency.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aerotally.llm.arrays import (
    merge_spans,
    sizes_to_row_indices,
    slice_by_cost,
    concat_ranges,
)
from aerotally.llm.frames import repartition_fixed
from aerotally.llm.postings import Segment, build_postings
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.workspace import materialize

_ITEM_SEGMENT_BYTES = 1 << 20
_CANDIDATES_AT_ONCE = 1 << 19
# Offset that keeps the spans of different items disjoint, so all can be merged in one pass.
_LANE_STRIDE = 1 << 32


class _Windows(NamedTuple):
    """Query windows, one per row. Short windows are padded by repeating their last term."""

    items: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray


def find_phrases(
    postings: DataFrame, items: DataFrame, window: int, slop: int = 0
) -> DataFrame:
    """Find occurrences of ``window`` consecutive words of an item's ``text`` in the indexed texts.

    A shorter item is a single window, and an item with no words matches nothing. A match is either
    ``exact`` or a proximity match: the words in order, with at most ``slop`` intervening words.
    Each row has the text's ``segment``, ``place`` and ``id``, the ``item_id``, and the word span
    ``[start, end)`` of a run of overlapping matches. Spans in different rows may overlap.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            f"need a window of 1 or more and a slop of 0 or more: {window}, {slop}"
        )
    item_postings = materialize(build_postings(items, "item_id", _ITEM_SEGMENT_BYTES))
    item_postings = item_postings.toDF("item_segment", "term", "item_gaps", "item_ids")
    schema = StructType.fromDDL(
        "segment long, place long, exact boolean, start long, end long"
    )
    schema.add("id", postings.schema["ids"].dataType.elementType)
    schema.add("item_id", item_postings.schema["item_ids"].dataType.elementType)

    def search_segment(posting_lists: pa.Table) -> pa.Table:
        posting_lists = posting_lists.sort_by("term")
        corpus_segment = Segment.of(posting_lists["gaps"], posting_lists["ids"])
        item_segment = Segment.of(posting_lists["item_gaps"], posting_lists["item_ids"])
        spans = [
            np.empty((2, 0), np.int64),
            *_find_match_spans(
                corpus_segment, _build_windows(item_segment, window), slop
            ),
        ]
        group_ids, (starts, ends) = np.divmod(np.hstack(spans), _LANE_STRIDE)
        item_indices, is_exact = np.divmod(group_ids[0], 2)
        text_indices = corpus_segment.text_at(starts)
        return pa.table(
            {
                "segment": np.full(
                    len(text_indices), posting_lists["segment"][0].as_py()
                ),
                "place": text_indices,
                "exact": is_exact.astype(bool),
                "start": starts - corpus_segment.text_bounds[text_indices],
                "end": ends - corpus_segment.text_bounds[text_indices],
                "id": corpus_segment.ids.take(text_indices),
                "item_id": item_segment.ids.take(item_indices),
            }
        )

    joined = repartition_fixed(
        postings.join(broadcast_if_small(item_postings), "term"),
        "segment",
        "item_segment",
    )
    return joined.groupBy("segment", "item_segment").applyInArrow(
        search_segment, schema
    )


def _build_windows(item_segment: Segment, width: int) -> _Windows:
    """Build each item's distinct windows, dropping any with a term not in the corpus segment."""
    word_counts = np.diff(item_segment.text_bounds)
    lengths = np.minimum(word_counts, width)
    window_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
    item_indices = sizes_to_row_indices(window_counts)
    offsets = np.minimum(np.arange(width), lengths[item_indices, None] - 1)
    terms = item_segment.term_sequence()[
        concat_ranges(item_segment.text_bounds[:-1], window_counts)[:, None] + offsets
    ]
    table = np.column_stack([item_indices, lengths[item_indices], terms])[
        (terms >= 0).all(axis=1)
    ]
    table = np.unique(table, axis=0)
    return _Windows(table[:, 0], table[:, 1], table[:, 2:])


def _find_match_spans(
    corpus_segment: Segment, windows: _Windows, slop: int
) -> Iterator[np.ndarray]:
    """Yield starts and ends of merged matches, offset into one range per item and match type."""
    frequencies = corpus_segment.frequencies[windows.terms]
    frequency_order = np.argsort(frequencies, axis=1, kind="stable")
    offsets = np.minimum(frequency_order, windows.lengths[:, None] - 1)
    rarest_terms = np.take_along_axis(windows.terms, offsets[:, :1], axis=1).ravel()
    candidate_counts = frequencies.min(axis=1)
    for row_slice in slice_by_cost(candidate_counts, _CANDIDATES_AT_ONCE):
        rows = row_slice.start + sizes_to_row_indices(candidate_counts[row_slice])
        anchors = corpus_segment.positions[
            concat_ranges(
                corpus_segment.list_bounds[rarest_terms[row_slice]],
                candidate_counts[row_slice],
            )
        ]
        for term_offsets in offsets.T[1:]:
            expected = anchors + term_offsets[rows] - offsets[rows, 0]
            actual = corpus_segment.next_position(
                windows.terms[rows, term_offsets[rows]], expected - slop
            )
            rows = rows[actual <= expected + slop]
            anchors = anchors[actual <= expected + slop]
        first, last = _find_shortest_spans(
            corpus_segment, windows, rows, offsets[rows, 0], anchors
        )
        extra_words = last - first + 1 - windows.lengths[rows]
        is_match = (extra_words <= slop) & (
            corpus_segment.text_at(first) == corpus_segment.text_at(last)
        )
        group_offsets = (2 * windows.items[rows] + (extra_words == 0)) * _LANE_STRIDE
        yield np.stack(
            merge_spans(
                (group_offsets + first)[is_match], (group_offsets + last + 1)[is_match]
            )
        )


def _find_shortest_spans(
    corpus_segment: Segment,
    windows: _Windows,
    rows: np.ndarray,
    offsets: np.ndarray,
    anchors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of the shortest in-order window match around each anchor."""
    first, last = anchors.copy(), anchors.copy()
    for step in range(1, windows.terms.shape[1]):
        has_left = offsets - step >= 0
        terms = windows.terms[rows[has_left], offsets[has_left] - step]
        first[has_left] = corpus_segment.previous_position(terms, first[has_left] - 1)
        has_right = offsets + step < windows.lengths[rows]
        terms = windows.terms[rows[has_right], offsets[has_right] + step]
        last[has_right] = corpus_segment.next_position(terms, last[has_right] + 1)
    return first, last
