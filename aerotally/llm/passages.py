"""Deduplicate passages across documents using paragraph-level MinHash banding.

Paragraphs that collide in a band are verified exactly and clustered, and each cluster keeps its
first occurrence. Paragraph similarity misses passages embedded in otherwise different paragraphs,
so every window of ``min_words`` words is also bucketed and then verified by equality. Full hashes
are computed only for units that collide.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrow_udf,
    bit_and,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from aerotally.llm.arrays import from_list_array, merge_spans, sizes_to_row_indices
from aerotally.llm.components import find_connected_components, with_component
from aerotally.llm.corpus import document_key, read_corpus, sanitize_text
from aerotally.llm.frames import (
    unused_column_name,
    null_safe_join,
    checkpoint_and_release_shuffles,
    stored_for_now,
    with_struct_fields,
)
from aerotally.llm.minhash import (
    UNIT_SCHEMA,
    RepeatConfig,
    bucket_units,
    compute_phrase_hashes,
)
from aerotally.llm.paragraph_links import link_similar_paragraphs
from aerotally.llm.words import Words, chunk_batches, slice_texts_by_bytes

_DOCUMENT_KEYS = ("id", "digest")
_POSITION_KEYS = (*_DOCUMENT_KEYS, "start")
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "words": pa.int64()})
_EDIT_RESULT_TYPE = pa.struct({"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)})


def remove_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Remove passages from ``text`` that occur in a lower ``doc_id`` or earlier in the same text.

    A duplicate is a line of at least ``config.min_words`` words linked to an earlier line by
    shingle Jaccard similarity, or an exactly repeated run of that many words. Words are split on
    whitespace, and A-Z match case-insensitively. ``removed`` lists the deleted spans: ``start`` and
    ``end`` as code point offsets into the original text, and the number of ``words``.

    All rows are kept, even if their text becomes empty. Null and short texts are unchanged. Null
    ids sort last, and ties on id are broken by text hash. Rows with the same id and text count as
    one document and get the same result. Other columns are kept, except an existing ``removed``.
    """
    texts = (
        docs.select(document_key(), sanitize_text())
        .toDF("key", "text")
        .select("key.*", "text")
    )
    colliding_units = _find_colliding_units(texts, config)
    hashed_units = _with_hashes(texts, colliding_units, config)
    cuts = _find_duplicate_paragraphs(
        colliding_units, hashed_units, config
    ).unionByName(_find_duplicate_windows(hashed_units, config))

    key_col = unused_column_name("key", docs)
    cuts_col = unused_column_name("cuts", docs)
    cuts_agg = collect_list(struct("start", "length", "shifts")).alias(cuts_col)
    cuts_by_doc = checkpoint_and_release_shuffles(
        cuts.groupBy(struct(*_DOCUMENT_KEYS).alias(key_col)).agg(cuts_agg)
    )
    joined = docs.withColumn(key_col, document_key()).join(cuts_by_doc, key_col, "left")
    remove_spans_udf = arrow_udf(
        _remove_spans_batch, from_arrow_type(_EDIT_RESULT_TYPE)
    )
    edited = remove_spans_udf(
        when(col(cuts_col).isNotNull(), sanitize_text()).otherwise(""), cuts_col
    )
    text = when(col(cuts_col).isNull(), col("text")).otherwise(edited["text"])
    result = struct(text.alias("text"), edited["removed"].alias("removed"))
    return with_struct_fields(joined, result).drop(key_col, cuts_col)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words and report each document's removed spans."""
    removed_word_count = aggregate(
        "removed.words", lit(0).cast("long"), lambda acc, count: acc + count
    )
    spans = transform(
        "removed", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return remove_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "text",
        removed_word_count.alias("n_removed"),
        array_join(spans, ",").alias("removed_spans"),
    )


def _find_colliding_units(texts: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return units that share a bucket, with one row per unit and bucket ``leader``."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield from bucket_units(chunk, config)

    leader = F.min("paragraph").alias("leader")
    size = F.count("*").alias("size")
    with stored_for_now(
        texts.mapInArrow(assign_buckets, f"{UNIT_SCHEMA}, buckets array<long>")
    ) as units:
        entries = units.withColumn("bucket", explode("buckets")).drop("buckets")
        shared_buckets = checkpoint_and_release_shuffles(
            entries.groupBy("bucket").agg(leader, size).where("size > 1").drop("size")
        )
        return checkpoint_and_release_shuffles(
            entries.join(shared_buckets, "bucket").drop("bucket").distinct()
        )


def _with_hashes(texts: DataFrame, units: DataFrame, config: RepeatConfig) -> DataFrame:
    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            yield compute_phrase_hashes(chunk, config)

    units_agg = collect_set(struct("start", "count", "paragraph")).alias("units")
    candidate_texts = texts.join(
        checkpoint_and_release_shuffles(units.groupBy(*_DOCUMENT_KEYS).agg(units_agg)),
        list(_DOCUMENT_KEYS),
    )
    return checkpoint_and_release_shuffles(
        candidate_texts.mapInArrow(hash_units, f"{UNIT_SCHEMA}, hashes array<long>")
    )


def _find_duplicate_paragraphs(
    colliding_units: DataFrame, hashed_units: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Return every paragraph occurrence except the first in each cluster."""
    paragraphs = hashed_units.dropna(subset="paragraph")
    candidates = (
        colliding_units.where("leader != paragraph")
        .select("leader", "paragraph")
        .distinct()
    )
    shingles = paragraphs.select(
        "paragraph", array_distinct("hashes").alias("hashes")
    ).distinct()
    links = link_similar_paragraphs(
        candidates, shingles, config.similarity, config.tile_words
    )
    clustered = with_component(
        paragraphs.drop("hashes").distinct(),
        "paragraph",
        find_connected_components(links),
    )
    first_occurrences = clustered.groupBy("component").agg(
        F.min(struct(*_POSITION_KEYS)).alias("first")
    )
    duplicates = null_safe_join(clustered, first_occurrences, ["component"]).where(
        struct(*_POSITION_KEYS) != col("first")
    )
    length = col("count") + config.shingle_words - 1
    return duplicates.select(
        *_POSITION_KEYS, length.alias("length"), lit(1).alias("shifts")
    )


def _find_duplicate_windows(hashed_units: DataFrame, config: RepeatConfig) -> DataFrame:
    """Flag every occurrence of a window after the first in the ``shifts`` bitmask.

    Identical units are deduplicated before being exploded into windows. Only first occurrences are
    merged back into their units, so a frequent window does not become a hot key.
    """
    window_units = hashed_units.where("paragraph IS NULL")
    distinct_units = checkpoint_and_release_shuffles(
        window_units.groupBy("hashes").agg(
            F.min(struct(*_POSITION_KEYS)).alias("first")
        )
    )
    first_occurrence_masks = (
        distinct_units.select("first.*", posexplode("hashes").alias("shift", "hash"))
        .groupBy("hash")
        .agg(F.min(struct(*_POSITION_KEYS, "shift")).alias("first"))
        .select("first.*")
        .selectExpr(*_POSITION_KEYS, "~shiftleft(1L, shift) AS shifts")
    )
    full_masks = window_units.selectExpr(
        *_POSITION_KEYS, "shiftleft(1L, int(count)) - 1 AS shifts"
    )
    duplicate_masks = (
        full_masks.union(first_occurrence_masks)
        .groupBy(*_POSITION_KEYS)
        .agg(bit_and("shifts").alias("shifts"))
    )
    return duplicate_masks.where("shifts != 0").withColumn(
        "length", lit(config.min_words)
    )


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    rows = []
    for row_slice in slice_texts_by_bytes(texts):
        words = Words.of(texts[row_slice])
        starts, ends = _merge_word_spans(words, cuts[row_slice])
        spans = np.column_stack(
            [words.starts[starts], words.ends[ends - 1], ends - starts]
        )
        spans_by_text = np.split(spans, np.searchsorted(starts, words.bounds[1:-1]))
        for text, offset, text_spans in zip(
            texts[row_slice], words.origins, spans_by_text
        ):
            rows.append(
                _remove_spans(
                    text.as_py().encode(), (text_spans - [offset, offset, 0]).tolist()
                )
            )
    return pa.array(rows, _EDIT_RESULT_TYPE)


def _merge_word_spans(words: Words, cuts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Merge the ``length``-word spans that begin at ``start`` plus each set bit's position."""
    sizes, entries = from_list_array(cuts)
    start, length, shifts = (field.to_numpy() for field in entries.flatten())
    bits = np.unpackbits(shifts.astype("<i8").view(np.uint8), bitorder="little")
    cut_indices, shift = np.divmod(np.flatnonzero(bits), 64)
    # Adjacent spans are merged, so offset each text by a stride to avoid merging across texts.
    stride = len(words.starts) + 2
    text_indices = sizes_to_row_indices(sizes)
    span_starts = (text_indices * stride + words.bounds[text_indices] + start)[
        cut_indices
    ] + shift
    span_starts, padded_ends = merge_spans(
        span_starts, span_starts + length[cut_indices] + 1
    )
    return span_starts % stride, (padded_ends - 1) % stride


def _remove_spans(
    content: bytes, spans: list[list[int]]
) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the text with the byte spans removed, and those spans as code point offsets."""
    kept_parts = []
    removed_spans = []
    byte_offset = 0
    char_offset = 0
    for start, end, word_count in spans:
        kept_parts.append(content[byte_offset:start].decode())
        char_start = char_offset + len(kept_parts[-1])
        char_offset = char_start + len(content[start:end].decode())
        byte_offset = end
        removed_spans.append((char_start, char_offset, word_count))
    return "".join(kept_parts) + content[byte_offset:].decode(), removed_spans
