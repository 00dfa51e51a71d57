"""Helpers for reading training corpus tables and identifying their documents.

A corpus is a dataset folder with ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from aerotally.sources.dataset import table_path

_MAX_ID = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key(*columns: str) -> Column:
    """Build a surrogate key from ``doc_id``, ``text`` and the given columns.

    Use it instead of ``doc_id`` when ids may be null or duplicated. Keys sort by id, nulls last.
    """
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    digest = xxhash64(isnull("text"), "text", *columns)
    # Match the type of keys read back from storage. A cast in a join would reshuffle the texts.
    return struct(doc_id, digest).cast("struct<id: long, digest: long>")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
