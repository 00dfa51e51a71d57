"""Synthetic corpora and reference implementations of logic shared by several operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_TEXT, _LONG = pa.string(), pa.int64()
_TABLES = {
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "labels": {"doc_id": _LONG, "quality": pa.int32()},
    "benchmark": {"item_id": _LONG, "text": _TEXT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(pa.float32())},
}
# Names that the operators use for temporary or output columns.
CLASHING_COLUMNS = "key _key id digest score size copies first cuts row label draw rank node host".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "Ünï",
    "two Words",
    "x" * 200_000,
    "a\x00b \U0001f600",
]


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named corpus schema, filling omitted columns with nulls."""
    records = [dict(zip(_TABLES[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(_TABLES[name]))


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    """Build a two-partition corpus DataFrame with extra columns to expose name collisions."""
    extra_cols = {
        column: create_map(lit("kept"), lit(1)) for column in CLASHING_COLUMNS
    }
    return spark.createDataFrame(table(name, rows)).coalesce(2).withColumns(extra_cols)


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a Parquet corpus and return its path. Unspecified tables are empty."""
    for name in _TABLES:
        pq.write_table(
            table(name, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return re.findall(pattern, (text or "").translate(ascii_lower))


def reference_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        new_label, old_label = sorted((labels[src], labels[dst]))
        labels = [new_label if label == old_label else label for label in labels]
    return labels
