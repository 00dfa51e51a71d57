"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from aerotally.llm.corpus import document_key, read_corpus
from aerotally.llm.frames import (
    unused_column_name,
    null_safe_join,
    checkpoint_and_release_shuffles,
    stored_for_now,
)
from aerotally.llm.phrase_search import find_phrases
from aerotally.llm.postings import build_postings, get_indexed_texts
from aerotally.workspace import materialize_columnar

WINDOW_WORDS = 10


def measure_contamination(
    postings: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 2
) -> DataFrame:
    """Measure benchmark overlap for each text in a stored index (see :func:`build_postings`).

    Returns one row per indexed row with ``id``, ``n_words``, ``n_hit`` (words covered by an exact
    window match), ``items`` (items matched exactly) and ``near_items`` (items matched only with up
    to ``slop`` inserted words). Item ids are deduplicated and sorted as strings. Benchmark rows
    sharing an id count as one item; rows with a null id count towards ``n_hit`` but are not listed.
    Null texts have no words, an empty benchmark matches nothing, and other columns are ignored.
    """
    exact = col("exact")
    item_id = col("item_id").cast("string")
    grouped_matches = find_phrases(postings, benchmark, window, slop).groupBy(
        "segment", "place"
    )
    overlap_df = grouped_matches.agg(
        _count_covered_words(collect_set(when(exact, struct("start", "end")))).alias(
            "n_hit"
        ),
        sort_array(collect_set(when(exact, item_id))).alias("items"),
        sort_array(collect_set(item_id)).alias("all_items"),
    )
    return (
        get_indexed_texts(postings)
        .join(overlap_df, ["segment", "place"], "left")
        .select(
            "id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("items", array()).alias("items"),
            coalesce(array_except("all_items", "items"), array()).alias("near_items"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows whose ``text`` contains a window of any benchmark item; keep the rest unchanged.

    With ``slop``, proximity matches count too. Each row is evaluated on its own text even if its id
    is null or duplicated. Rows with null text are kept.
    """
    key = unused_column_name("key", docs)
    with stored_for_now(build_postings(docs, document_key())) as postings:
        matches = find_phrases(postings, benchmark, window, slop)
        contaminated_keys = checkpoint_and_release_shuffles(
            matches.select(col("id").alias(key)).distinct()
        )
    return null_safe_join(
        docs.withColumn(key, document_key()), contaminated_keys, [key], "left_anti"
    ).drop(key)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's ten-word benchmark matches: words covered and items matched."""
    postings = materialize_columnar(
        build_postings(read_corpus(spark, data_dir), "doc_id")
    )
    return measure_contamination(
        postings, read_corpus(spark, data_dir, "benchmark")
    ).select(
        col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("near_items").cast("long").alias("n_near_items"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        new_words = max_end - greatest(acc["reach"], span["start"])
        return struct((acc["words"] + new_words).alias("words"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    initial = struct(zero.alias("words"), zero.alias("reach"))
    return aggregate(sort_array(spans), initial, merge_span)["words"]
