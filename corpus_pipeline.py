"""Build a training mix from raw documents in five stages, each writing its output as Parquet.

Run with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. The mix is written to
``OUTPUT_FOLDER/5_mixing``. Rerun the same command to resume an interrupted run.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from aerotally.llm.corpus import read_corpus
from aerotally.llm.decontamination import drop_contaminated
from aerotally.llm.language import drop_unidentified, fit_language_model
from aerotally.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from aerotally.llm.pseudonyms import pseudonymize_column, get_session_secret
from aerotally.llm.simhash import drop_near_duplicates
from aerotally.llm.stages import run_stages
from aerotally.session import build_session
from aerotally.workspace import scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the corpus's benchmark."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def hide_personal_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and adjust ``n_chars`` by the change in text length."""
    length = coalesce(F.length("text"), lit(0))
    return (
        docs.withColumn("n_chars", col("n_chars") - length)
        .withColumn(
            "text", pseudonymize_column(col("text"), get_session_secret(spark))["text"]
        )
        .withColumn("n_chars", col("n_chars") + length)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights of 5, 2 and 1, returning one row per ``copy``."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("pii", hide_personal_values),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix that the stages make of the corpus's documents."""
    return run_stages(spark, STAGES, sf_dir, scratch_folder(spark, "pipeline"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a folder for the results of the stages")
    arguments = parser.parse_args()
    logging.basicConfig()
    logging.getLogger("aerotally").setLevel(logging.INFO)
    run_stages(
        build_session("corpus pipeline"), STAGES, arguments.corpus, arguments.output
    )
