"""End-to-end batch pipeline from raw files to the two ranking serving tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from aerotally.functions.numbers import mean_per_flight, sum_minutes
from aerotally.operators.filters import has_values
from aerotally.operators.records import cast_fields
from aerotally.operators.totals import union_all
from aerotally.plans.ingest.cleaning import clean_files
from aerotally.plans.rankings.by_airport import build_airport_lists
from aerotally.schema import AIRPORT_RANKINGS, LIST_LENGTH
from aerotally.sinks.serving import ParquetStore, ServingStore, create_scratch_store
from aerotally.sources.dataset import table_path
from aerotally.workspace import cached, scratch_folder, unique_name


def publish_rankings(
    flights: DataFrame, store: ServingStore, k: int = LIST_LENGTH
) -> None:
    """Upsert each airport's top carriers and destinations, using a single scan of ``flights``."""
    totals = (
        flights.filter(has_values("origin", "dep_delay"))
        .groupBy("origin", "carrier", "dest")
        .agg(count("*").alias("flights"), sum_minutes("dep_delay").alias("total"))
    )
    mean = mean_per_flight(sum_minutes("total"), F.sum("flights")).alias(
        "mean_dep_delay"
    )
    with cached(totals):
        for ranking in AIRPORT_RANKINGS:
            means = (
                totals.filter(has_values(ranking.item))
                .groupBy("origin", ranking.item)
                .agg(mean)
            )
            store.upsert(ranking.table, build_airport_lists(means, ranking, k))


def publish_raw_files(
    spark: SparkSession,
    source: str,
    cleaned_folder: str,
    store: ServingStore,
    suffix: str = "",
    k: int = LIST_LENGTH,
) -> None:
    """Clean the raw files into a new subfolder of ``cleaned_folder``, then publish the rankings."""
    cleaned = clean_files(
        spark, source, f"{cleaned_folder}/{unique_name('flights')}", suffix
    )
    publish_rankings(cast_fields(cleaned), store, k)


def read_rank_tables(store: ParquetStore) -> DataFrame:
    """Union both ranking tables, adding a ``ranking`` column and renaming the list to ``codes``."""
    return union_all(
        store.read(ranking.table)
        .withColumnRenamed(ranking.column, "codes")
        .select(lit(ranking.name).alias("ranking"), "*")
        for ranking in AIRPORT_RANKINGS
    )


def raw_to_rank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw files, publish the rankings and return both serving tables."""
    store = create_scratch_store(
        spark, data_dir, *(ranking.table for ranking in AIRPORT_RANKINGS)
    )
    source = table_path(data_dir, "ontime_raw")
    publish_raw_files(spark, source, scratch_folder(spark, "cleaned"), store)
    return read_rank_tables(store)
