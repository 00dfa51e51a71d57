"""Run the Kafka-to-database job without either external service.

In production, ``start_all_reports`` reads from ``read_kafka_stream`` and writes to a
Cassandra-backed ``DatabaseStore``. Here the message log replaces the broker and a SQLite file
replaces the database; the job, including write batching and retries, is the same.
"""

from functools import partial, reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from aerotally.schema import AIRPORT_RANKINGS, ROUTE_DELAY_TABLE
from aerotally.sinks.database import DatabaseStore, SqliteConnection, read_sqlite
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.all_reports import scratch_outputs, start_all_reports
from aerotally.streaming.runner import available_now_run
from aerotally.workspace import scratch_folder


def stream_broker_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live reports into SQLite and return the union of the three serving tables."""
    location = urlparse(scratch_folder(spark, "serving"))
    if location.scheme not in ("", "file"):
        raise ValueError(
            "a SQLite trial needs the shared folder to be a mounted file system"
        )
    db_path = f"{location.path}.sqlite"
    outputs = scratch_outputs(spark, DatabaseStore(partial(SqliteConnection, db_path)))
    start_all_reports(
        read_dataset_stream(spark, data_dir), outputs, available_now_run(spark)
    ).awaitTermination()

    ranking_dfs = [
        read_sqlite(spark, db_path, ranking.table, ["airport", ranking.column]).select(
            lit(ranking.table).alias("serving_table"),
            "airport",
            from_json(ranking.column, "array<string>").alias("codes"),
        )
        for ranking in AIRPORT_RANKINGS
    ]
    route_columns = ["source", "destination", "mean_arrival_delay"]
    routes = read_sqlite(spark, db_path, ROUTE_DELAY_TABLE, route_columns).select(
        lit(ROUTE_DELAY_TABLE).alias("serving_table"),
        col("source").alias("airport"),
        "destination",
        col("mean_arrival_delay").cast("decimal(18,4)"),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), [*ranking_dfs, routes]
    )
