"""Streaming aggregations over files arriving in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.fields import format_flight_line
from aerotally.functions.numbers import mean_per_flight, sum_minutes
from aerotally.operators.filters import has_values
from aerotally.operators.records import parse_lines, cast_fields
from aerotally.plans.ingest.cleaning import clean_fields
from aerotally.plans.routes.delays import route_means
from aerotally.schema import MISSING_MARKER, ROUTE_DELAY_TABLE, SERVING_KEYS
from aerotally.sinks.table import Table
from aerotally.sources.dataset import table_path
from aerotally.sources.files import StreamOptions, read_cleaned_fields, read_raw_fields
from aerotally.streaming.runner import StreamRun, available_now_run
from aerotally.streaming.serving import ROUTE_INTERVAL_SECONDS
from aerotally.workspace import scratch_folder


def start_departure_totals(
    lines: DataFrame, output: str, run: StreamRun
) -> StreamingQuery:
    """Maintain departure delay totals per origin and carrier in ``output`` from a line stream.

    Each micro-batch upserts running totals rather than increments, so writes are idempotent.
    """
    keys = ("origin", "carrier")
    totals = (
        parse_lines(lines)
        .filter(has_values(*keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("flights"),
            count("dep_delay").alias("measured"),
            coalesce(sum_minutes("dep_delay"), lit(0.0)).alias("total_dep_delay"),
        )
        .withColumn("mean_dep_delay", mean_per_flight("total_dep_delay", "measured"))
    )
    table = Table(lines.sparkSession, output, keys)
    return run.for_each_batch(
        totals, lambda batch_df, batch: table.upsert(batch_df), "update"
    )


def start_raw_route_delays(
    raw_fields: DataFrame, cleaned_dir: str, output: str, run: StreamRun
) -> list[StreamingQuery]:
    """Clean a raw stream into ``cleaned_dir`` and maintain mean route delays in ``output``.

    Runs two queries; the second reads the first one's output like any downstream consumer. The
    raw files are therefore parsed only once, and the means are never ahead of the cleaned data.
    """
    spark = raw_fields.sparkSession
    run = run.usually_every(ROUTE_INTERVAL_SECONDS)
    lines = clean_fields(raw_fields).select(format_flight_line())
    cleaning_query = run.stage("cleaning").append_files(lines, cleaned_dir, "text")
    if run.until_caught_up:
        cleaning_query.awaitTermination()

    cleaned = read_cleaned_fields(spark, cleaned_dir, StreamOptions())
    complete_flights = cast_fields(
        cleaned.filter(~format_flight_line().contains(MISSING_MARKER))
    )
    mean_delays = route_means(complete_flights).drop("total_arr_delay")
    table = Table(spark, output, SERVING_KEYS[ROUTE_DELAY_TABLE])
    averaging_query = run.stage("averaging").for_each_batch(
        mean_delays, lambda batch_df, batch: table.upsert(batch_df), "update"
    )
    return [cleaning_query, averaging_query]


def stream_raw_to_route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean all raw files, and return each route's mean arrival delay."""
    raw_fields = read_raw_fields(
        spark, table_path(data_dir, "ontime_raw"), follow=StreamOptions()
    )
    cleaned_dir = scratch_folder(spark, "feed")
    output = scratch_folder(spark, "route_delays")
    for query in start_raw_route_delays(
        raw_fields, cleaned_dir, output, available_now_run(spark)
    ):
        query.awaitTermination()
    return Table(spark, output).read()
