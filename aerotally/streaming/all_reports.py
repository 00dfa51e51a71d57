"""All five live reports, computed in one pass over the stream so they reflect the same messages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.numbers import round_to_four_places, mean_minutes
from aerotally.operators.filters import has_values
from aerotally.operators.ranking import rank_within, collect_ranked_lists
from aerotally.operators.records import decode_messages, parse_lines
from aerotally.schema import (
    CARRIERS,
    DESTINATIONS,
    LIST_LENGTH,
    MISSING_MARKER,
    ROUTE_DELAY_TABLE,
)
from aerotally.sinks.leaderboard import AIRPORT_LINE, CARRIER_LINE, Leaderboard
from aerotally.sinks.serving import ParquetStore, ServingStore
from aerotally.sinks.table import Batch, Table
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.leaderboards import logged_leaderboard
from aerotally.streaming.runner import StreamRun, available_now_run
from aerotally.workspace import scratch_folder

AIRPORT_TRAFFIC = "airport_traffic"
CARRIER_RANK = "carrier_rank"
ROUTE_MEAN_DELAY = "route_mean_delay"
AIRPORT_LISTS = {
    "carriers_by_airport": CARRIERS,
    "destinations_by_airport": DESTINATIONS,
}


@dataclass(frozen=True)
class ReportOutputs:
    """The report sinks. ``overview`` receives the ranked rows of all five in a single write."""

    overview: Table
    airports: Leaderboard
    carriers: Leaderboard
    store: ServingStore

    def publish(self, ranked: DataFrame) -> None:
        """Write ``ranked`` and derive the two leaderboards and three serving tables from it."""
        self.overview.overwrite(ranked)
        overview_df = self.overview.read()

        def get_report(name: str) -> DataFrame:
            return overview_df.filter(col("report") == name)

        airport_exprs = ("rank", "item AS airport", "bigint(value) AS flights")
        self.airports.publish(
            get_report(AIRPORT_TRAFFIC).selectExpr(*airport_exprs), AIRPORT_LINE
        )
        carrier_exprs = ("rank", "item AS carrier", "value AS mean_arr_delay")
        self.carriers.publish(
            get_report(CARRIER_RANK).selectExpr(*carrier_exprs), CARRIER_LINE
        )
        for name, ranking in AIRPORT_LISTS.items():
            ranked_lists = collect_ranked_lists(
                get_report(name), "airport", "item", ranking.column
            )
            self.store.upsert(ranking.table, ranked_lists)
        routes = get_report(ROUTE_MEAN_DELAY).select(
            col("airport").alias("source"),
            col("item").alias("destination"),
            round_to_four_places(col("value")).alias("mean_arrival_delay"),
        )
        self.store.upsert(ROUTE_DELAY_TABLE, routes)


def aggregate_report_values(messages: DataFrame) -> DataFrame:
    """Compute ``value`` per ``report``, ``airport`` and ``item`` in a single aggregation."""

    def build_entry(
        report: str, airport: Column, item_column: str, amount: Column
    ) -> Column:
        return struct(
            lit(report).alias("report"),
            airport.alias("airport"),
            col(item_column).alias("item"),
            amount.alias("amount"),
        )

    all_airports, origin = lit(""), col("origin")
    dep_delay = col("dep_delay")
    arr_delay = col("arr_delay")
    entries = array(
        build_entry(AIRPORT_TRAFFIC, all_airports, "origin", lit(1.0)),
        build_entry(AIRPORT_TRAFFIC, all_airports, "dest", lit(1.0)),
        build_entry(CARRIER_RANK, all_airports, "carrier", arr_delay),
        *(
            build_entry(name, origin, ranking.item, dep_delay)
            for name, ranking in AIRPORT_LISTS.items()
        ),
        build_entry(ROUTE_MEAN_DELAY, origin, "dest", arr_delay),
    )
    is_traffic = col("report") == AIRPORT_TRAFFIC
    return (
        parse_lines(decode_messages(messages))
        .withColumn("marked", col("line").contains(MISSING_MARKER))
        .select("marked", inline(entries))
        .filter(has_values("airport", "item", "amount") & (is_traffic | ~col("marked")))
        .groupBy("report", "airport", "item")
        .agg(
            when(is_traffic, count("amount"))
            .otherwise(mean_minutes("amount"))
            .alias("value")
        )
    )


def rank_reports(report_values: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Rank :func:`aggregate_report_values` rows, keeping the top ``k`` except for route means."""
    report, value = col("report"), col("value")
    sort_keys = [when(report == AIRPORT_TRAFFIC, -value).otherwise(value), "item"]
    return (
        report_values.withColumn("rank", rank_within(["report", "airport"], sort_keys))
        .filter((col("rank") <= k) | (report == ROUTE_MEAN_DELAY))
        .select("report", "airport", "item", "rank", "value")
    )


def start_all_reports(
    messages: DataFrame, outputs: ReportOutputs, run: StreamRun, k: int = LIST_LENGTH
) -> StreamingQuery:
    """Publish all five reports after each batch. Stopping the returned query stops them all."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        outputs.publish(rank_reports(batch_df, k))

    return run.for_each_batch(
        aggregate_report_values(messages), write_batch, "complete"
    )


def scratch_outputs(spark: SparkSession, store: ServingStore) -> ReportOutputs:
    """Create temporary outputs for one run that write to ``store`` and log the leaderboards."""
    overview = Table(spark, scratch_folder(spark, "reports"))
    return ReportOutputs(
        overview, logged_leaderboard(spark), logged_leaderboard(spark), store
    )


def stream_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full message log and return the ranked rows of all five live reports."""
    outputs = scratch_outputs(
        spark, ParquetStore(spark, scratch_folder(spark, "serving"))
    )
    start_all_reports(
        read_dataset_stream(spark, data_dir), outputs, available_now_run(spark)
    ).awaitTermination()
    return outputs.overview.read()
