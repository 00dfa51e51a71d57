"""Streaming jobs that archive messages, deduplicate reports and keep the latest row per flight."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aerotally.functions.numbers import mean_per_flight, sum_minutes
from aerotally.operators.filters import has_values, is_complete
from aerotally.operators.records import (
    parse_and_validate_lines,
    decode_messages,
    parse_messages,
)
from aerotally.schema import FLIGHT_COLUMNS, FLIGHT_KEY
from aerotally.sinks.table import Batch, Table
from aerotally.sources.messages import read_dataset_stream
from aerotally.streaming.runner import StreamRun, available_now_run, stream_session
from aerotally.workspace import cached, scratch_folder

# Order matters: a flight's latest report is the maximum by the first three columns.
_REPORT_COLUMNS = (
    "msg_time",
    "msg_partition",
    "msg_offset",
    "dest",
    "dep_delay",
    "arr_delay",
)

_LATEST_FLIGHTS_SQL = f"""
    SELECT {", ".join(FLIGHT_KEY)}, report.*, messages FROM (
        SELECT {", ".join(FLIGHT_KEY)},
               max(struct({", ".join(_REPORT_COLUMNS)})) AS report, sum(messages) AS messages
        FROM (SELECT * FROM {{stored}} UNION ALL SELECT * EXCEPT (_change) FROM {{changes}})
        GROUP BY ALL
    )
"""


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add each message's flight record and ``status``: empty, malformed, incomplete or complete."""
    status = (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "empty")
        .when(col("malformed"), "malformed")
        .when(is_complete(), "complete")
        .otherwise("incomplete")
    )
    validated = parse_and_validate_lines(decode_messages(messages))
    return validated.select(*messages.columns, *FLIGHT_COLUMNS, status.alias("status"))


def start_archive(
    messages: DataFrame, output: str, quarantine: str, run: StreamRun
) -> list[StreamingQuery]:
    """Append all decoded messages to ``output``, and raw invalid messages to ``quarantine``.

    Both are plain Parquet folders, each written by a separate query.
    """
    classified = classify_messages(messages)
    decoded = classified.select(
        "msg_partition", "msg_offset", *FLIGHT_COLUMNS, "status"
    )
    invalid_messages = classified.filter("status IN ('empty', 'malformed')").select(
        *messages.columns, "status"
    )
    return [
        run.stage("archive").append_files(decoded, output),
        run.stage("quarantine").append_files(invalid_messages, quarantine),
    ]


def start_latest_flights(
    messages: DataFrame, output: str, run: StreamRun, period: str = "month"
) -> StreamingQuery:
    """Maintain each flight's latest report and message count in ``output``.

    Each micro-batch writes only the latest reports of its own flights. These are merged with the
    stored rows on read, and periodically compacted into their ``dep_date``'s ``period`` partition.
    """
    table = Table(messages.sparkSession, output, date_column="dep_date", period=period)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        latest_reports = (
            batch_df.groupBy(*FLIGHT_KEY)
            .agg(
                F.max(struct(*_REPORT_COLUMNS)).alias("report"),
                count("*").alias("messages"),
            )
            .select(*FLIGHT_KEY, "report.*", "messages")
        )
        table.record(latest_reports, _LATEST_FLIGHTS_SQL, batch)

    keyed_reports = parse_messages(messages).filter(has_values(*FLIGHT_KEY))
    return run.for_each_batch(
        keyed_reports.select(*FLIGHT_KEY, *_REPORT_COLUMNS), write_batch
    )


def start_deduplication(
    messages: DataFrame, output: str, totals_output: str, run: StreamRun
) -> StreamingQuery:
    """Append deduplicated arrival reports to ``output`` and maintain totals per carrier.

    A duplicate can arrive at any time, so every report stays in the state store; read
    ``messages`` in a :func:`stream_session` with on-disk state. An aggregation is used instead of
    ``dropDuplicates`` so that a heavily duplicated message is pre-aggregated before the shuffle.
    """
    spark = messages.sparkSession
    reports_table = Table(spark, output)
    totals_table = Table(spark, totals_output)

    def merge_carrier_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        agg_exprs = F.max("messages"), F.sum("reports"), sum_minutes("total_arr_delay")
        return (
            existing.unionByName(updates)
            .groupBy("carrier")
            .agg(*agg_exprs)
            .toDF(*updates.columns)
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            # Force evaluation, even on replay: Spark only commits state for a computed batch.
            batch_df.count()
            new_reports = batch_df.filter("report IS NOT NULL AND is_new").select(
                "carrier", "report.*"
            )
            message_counts = batch_df.filter("report IS NULL").select(
                "carrier", "messages"
            )
            increments = new_reports.selectExpr(
                "carrier", "1 AS reports", "arr_delay AS total_arr_delay"
            )
            totals_table.merge(
                message_counts.unionByName(increments, allowMissingColumns=True),
                merge_carrier_totals,
                batch,
            )
            reports_table.append(new_reports, batch)

    # Emit two rows per message: one for its report, and one with a null report for its carrier.
    report_key = explode(array(struct("msg_value", "dep_date", "arr_delay"), lit(None)))
    is_new = F.min("batch_time") == F.max("batch_time")
    report_counts = (
        parse_messages(messages)
        .filter(has_values("carrier", "arr_delay"))
        .select(
            "carrier",
            report_key.alias("report"),
            current_timestamp().alias("batch_time"),
        )
        .groupBy("carrier", "report")
        .agg(count("*").alias("messages"), is_new.alias("is_new"))
    )
    return run.for_each_batch(report_counts, write_batch, "update")


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed archive of the full message log, with each message's validation status."""
    output = scratch_folder(spark, "archive")
    quarantine = scratch_folder(spark, "quarantine")
    messages = read_dataset_stream(spark, data_dir)
    for query in start_archive(messages, output, quarantine, available_now_run(spark)):
        query.awaitTermination()
    return spark.read.parquet(output)


def stream_latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per flight in the message log; corrections replace earlier reports."""
    messages = read_dataset_stream(spark, data_dir)
    output = scratch_folder(spark, "latest_flights")
    start_latest_flights(messages, output, available_now_run(spark)).awaitTermination()
    latest_flights = Table(spark, output).read()
    return latest_flights.select(
        *FLIGHT_KEY, "dest", "dep_delay", "arr_delay", "msg_time", "messages"
    )


def stream_dedup_carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's mean arrival delay over deduplicated reports."""
    output = scratch_folder(spark, "reports")
    totals_output = scratch_folder(spark, "carrier_totals")
    messages = read_dataset_stream(stream_session(spark, state_on_disk=True), data_dir)
    start_deduplication(
        messages, output, totals_output, available_now_run(spark)
    ).awaitTermination()
    mean_delay = mean_per_flight("total_arr_delay", "reports").alias("mean_arr_delay")
    return (
        Table(spark, totals_output)
        .read()
        .select("carrier", "messages", "reports", mean_delay)
    )
