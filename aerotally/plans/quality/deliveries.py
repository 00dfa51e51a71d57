"""Data quality audits of the incoming raw files and the message topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    floor,
    greatest,
    lit,
    sha2,
    unhex,
    unix_micros,
    when,
)

from aerotally.functions.clock import utc_date
from aerotally.functions.fields import (
    any_missing,
    any_malformed,
    has_csv_fields,
    parse_field,
)
from aerotally.operators.filters import has_values
from aerotally.operators.ordered import with_preceding_aggregates
from aerotally.operators.records import parse_messages
from aerotally.plans.ingest.cleaning import clean_fields
from aerotally.schema import RAW_WIDTH
from aerotally.sources.dataset import read_table
from aerotally.sources.files import is_data_line, with_raw_fields


def audit_raw_lines(raw_lines: DataFrame) -> DataFrame:
    """Count the data lines that fail each quality check, per CSV file in ``raw_lines``."""
    csv_lines = raw_lines.filter(col("file_name").endswith(".csv"))
    checks = {
        "short_lines": ~has_csv_fields(col("line"), RAW_WIDTH),
        "incomplete_lines": any_missing(),
        "unreadable_lines": any_malformed(),
    }
    # Keep headers, unflagged, so that a header-only file still gets a row. Detect duplicates by
    # hash, which shuffles a tenth of the bytes that the full lines would.
    audit_columns = {
        "digest": unhex(sha2("line", 256)),
        "dep_date": parse_field(col("dep_date"), "date"),
        **checks,
    }
    flagged = clean_fields(with_raw_fields(csv_lines)).select(
        "file_name",
        *(
            when(is_data_line(), expr).alias(name)
            for name, expr in audit_columns.items()
        ),
    )
    return flagged.groupBy("file_name").agg(
        count("digest").alias("data_lines"),
        *(count_if(name).alias(name) for name in checks),
        (count("digest") - count_distinct("digest")).alias("repeated_lines"),
        F.min("dep_date").alias("first_date"),
        F.max("dep_date").alias("last_date"),
    )


def audit_messages(messages: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Count offset gaps, null values and out-of-order messages per topic partition.

    Partition size is unbounded, so each is processed in blocks of ``block_size`` offsets.
    """
    offset, sent = col("msg_offset"), col("sent")
    metadata = messages.select(
        "msg_partition",
        "msg_offset",
        unix_micros("msg_time").alias("sent"),
        col("msg_value").isNull().alias("no_value"),
    )
    with_preceding = with_preceding_aggregates(
        metadata,
        ["msg_partition"],
        offset,
        block_size,
        previous=(F.max, offset),
        latest=(F.max, sent),
    )
    lag_micros = greatest(col("latest") - sent, lit(0))
    return with_preceding.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(offset > col("previous") + 1).alias("gaps"),
        count_if("no_value").alias("null_values"),
        count_if(lag_micros > 0).alias("out_of_order"),
        floor(F.max(lag_micros) / 1_000_000).alias("max_lag_seconds"),
    )


def reporting_lags(messages: DataFrame) -> DataFrame:
    """Count messages per carrier and days since the flight date, with their cumulative share."""
    lag = date_diff(utc_date("msg_time"), "dep_date").alias("lag_days")
    window = Window.partitionBy("carrier")
    share = F.sum("messages").over(window.orderBy("lag_days")) / F.sum("messages").over(
        window
    )
    return (
        parse_messages(messages)
        .filter(has_values("carrier", "dep_date"))
        .groupBy("carrier", lag)
        .agg(count("*").alias("messages"))
        .withColumn("share_by_then", share)
    )


def raw_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the short, incomplete, malformed and duplicate lines in each raw file."""
    return audit_raw_lines(read_table(spark, data_dir, "ontime_raw"))


def message_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each flight topic partition for offset gaps, null values and out-of-order messages."""
    return audit_messages(read_table(spark, data_dir, "flight_messages"))


def report_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each carrier's reporting lag in days, to show how long to wait for late data."""
    return reporting_lags(read_table(spark, data_dir, "flight_messages"))
