"""Clean the wide on-time CSV files into ten-field flight lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerotally.functions.fields import clean_field
from aerotally.schema import FLIGHT_COLUMNS
from aerotally.sinks.text import write_flight_lines
from aerotally.sources.dataset import table_path
from aerotally.sources.files import read_cleaned_fields, read_raw_fields
from aerotally.workspace import scratch_folder


def clean_fields(raw_fields: DataFrame) -> DataFrame:
    """Strip quotes from the ten fields and mark missing values. No rows are dropped."""
    return raw_fields.withColumns(
        {name: clean_field(col(name)) for name in FLIGHT_COLUMNS}
    )


def clean_files(
    spark: SparkSession, source: str, output: str, suffix: str = ""
) -> DataFrame:
    """Clean files matching ``*<suffix>.csv`` into the new directory ``output`` without a shuffle.

    Returns the written fields as strings.
    """
    write_flight_lines(clean_fields(read_raw_fields(spark, source, suffix)), output)
    return read_cleaned_fields(spark, output)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw files and return the ten string fields of every data line."""
    return clean_files(
        spark, table_path(data_dir, "ontime_raw"), scratch_folder(spark, "cleaned")
    )
