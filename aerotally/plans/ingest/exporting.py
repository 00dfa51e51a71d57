"""Export stored flights as flight lines for replay through the line-based jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, coalesce, col, lit, lpad, when

from aerotally.functions.numbers import finite_or_null
from aerotally.schema import DELAY_COLUMNS, FLIGHT_COLUMNS, MISSING_MARKER
from aerotally.sinks.text import write_flight_lines
from aerotally.sources.dataset import read_flights
from aerotally.sources.files import read_flight_lines
from aerotally.workspace import scratch_folder

# At least two decimal places, plus enough optional digits to represent any double.
_DELAY_PATTERN = "0.00" + "#" * 338


def export_flights(flights: DataFrame, output: str) -> None:
    """Write typed flights to the new directory ``output`` in the cleaning job's output format."""
    fields = (
        coalesce(_format_field(name), lit(MISSING_MARKER)).alias(name)
        for name in FLIGHT_COLUMNS
    )
    write_flight_lines(flights.select(*fields), output)


def export_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored flights and return the written lines."""
    output = scratch_folder(spark, "flight_files")
    export_flights(read_flights(spark, data_dir), output)
    return read_flight_lines(spark, output).select("line")


def _format_field(name: str) -> Column:
    """Format a field, padding times to HHMM. Finite delays round-trip; other delays become null."""
    value = col(name)
    if name in DELAY_COLUMNS:
        return call_function(
            "format_number", finite_or_null(name) + 0.0, lit(_DELAY_PATTERN)
        )
    text = value.cast("string")
    if name in ("dep_time", "arr_time"):
        return when(value.between(0, 999), lpad(text, 4, "0")).otherwise(text)
    return text
