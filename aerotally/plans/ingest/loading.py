"""Incrementally load flight files into the typed catalog table that SQL jobs query."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when, year

from aerotally.functions.fields import is_blank
from aerotally.operators.records import parse_and_validate_lines
from aerotally.schema import FLIGHT_COLUMNS
from aerotally.sinks.catalog import NamedTable
from aerotally.sinks.ledger import register_new_files
from aerotally.sinks.table import Table
from aerotally.sources.dataset import table_path
from aerotally.sources.files import SourceSnapshot, snapshot_flight_files
from aerotally.workspace import scratch_folder, unique_name


def store_flights(
    snapshot: SourceSnapshot,
    parse: Callable[[DataFrame], DataFrame],
    table: str,
    base_dir: str,
) -> NamedTable:
    """Parse the files in ``snapshot`` that are not yet loaded and append them to ``table``.

    A ledger in ``base_dir`` tracks loaded files, so the table is not scanned and an interrupted
    load can be rerun safely. Filtering on ``dep_year`` reads only that year's partition.
    """
    spark = snapshot.listing.sparkSession
    target = NamedTable(spark, table, f"{base_dir}/flights", partition_by=["dep_year"])
    batch_id = max(target.deliveries(), default=-1) + 1
    new_files = register_new_files(
        snapshot.listing, Table(spark, f"{base_dir}/loaded_files"), batch_id
    )
    flights = parse(snapshot.read(new_files)).withColumn("dep_year", year("dep_date"))
    target.register(flights.schema)
    if not new_files.isEmpty():
        target.add(flights, batch_id)
    return target


def load_files(
    spark: SparkSession,
    source: str,
    table: str,
    base_dir: str,
    pattern: str = "*",
    strict: bool = False,
) -> DataFrame:
    """Load flight files matching ``pattern`` into ``table``, skipping those already loaded.

    Malformed lines are loaded with any parseable fields, flagged, and copied to the table
    ``<table>_malformed``. The copy is taken from the loaded rows, so files are parsed only once.
    With ``strict``, a malformed line fails the job instead, and nothing is loaded.
    """
    parse_error = raise_error(
        format_string("malformed line in %s: %s", "file_name", "line")
    )
    malformed_line = when(
        col("malformed"), parse_error if strict else col("line")
    ).cast("string")

    def parse(lines: DataFrame) -> DataFrame:
        return parse_and_validate_lines(lines.filter(~is_blank(col("line")))).select(
            "file_name",
            *FLIGHT_COLUMNS,
            "malformed",
            malformed_line.alias("malformed_line"),
        )

    target = store_flights(
        snapshot_flight_files(spark, source, pattern), parse, table, base_dir
    )
    error_table = NamedTable(spark, f"{table}_malformed", f"{base_dir}/malformed")
    flagged = target.read().filter("malformed")
    malformed = flagged.selectExpr("file_name", "malformed_line AS line", "delivery")
    error_table.register(malformed.drop("delivery").schema)
    for batch_id in sorted(target.deliveries() - error_table.deliveries()):
        error_table.add(
            malformed.filter(col("delivery") == batch_id).drop("delivery"), batch_id
        )
    return target.read()


def load_flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flight files into a catalog table and return its rows, flagging malformed lines."""
    source = table_path(data_dir, "flight_lines")
    loaded = load_files(
        spark, source, unique_name("flights"), scratch_folder(spark, "load")
    )
    return loaded.select("file_name", *FLIGHT_COLUMNS, "malformed")
