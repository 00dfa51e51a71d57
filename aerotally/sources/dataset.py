"""Dataset readers. A dataset is a folder with one Parquet table, ``<name>.parquet``, per input."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.schema import FLIGHT_SCHEMA, LINE_TABLE_SCHEMA, MESSAGE_SCHEMA
from aerotally.workspace import unique_name

_DUMP_SCHEMA = "run_id bigint, line_no bigint, line string"

SCHEMAS = {
    "flights": FLIGHT_SCHEMA,
    "ontime_raw": LINE_TABLE_SCHEMA,
    "flight_lines": LINE_TABLE_SCHEMA,
    "flight_messages": MESSAGE_SCHEMA,
    "trip_requests": "request_id bigint, start_date date, origin string, via string, dest string",
    "carrier_rank_dumps": _DUMP_SCHEMA,
    "destination_rank_dumps": _DUMP_SCHEMA,
    "stored_carrier_ranks": "airport string, carrier_rank array<string>",
    "stored_destination_ranks": "airport string, destination_rank array<string>",
    "stored_route_delays": "source string, destination string, mean_arrival_delay decimal(18,4)",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's typed flights table."""
    return read_table(spark, data_dir, "flights")


def register_flights(spark: SparkSession, data_dir: str) -> str:
    """Register the dataset's flights as a temporary view and return the view name."""
    view_name = unique_name("flights")
    read_flights(spark, data_dir).createTempView(view_name)
    return view_name
