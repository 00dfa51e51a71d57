"""The three serving tables that applications query for rankings and route delays."""

from functools import partial
from typing import Protocol
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from aerotally.schema import CARRIERS, DESTINATIONS, ROUTE_DELAY_TABLE, SERVING_KEYS
from aerotally.sinks.database import (
    CassandraConnection,
    DatabaseStore,
    SqliteConnection,
)
from aerotally.sinks.table import Table
from aerotally.sources.dataset import read_table
from aerotally.workspace import scratch_folder

# Maps each serving table to the dataset table containing its current snapshot.
_SNAPSHOTS = {
    CARRIERS.table: "stored_carrier_ranks",
    DESTINATIONS.table: "stored_destination_ranks",
    ROUTE_DELAY_TABLE: "stored_route_delays",
}


class ServingStore(Protocol):
    """A storage backend for the serving tables."""

    def upsert(self, table: str, rows: DataFrame) -> None:
        """Upsert ``rows`` by primary key, leaving other rows unchanged."""


class ParquetStore:
    """A serving store backed by Parquet tables in one directory."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.tables = {
            name: Table(spark, f"{base_dir}/{name}", keys)
            for name, keys in SERVING_KEYS.items()
        }

    def upsert(self, table: str, rows: DataFrame) -> None:
        self.tables[table].upsert(rows)

    def read(self, table: str) -> DataFrame:
        return self.tables[table].read()


def open_store(spark: SparkSession, uri: str) -> ServingStore:
    """Open the store at ``cassandra://HOST,HOST/KEYSPACE``, ``sqlite:FILE`` or a directory path."""
    parts = urlparse(uri)
    if parts.scheme == "cassandra":
        hosts = parts.netloc.split(",")
        keyspace = parts.path.strip("/")
        return DatabaseStore(partial(CassandraConnection, hosts, keyspace))
    if parts.scheme == "sqlite":
        return DatabaseStore(partial(SqliteConnection, parts.path))
    return ParquetStore(spark, uri)


def create_scratch_store(
    spark: SparkSession, data_dir: str, *tables: str
) -> ParquetStore:
    """Create an isolated store for one run, seeding ``tables`` from the dataset snapshots."""
    store = ParquetStore(spark, scratch_folder(spark, "serving"))
    for table in tables:
        store.tables[table].overwrite(read_table(spark, data_dir, _SNAPSHOTS[table]))
    return store
