"""Upsert serving tables into an external database in bounded batches, with retries."""

import json
import sqlite3
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Protocol

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from aerotally.schema import SERVING_KEYS

# This is the only module that runs on executors. Pickle it by value so that they do not need the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Connection(Protocol):
    """An open connection to a database that supports upserts."""

    def write(self, table: str, columns: Sequence[str], rows: Sequence[tuple]) -> None:
        """Upsert ``rows`` by primary key."""

    def close(self) -> None:
        """Close the connection."""


@dataclass(frozen=True)
class DatabaseStore:
    """A database-backed serving store. Executors call ``connect`` to open a :class:`Connection`.

    At most ``connections`` tasks write concurrently, with up to ``batch_rows`` rows per request.
    Writes are idempotent upserts, so a request, task or whole micro-batch can be retried safely.
    """

    connect: Callable[[], Connection]
    batch_rows: int = 200
    connections: int = 4
    attempts: int = 5
    first_pause_seconds: float = 0.5

    def upsert(self, table: str, rows: DataFrame) -> None:
        partitioned_df = rows.repartition(self.connections, *SERVING_KEYS[table])
        partitioned_df.foreachPartition(partial(self.write_rows, table, rows.columns))

    def write_rows(
        self, table: str, columns: Sequence[str], rows: Iterable[tuple]
    ) -> None:
        """Write a partition, reconnecting and retrying failed batches with exponential backoff."""
        connection = None
        for batch in batched(rows, self.batch_rows):
            for attempt in range(1, self.attempts + 1):
                try:
                    connection = connection or self.connect()
                    connection.write(table, columns, batch)
                    break
                except Exception:
                    if connection:
                        connection.close()
                    if attempt == self.attempts:
                        raise
                    connection = None
                    time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
        if connection:
            connection.close()


class CassandraConnection:
    """A connection to existing tables in a Cassandra keyspace. Requires the ``cassandra`` extra."""

    def __init__(self, hosts: Sequence[str], keyspace: str) -> None:
        try:
            from cassandra.cluster import Cluster
        except ImportError as error:
            raise ImportError(
                "install aerotally[cassandra] on the executors"
            ) from error
        self._cluster = Cluster(list(hosts))
        self._session = self._cluster.connect(keyspace)
        self._prepared = {}

    def write(self, table: str, columns: Sequence[str], rows: Sequence[tuple]) -> None:
        query = f"INSERT INTO {table} {_columns_and_placeholders(columns)}"
        if query not in self._prepared:
            self._prepared[query] = self._session.prepare(query)
        # Insert rows concurrently: a multi-partition CQL batch would load a single coordinator.
        for future in [
            self._session.execute_async(self._prepared[query], row) for row in rows
        ]:
            future.result()

    def close(self) -> None:
        self._cluster.shutdown()


class SqliteConnection:
    """A connection to a SQLite file, for serving from a single machine.

    Tables are created as needed. Lists are stored as JSON and decimals as text.
    """

    def __init__(self, path: str) -> None:
        self._database = sqlite3.connect(path, timeout=60)

    def write(self, table: str, columns: Sequence[str], rows: Sequence[tuple]) -> None:
        schema_ddl = (
            f"{', '.join(columns)}, PRIMARY KEY ({', '.join(SERVING_KEYS[table])})"
        )
        with self._database as connection:
            connection.execute(f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl})")
            connection.executemany(
                f"INSERT OR REPLACE INTO {table} {_columns_and_placeholders(columns)}",
                ([_as_text(value) for value in row] for row in rows),
            )

    def close(self) -> None:
        self._database.close()


def read_sqlite(
    spark: SparkSession, path: str, table: str, columns: Sequence[str]
) -> DataFrame:
    """Read a SQLite table as string columns. Return an empty DataFrame if it does not exist."""

    def read_chunks(_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with closing(sqlite3.connect(path)) as connection:
            if connection.execute(
                "SELECT 1 FROM sqlite_master WHERE name = ?", [table]
            ).fetchone():
                query = f"SELECT {', '.join(columns)} FROM {table}"
                yield from pd.read_sql_query(query, connection, chunksize=10_000)

    schema = ", ".join(f"{name} string" for name in columns)
    return spark.range(0, 1, 1, 1).mapInPandas(read_chunks, schema)


def _columns_and_placeholders(columns: Sequence[str]) -> str:
    return f"({', '.join(columns)}) VALUES ({', '.join('?' * len(columns))})"


def _as_text(value: object) -> str | None:
    if value is None:
        return None
    return (
        json.dumps(value, ensure_ascii=False) if isinstance(value, list) else str(value)
    )
