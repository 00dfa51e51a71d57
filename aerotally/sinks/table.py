"""Parquet tables with atomic, idempotent batch writes.

Plain Parquet cannot be rewritten while it is read, and ``foreachBatch`` may deliver a batch twice.
Each write therefore goes to a new folder and is committed atomically along with its batch ID.
A failed write leaves the table unchanged, and a replayed batch is skipped.
"""

import datetime
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    spark_partition_id,
    substring,
)
from pyspark.sql.types import StructType

from aerotally.filesystem import FileSystem
from aerotally.operators.ranking import top_k_per_group
from aerotally.operators.totals import merge_totals
from aerotally.sinks.versions import Version, VersionLog
from aerotally.workspace import cached, unique_name

# Partition values are ISO date prefixes; this maps each granularity to its prefix length.
PERIODS = {"year": len("2008"), "month": len("2008-02"), "day": len("2008-02-28")}
_UNDATED = "undated"
_WRITE_PREFIX = "rows"
_BUCKETS_PER_PERIOD = 16
# Compact this many folders with equal batch counts into one, suffixed with the total count.
_FOLDERS_PER_MERGE = 8
_BATCH_COUNT_SEPARATOR = "_of_"

_PartitionPredicate = Callable[[str], bool]


@dataclass(frozen=True)
class Batch:
    """Idempotency key for a write: a writer ID and its monotonically increasing batch number."""

    writer: str
    number: int


class Table:
    """A versioned Parquet table at ``path``, created on first write.

    ``keys`` identify a row for :meth:`upsert` and :meth:`add`. With a ``date_column`` the table
    is partitioned by ``period``, and an update reads and rewrites only the affected partitions.
    :meth:`record` defers that rewrite, compacting once every ``fold_after`` batches.

    The partitioning is saved as metadata, along with any ``settings`` used to compute the rows.
    If opened with different values, the table supports only full reads and full overwrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        date_column: str | None = None,
        period: str = "month",
        settings: Mapping[str, int | str] | None = None,
        retention_seconds: float = 900,
        fold_after: int = 256,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = tuple(keys)
        self._fold_after = fold_after
        self._date_column = date_column
        self._label_length = PERIODS[period]
        self._definition = {
            "date_column": date_column,
            "period": period,
            **(settings or {}),
        }
        self._files = FileSystem(spark, path)
        self._log = VersionLog(self._files, self.path, retention_seconds)

    @classmethod
    def as_written(cls, spark: SparkSession, path: str) -> Self:
        """Open the table at ``path`` with the partitioning and settings from its metadata."""
        settings = cls(spark, path)._log.current().definition
        layout = {
            key: settings.pop(key)
            for key in ("date_column", "period")
            if key in settings
        }
        return cls(spark, path, settings=settings, **layout)

    def exists(self) -> bool:
        return self._log.current().schema is not None

    def last_batch(self, writer: str) -> int:
        """Return the writer's last committed batch number, or -1 if there is none."""
        return self._log.current().batches.get(writer, -1)

    def holds(self, batch: Batch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return batch is not None and batch.number <= self.last_batch(batch.writer)

    def period(self) -> Column:
        """Return the partition expression, for writers that pre-partition their data."""
        return self._label_column()

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        return self._read()

    def read_between(self, start: datetime.date, end: datetime.date) -> DataFrame:
        """Read rows dated ``start`` to ``end`` inclusive, with partition pruning."""
        df = self._read(
            lambda partition: self._label(start) <= partition <= self._label(end)
        )
        return df.filter(col(self._date_column).between(start, end))

    def read_dates(self, dates: Collection[datetime.date]) -> DataFrame:
        """Read rows for the given ``dates``, with partition pruning."""
        partitions = {self._label(date) for date in dates}
        df = self._read(lambda partition: partition in partitions)
        return df.filter(_date_filter(self._date_column, dates))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._write(df)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, unless ``batch`` has already been committed.

        For unpartitioned tables, an empty batch leaves no folder and small folders are compacted
        on write, so the folder count grows logarithmically with the number of batches.
        """
        if self.holds(batch):
            return
        if self._date_column is None:
            version = self._log.current()
            folders = self._extended(self._select(version, lambda partition: True), df)
            self._commit(version, batch, schema=df.schema.jsonValue(), folders=folders)
        else:
            self._fold()
            self._write(df, keep=lambda partition: True, batch=batch)

    def record(
        self,
        changes: DataFrame,
        merge_sql: str,
        batch: Batch | None = None,
        gathered: bool = False,
    ) -> None:
        """Apply ``changes`` to a partitioned table using merge-on-read, writing only the changes.

        ``merge_sql`` is the Spark SQL query that readers run to merge the ``{stored}`` rows with
        the pending ``{changes}``, which are sequenced by ``_change``. The first batch is written
        directly as the base data. Set ``gathered`` to skip that write's shuffle when the input is
        already split into small partitions of one :meth:`period` each.
        """
        if self.holds(batch):
            return
        version = self._log.current()
        if not self._select(version, lambda partition: True):
            self._write(changes, batch=batch, gathered=gathered)
            return
        sequenced_df = changes.withColumn("_change", lit(version.number).cast("bigint"))
        change_folders = self._extended(version.changes, sequenced_df)
        self._commit(version, batch, changes=change_folders, resolve=merge_sql)
        if sum(map(_parse_batch_count, change_folders)) >= self._fold_after:
            self._fold()

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""

        def keep_latest(stored: DataFrame, changes: DataFrame) -> DataFrame:
            old = stored.selectExpr("*", "1 AS _age")
            new = changes.selectExpr("*", "0 AS _age")
            latest_df = top_k_per_group(old.unionByName(new), self.keys, ["_age"], 1)
            return latest_df.drop("_age", "rank")

        self.merge(df, keep_latest)

    def add(self, totals: DataFrame, batch: Batch) -> None:
        """Add the non-key columns of ``totals`` to the stored totals for the same keys."""
        self.merge(
            totals,
            lambda stored, new: merge_totals(stored.unionByName(new), self.keys),
            batch,
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(stored, changes)``."""
        if self.holds(batch):
            return
        self._fold()
        if not self.exists():
            self._write(merge_fn(changes.limit(0), changes), batch=batch)
        elif self._date_column is None:
            self._write(merge_fn(self.read(), changes), batch=batch)
        else:
            with cached(changes):
                affected = self._labels_of(changes)
                stored = self._read(lambda p: p in affected)
                self._write(
                    merge_fn(stored, changes), lambda p: p not in affected, batch
                )

    def unused_folders(self) -> list[str]:
        """List orphaned data folders left by superseded or failed writes."""
        data_folders = []
        for name in self._files.names(self.path):
            if name.startswith(f"{_WRITE_PREFIX}_"):
                data_folders += self._period_folders(name) or [name]
        version = self._log.current()
        in_use = {*version.folders, *version.changes}
        return [
            f"{self.path}/{folder}" for folder in data_folders if folder not in in_use
        ]

    def _read(self, predicate: _PartitionPredicate | None = None) -> DataFrame:
        version = self._log.current()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        schema = StructType.fromJson(version.schema)
        folders = self._select(version, predicate) if predicate else version.folders
        stored = self._scan(schema, folders)
        if not version.changes:
            return stored
        return self.spark.sql(
            version.resolve, stored=stored, changes=self._changes(version)
        )

    def _changes(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.schema).add("_change", "long")
        return self._scan(schema, version.changes)

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )

    def _fold(self) -> None:
        """Compact any pending changes into the partitions they affect."""
        version = self._log.current()
        if version.changes:
            affected = self._labels_of(self._changes(version))
            self._write(
                self._read(lambda p: p in affected), lambda p: p not in affected
            )

    def _extended(self, folders: list[str], df: DataFrame) -> list[str]:
        """Write ``df`` to a new folder and return the updated folder list.

        Tiered compaction merges trailing folders into the new one whenever a tier fills up.
        To evaluate ``df`` only once, the folder is written first and deleted if it is empty.
        """
        retained, batch_count, tail_size = folders, 1, _FOLDERS_PER_MERGE - 1
        while [_parse_batch_count(f) for f in retained[-tail_size:]] == [
            batch_count
        ] * tail_size:
            retained, batch_count = (
                retained[:-tail_size],
                batch_count * _FOLDERS_PER_MERGE,
            )
        if batch_count > 1:
            existing_df = self._scan(df.schema, folders[len(retained) :])
            df = existing_df.unionByName(df).hint("rebalance")
        folder = f"{unique_name(_WRITE_PREFIX)}{_BATCH_COUNT_SEPARATOR}{batch_count}"
        df.write.parquet(f"{self.path}/{folder}")
        if self._scan(df.schema, [folder]).isEmpty():
            self._files.remove(f"{self.path}/{folder}")
            return folders
        return [*retained, folder]

    def _write(
        self,
        df: DataFrame,
        keep: _PartitionPredicate | None = None,
        batch: Batch | None = None,
        gathered: bool = False,
    ) -> None:
        """Write a new version containing ``df`` and the existing partitions matching ``keep``."""
        version = self._log.current()
        retained = self._select(version, keep) if keep else []
        folder = unique_name(_WRITE_PREFIX)
        output_path = f"{self.path}/{folder}"
        if self._date_column is None:
            df.write.parquet(output_path)
            written = [folder]
        else:
            self._by_period(df, gathered).write.parquet(
                output_path, partitionBy="stored_period"
            )
            written = self._period_folders(folder)
        schema = df.schema.jsonValue()
        self._commit(
            version,
            batch,
            folder,
            schema=schema,
            folders=retained + written,
            changes=[],
        )

    def _commit(
        self, base: Version, batch: Batch | None, *parents: str, **updates: object
    ) -> None:
        """Commit ``base`` with ``updates`` applied; ``parents`` are its new parent folders."""
        batches = base.batches | ({batch.writer: batch.number} if batch else {})
        updates |= {"batches": batches, "definition": self._definition}
        version = replace(base, number=base.number + 1, **updates)
        new_folders = {*version.folders, *version.changes}.difference(
            base.folders, base.changes
        )
        self._log.commit(version, [*parents, *new_folders])

    def _by_period(self, df: DataFrame, gathered: bool) -> DataFrame:
        """Add ``stored_period`` and, unless ``gathered``, rebalance to limit files per partition.

        Spark splits skewed partitions by compressed size, which underestimates partitions with
        many identical rows. Salting by input partition ID spreads those rows across tasks.
        """
        if gathered:
            return df.withColumn("stored_period", self._label_column())
        salt = spark_partition_id() % _BUCKETS_PER_PERIOD
        salted_df = df.withColumns(
            {"stored_period": self._label_column(), "_lane": salt}
        )
        return salted_df.hint("rebalance", "stored_period", "_lane").drop("_lane")

    def _select(self, version: Version, predicate: _PartitionPredicate) -> list[str]:
        if version.folders and version.definition != self._definition:
            raise ValueError(
                f"{self.path} has {version.definition}, not {self._definition}"
            )
        return [
            folder
            for folder in version.folders
            if predicate(_parse_partition_value(folder))
        ]

    def _period_folders(self, parent: str) -> list[str]:
        names = self._files.names(f"{self.path}/{parent}")
        return [f"{parent}/{name}" for name in names if _parse_partition_value(name)]

    def _label(self, date: datetime.date) -> str:
        return date.isoformat()[: self._label_length]

    def _label_column(self) -> Column:
        iso_date = col(self._date_column).cast("string")
        return coalesce(substring(iso_date, 1, self._label_length), lit(_UNDATED))

    def _labels_of(self, df: DataFrame) -> set[str]:
        """Collect distinct partition values. The result is bounded by date range, not row count."""
        return {
            value for (value,) in df.select(self._label_column()).distinct().collect()
        }


def replace_by_key_sql(*keys: str) -> str:
    """Build SQL for :meth:`Table.record` that replaces each key's rows with its latest change."""
    key_columns = ", ".join(keys)
    join_condition = " AND ".join(f"own.{name} = latest.{name}" for name in keys)
    return f"""
        WITH latest AS (SELECT {key_columns}, max(_change) AS _change FROM {{changes}} GROUP BY ALL)
        SELECT * FROM {{stored}} own LEFT ANTI JOIN latest ON {join_condition}
        UNION ALL
        SELECT * EXCEPT (_change) FROM {{changes}} own
        LEFT SEMI JOIN latest ON {join_condition} AND own._change = latest._change
    """


def _parse_batch_count(folder: str) -> int:
    return int(folder.partition(_BATCH_COUNT_SEPARATOR)[2] or 1)


def _date_filter(column: str, dates: Collection[datetime.date]) -> Column:
    """Build a predicate that checks whether ``column`` is in ``dates``."""
    literals = ", ".join(f"DATE '{date}'" for date in sorted(dates))
    return expr(f"`{column}` IN ({literals})") if dates else lit(False)


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]
