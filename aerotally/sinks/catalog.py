"""Spark catalog tables for SQL jobs, appended to atomically one delivery at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aerotally.filesystem import FileSystem
from aerotally.workspace import unique_name

_PREFIX = "delivery="


class NamedTable:
    """A catalog table at ``location``, partitioned by ``delivery`` and then ``partition_by``.

    Each delivery is written to a hidden staging directory and committed with an atomic rename.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._name = name
        self._location = location
        self._partition_by = list(partition_by)
        self._files = FileSystem(spark, location)

    def deliveries(self) -> set[int]:
        """Return the IDs of the committed deliveries."""
        names = [
            name for name in self._files.names(self._location) if name[0] not in "._"
        ]
        if unexpected := [name for name in names if not name.startswith(_PREFIX)]:
            raise ValueError(
                f"{self._location} holds {unexpected[0]}, which is not a delivery"
            )
        return {int(name.removeprefix(_PREFIX)) for name in names}

    def register(self, schema: StructType) -> None:
        """Create the table if it does not exist and recover the partitions at its location."""
        self._files.make_folder(self._location)
        partition_columns = ", ".join(["delivery", *self._partition_by])
        self._spark.sql(
            "CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) "
            f"({schema.toNullable().toDDL()}, delivery int) "
            f"USING parquet PARTITIONED BY ({partition_columns}) LOCATION :location",
            {"name": self._name, "location": self._files.absolute(self._location)},
        )
        self._spark.catalog.recoverPartitions(self._name)

    def add(self, df: DataFrame, delivery_id: int) -> None:
        """Append ``df`` to the registered table under a ``delivery_id`` that is not yet in use."""
        staging_dir = f"{self._location}/{unique_name('_draft')}"
        df.write.parquet(staging_dir, partitionBy=self._partition_by or None)
        self._files.publish(staging_dir, f"{self._location}/{_PREFIX}{delivery_id}")
        self._spark.catalog.recoverPartitions(self._name)

    def read(self) -> DataFrame:
        return self._spark.table(self._name)
