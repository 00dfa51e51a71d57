"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, shiftrightunsigned, xxhash64

from aerotally.filesystem import FileSystem
from aerotally.workspace import materialize, scratch_folder

_FRACTION_BITS = 53
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unused_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, however many fields are selected or filtered downstream.
    """
    names = rows.select(struct_col).schema[0].dataType.names
    temp_names = [unused_column_name(f"_{name}", rows) for name in names]
    expanded_df = rows.select("*", inline(array(struct_col)).alias(*temp_names))
    return expanded_df.withColumns(dict(zip(names, map(col, temp_names)))).drop(
        *temp_names
    )


def null_safe_join(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a DataFrame with few rows per join key, treating null keys as equal.

    Null-safe keys force a separate shuffle on each side, even if ``right_df`` was just aggregated
    by these keys. That plan shape lets adaptive query execution split skewed keys.
    """
    right_keys = {
        key: unused_column_name(f"{key}_sought", rows, right_df) for key in keys
    }
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return rows.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def repartition_fixed(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy rows; a fixed partition count prevents AQE coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def checkpoint_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete the upstream shuffle files.

    Spark otherwise keeps these files until garbage collection, so a multi-step job would need disk
    space for all of them at once.
    """
    checkpointed_df = materialize(rows)
    rows._jdf.queryExecution().executedPlan().execute().cleanShuffleDependencies(True)
    return checkpointed_df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each action's shuffle files as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in a new shared scratch folder that is deleted on exit."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "intermediate")
    rows.write.parquet(folder)
    try:
        yield spark.read.schema(rows.schema).parquet(folder)
    finally:
        FileSystem(spark, folder).remove(folder)


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return (
        shiftrightunsigned(xxhash64(*columns), 64 - _FRACTION_BITS)
        / 2.0**_FRACTION_BITS
    )
