"""Multisets, represented as distinct rows with a ``copies`` count.

No partition key can split a large number of identical rows. After a map-side count, they pass
through shuffles and joins as a single row, and are only expanded again at the end, in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.partitions import allocate_partitions_by_section
from aerotally.workspace import materialize


def count_copies(df: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its number of ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_copies(df: DataFrame, piece: int = 10_000) -> DataFrame:
    """Invert :func:`count_copies`, expanding each row in chunks of at most ``piece`` copies."""
    chunks = _split_copies(df, piece)
    return _explode_copies(_repartition_for_expansion(chunks, chunks.columns)).drop(
        "_dealt"
    )


def multiset_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile: int = 1024,
    section: Column | None = None,
) -> DataFrame:
    """Inner join two sets of distinct rows with ``copies``, returning one row per pair of copies.

    A key's output size is the product of its two sides, so skew detection based on input sizes
    misses it. A key with more than ``tile`` copies on either side is therefore salted into a grid of
    independently joined tiles. Both inputs are read more than once; materialize or cache them.

    ``section`` is a non-null, low-cardinality expression of the keys, such as their month. Each
    value is joined in dedicated partitions, as many as its output size requires, so that the result
    can be written partitioned by section without another shuffle.
    """
    side_counts = left.select(*keys, col("copies").alias("_rows")).unionByName(
        right.select(*keys, col("copies").alias("_columns")), allowMissingColumns=True
    )
    axes = ("_rows", "_columns")
    key_counts = side_counts.groupBy(*keys).agg(
        *(F.sum(axis).alias(axis) for axis in axes)
    )
    output_sizes = {}
    if section is not None:
        key_counts = materialize(key_counts.dropna())
        # A joined row is the size of two input rows.
        output_sizes = dict(
            key_counts.groupBy(section).agg(expr("2 * sum(_rows * _columns)")).collect()
        )
    tile_counts = (ceil(col(axis) / tile).alias(axis) for axis in axes)
    salt_grids = key_counts.select(*keys, *tile_counts).filter("_rows * _columns > 1")
    join_keys = list(keys)
    if not salt_grids.isEmpty():
        salt_grids = broadcast_if_small(materialize(salt_grids))
        join_keys += ["_rows", "_columns"]
        left = _salt_and_replicate(left, salt_grids, keys, tile, "_rows", "_columns")
        right = _salt_and_replicate(right, salt_grids, keys, tile, "_columns", "_rows")
    right_renamed = right.withColumnRenamed("copies", "_partners")
    if output_sizes:
        num_partitions, partition_id = allocate_partitions_by_section(
            output_sizes, section, join_keys
        )
        left = left.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )
        right_renamed = right_renamed.withColumn("_task", partition_id).repartitionById(
            num_partitions, "_task"
        )
        join_keys.append("_task")
    else:
        left = _repartition_for_expansion(left, join_keys)
    joined = left.join(right_renamed.hint("merge"), join_keys)
    joined = joined.withColumn("copies", col("copies") * col("_partners"))
    return _explode_copies(joined.drop("_partners", "_rows", "_columns", "_task"))


def _salt_and_replicate(
    df: DataFrame,
    salt_grids: DataFrame,
    keys: Sequence[str],
    tile: int,
    salt_axis: str,
    replica_axis: str,
) -> DataFrame:
    """Salt one join side along the grid's ``salt_axis`` and replicate it along ``replica_axis``."""
    return (
        _split_copies(df, tile)
        .join(salt_grids, list(keys), "left")
        .fillna(1, [salt_axis, replica_axis])
        .select(
            *df.columns,
            pmod(xxhash64(*df.columns, "_dealt"), salt_axis).alias(salt_axis),
            explode(sequence(lit(0), col(replica_axis) - 1)).alias(replica_axis),
        )
    )


def _split_copies(df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each row into chunks of at most ``chunk_size`` copies, with their offset in ``_dealt``."""
    offset = explode(sequence(lit(0), col("copies") - 1, lit(chunk_size)))
    chunk_copies = least(col("copies") - col("_dealt"), lit(chunk_size))
    return df.withColumn("_dealt", offset).withColumn("copies", chunk_copies)


def _repartition_for_expansion(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition before expanding rows; an explicit count stops Spark coalescing partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _explode_copies(df: DataFrame) -> DataFrame:
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return df.withColumn("_copy", repeats).drop("copies", "_copy")
