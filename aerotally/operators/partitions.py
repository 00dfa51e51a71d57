"""Partition sizing and skew detection based on row counts."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod

ROWS_PER_TASK = 500_000
# Hash partitioning is only balanced if each group is a small fraction of a partition.
_SKEW_THRESHOLD = 0.2
_BUCKETS_PER_TASK = 64


def estimate_num_partitions(df: DataFrame, growth: int = 1) -> int:
    """Estimate the partitions needed to sort or group ``df`` with little memory per task.

    ``growth`` is the number of rows that each input row expands to.

    Spark sizes scans and coalesced shuffles by compressed bytes, but a flight is over ten times
    larger in memory. This counts rows instead, which reads no column of an unfiltered Parquet table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(df.count() * growth / ROWS_PER_TASK))


def detect_skewed_groups(
    df: DataFrame, group_cols: Sequence[Column | str], num_partitions: int
) -> Column | None:
    """Return a predicate matching rows in skewed groups, or ``None`` if no group is skewed.

    Groups are counted in hash buckets to keep the shuffle small at any cardinality. At most five
    buckets per partition can be skewed; a small group in a skewed bucket is flagged too.
    """
    bucket = pmod(F.hash(*group_cols), num_partitions * _BUCKETS_PER_TASK)
    bucket_counts = df.groupBy(bucket).count()
    skewed_buckets = bucket_counts.filter(
        col("count") > _SKEW_THRESHOLD * ROWS_PER_TASK
    ).collect()
    return (
        bucket.isin([bucket_id for bucket_id, _ in skewed_buckets])
        if skewed_buckets
        else None
    )


def allocate_partitions_by_section(
    section_sizes: Mapping[object, int], section: Column, keys: Sequence[str]
) -> tuple[int, Column]:
    """Return a partition count and a partition ID column such that no sections share a partition.

    Each ``section`` value gets enough partitions for its row count in ``section_sizes``, and is
    hash partitioned across them by ``keys``. Rows of unlisted sections get a null partition ID.
    """
    partition_counts = [
        math.ceil(size / ROWS_PER_TASK) for size in section_sizes.values()
    ]
    *offsets, total_partitions = accumulate(partition_counts, initial=0)
    offset, partition_count = (
        map_from_arrays(lit(list(section_sizes)), lit(values))[section]
        for values in (offsets, partition_counts)
    )
    return total_partitions, offset + pmod(F.hash(*keys), partition_count)
