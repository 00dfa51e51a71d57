"""Top-k selection and ranking.

An ``order`` is a list of sort keys, ascending with nulls first; negate a numeric key to sort
descending. It should end with a unique column, so that ties are broken deterministically.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from aerotally.workspace import materialize

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def top_k(df: DataFrame, order: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank``. Each task emits only its local top ``k``."""
    _validate_k(k)
    entry = struct(struct(*order).alias("order"), struct(*df.columns).alias("row"))
    top_entries = (
        df.orderBy(*order)
        .limit(k)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    numbered = top_entries.select(posexplode("entries.row"))
    return numbered.select((col("pos") + 1).alias("rank"), "col.*")


def rank_within(group_cols: Sequence[str], order: SortOrder) -> Column:
    """Return the 1-based row number in each group. Meant for aggregated rows, not raw flights."""
    return row_number().over(Window.partitionBy(*group_cols).orderBy(*order))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with ``rank``. Groups are truncated before the shuffle."""
    _validate_k(k)
    return df.withColumn("rank", rank_within(group_cols, order)).filter(
        col("rank") <= k
    )


def collect_ranked_lists(
    ranked: DataFrame, group_col: str, item_col: str, output_col: str
) -> DataFrame:
    """Collect the output of :func:`top_k_per_group` into one array per group, in rank order."""
    entries = sort_array(collect_list(struct("rank", item_col)))
    return ranked.groupBy(group_col).agg(entries[item_col].alias(output_col))


def with_global_rank(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a global ``rank`` without moving all rows into a single partition.

    Rows are range partitioned and sorted; a row's rank is its position in its partition plus the
    sizes of all preceding partitions. Only the partition sizes are collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    row_counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    first_ranks = lit(list(accumulate(row_counts, initial=1)))
    rank = first_ranks[partition_id] + col("_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed.select(*df.columns, rank.cast("int").alias("rank"))


def group_minima(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    size: str | None = None,
    tasks: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Return all rows tied for their group's minimum ``measure``, as distinct rows with ``copies``.

    Any existing ``copies`` in ``df`` are summed. ``size`` names an extra output column for the
    group's count of rows with a non-null measure. Minima are first computed per input partition,
    which spreads skewed groups and heavily duplicated rows over many tasks. Only a group's distinct
    local minima are shuffled to a single task.

    If ``tasks`` is set, rows are repartitioned into that many partitions before sorting, so that
    task memory does not depend on the input partitioning. If neither ``size`` nor ``tasks`` is set,
    rows above their local minimum are never shuffled.

    Set ``distinct`` if the rows are already deduplicated, such as previously computed minima. They
    are ranked in one pass, without a shuffle if already partitioned by a subset of ``group_cols``.
    """
    if "copies" not in df.columns:
        df = df.withColumn("copies", lit(1))
    df = df.filter(col(measure).isNotNull())
    if distinct:
        df = _dealt(df, group_cols, tasks)
        if size:
            df = df.withColumn(size, _group_total("copies", group_cols, measure))
        return _filter_to_minimum(df, group_cols, measure)
    salted = df.withColumn("_split", spark_partition_id())
    salted_keys = [*group_cols, "_split"]
    salted = _dealt(salted, salted_keys, tasks)
    if size:
        # Store each input partition's count on only its first minimum row to avoid double counting.
        is_first = rank_within(salted_keys, [measure]) == 1
        salted = salted.withColumn(
            size, _group_total("copies", salted_keys, measure) * is_first.cast("int")
        )
    local_minima = _dealt(
        _aggregate_minima(salted, salted_keys, measure, size).drop("_split"),
        group_cols,
        tasks,
    )
    if size:
        local_minima = local_minima.withColumn(
            size, _group_total(size, group_cols, measure)
        )
    return _aggregate_minima(local_minima, group_cols, measure)


def _dealt(df: DataFrame, group_cols: Sequence[str], tasks: int | None) -> DataFrame:
    return df.repartition(tasks, *group_cols) if tasks else df


def _group_total(column: str, group_cols: Sequence[str], measure: str) -> Column:
    """Sum ``column`` over each group, using the ranking window's order so both share one sort."""
    rank_window = Window.partitionBy(*group_cols).orderBy(measure)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(column).over(group_window)


def _filter_to_minimum(
    df: DataFrame, group_cols: Sequence[str], measure: str
) -> DataFrame:
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(measure))
    return df.withColumn("_place", rank).filter(col("_place") == 1).drop("_place")


def _aggregate_minima(
    df: DataFrame, group_cols: Sequence[str], measure: str, count_col: str | None = None
) -> DataFrame:
    sum_cols = [count_col, "copies"] if count_col else ["copies"]
    return (
        _filter_to_minimum(df, group_cols, measure)
        .groupBy(*(name for name in df.columns if name not in sum_cols))
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError(f"a top list needs a length of at least 1, not {k}")
