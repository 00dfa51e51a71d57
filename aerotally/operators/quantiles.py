"""Exact and approximate quantiles per group, without collecting a group's values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    posexplode,
    rint,
    when,
)

from aerotally.workspace import materialize

# The rank error of an estimate is at most the group size divided by this value.
SKETCH_ACCURACY = 2000

# Delays are reported to a hundredth of a minute, so a bin rarely holds two different values.
_BINS_PER_UNIT = 100


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's ``flights`` count and an estimate of each named quantile.

    The sketches are bounded in size and mergeable, so this also works on a streaming DataFrame.
    """
    sketch = percentile_approx(value, list(quantiles.values()), SKETCH_ACCURACY)
    quantile_cols = (
        col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)
    )
    return (
        df.groupBy(*keys)
        .agg(count(value).alias("flights"), sketch.alias("_estimates"))
        .select(*keys, "flights", *quantile_cols)
    )


def order_statistics(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    **rank_fns: Callable[[Column], Column],
) -> DataFrame:
    """Return the exact values at the given ranks of each group's sorted ``value`` column.

    Each keyword argument names a result column and maps the group size to a 1-based rank. Keys must
    be non-null and values finite. Each row is weighted by its ``copies``.

    A fine-grained histogram, built map-side, locates the bin containing each rank. Only if that bin
    holds multiple distinct values is the input read again, to sort just that bin.
    """
    binned = counts.withColumn("_bin", rint(col(value) * _BINS_PER_UNIT))
    histogram = binned.groupBy(*keys, "_bin").agg(
        F.sum("copies").alias("_count"),
        F.min(value).alias("_value"),
        F.max(value).alias("_highest"),
    )
    target_ranks = array(
        *(rank_fn(col("_size")).cast("bigint") for rank_fn in rank_fns.values())
    )
    group_size = F.sum("_count").over(Window.partitionBy(*keys))
    matches = materialize(
        histogram.withColumns(
            {"_before": _count_before(keys, "_bin"), "_size": group_size}
        )
        .select("*", posexplode(target_ranks).alias("_which", "_place"))
        .transform(_filter_to_position)
    )

    is_mixed_bin = col("_value") != col("_highest")
    if not matches.filter(is_mixed_bin).isEmpty():
        refined = (
            binned.groupBy(*keys, "_bin", col(value).alias("_value"))
            .agg(F.sum("copies").alias("_count"))
            .join(
                matches.filter(is_mixed_bin).select(*keys, "_bin", "_which", "_place"),
                [*keys, "_bin"],
            )
            .withColumn("_before", _count_before([*keys, "_which"], "_value"))
            .transform(_filter_to_position)
        )
        matches = matches.filter(~is_mixed_bin).unionByName(
            refined, allowMissingColumns=True
        )

    result_cols = (
        F.max(when(col("_which") == index, col("_value"))).alias(name)
        for index, name in enumerate(rank_fns)
    )
    return matches.groupBy(*keys).agg(*result_cols)


def exact_median(
    counts: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return each group's middle value, or the mean of the middle two; see :func:`order_statistics`."""
    middle_values = order_statistics(
        counts,
        keys,
        value,
        _lower=lambda size: floor((size + 1) / 2),
        _upper=lambda size: floor(size / 2) + 1,
    )
    return middle_values.select(
        *keys, ((col("_lower") + col("_upper")) / 2).alias(output_col)
    )


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value: str, percent: int, output_col: str
) -> DataFrame:
    """Compute each group's exact percentile using the nearest-rank method."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    rank_fns = {output_col: lambda size: ceil(size * percent / 100)}
    return order_statistics(df.withColumn("copies", lit(1)), keys, value, **rank_fns)


def _count_before(group_cols: Sequence[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_count").over(running_window) - col("_count")


def _filter_to_position(counts: DataFrame) -> DataFrame:
    """Keep rows whose rank range contains ``_place``, and make ``_place`` relative to that range."""
    with_relative_rank = counts.withColumn("_place", col("_place") - col("_before"))
    return with_relative_rank.filter(col("_place").between(1, col("_count")))
