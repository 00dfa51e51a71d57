"""Running aggregates over ordered groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, floor

RunningAggregate = tuple[Callable[[str], Column], Column]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    block_size: int,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the rows with the same key and a lower ``position``.

    Each keyword argument maps a new column name to ``(F.sum | F.min | F.max, value)``; the column
    is null if there are no preceding rows. Positions must be integers, unique within a key; negate
    them to aggregate over following rows instead.

    A window partitioned by key alone would sort a hot key in one task. Instead, positions are split
    into blocks of ``block_size``, each starting with a seed row that aggregates all earlier blocks.
    """
    block_keys = [*keys, "_block"]
    with_blocks = df.withColumns(
        {"_position": position, "_block": floor(position / block_size)}
        | {name: value for name, (_, value) in aggregates.items()}
    )

    def aggregate_preceding(
        partition_cols: Sequence[str], order_col: str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()
        }

    seeds = (
        with_blocks.groupBy(*block_keys)
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_preceding(keys, "_block"))
    )
    return (
        with_blocks.unionByName(seeds, allowMissingColumns=True)
        .withColumns(aggregate_preceding(block_keys, "_position"))
        .filter(col("_position").isNotNull())
        .drop("_position", "_block")
    )
