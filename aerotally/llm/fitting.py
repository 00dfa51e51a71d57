"""Train a text classifier on a bounded sample using iterative parameter mixing.

The sample stays sharded across the executors. In each round, every shard runs AdaGrad from the
current weights and the results are averaged (McDonald et al., 2010). Only weights are collected to
the driver, and the result does not depend on the order or partitioning of the input.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    get,
    lit,
    pmod,
)

from aerotally.llm.arrays import sizes_to_offsets, from_list_array, to_list_array
from aerotally.llm.features import Features
from aerotally.llm.frames import uniform
from aerotally.llm.words import chunk_batches
from aerotally.operators.ranking import top_k_per_group
from aerotally.workspace import materialize

_MAX_SHARDS = 8
_SHARD_ROWS = 500
# Randomly downsample to slightly above the target size first, so few texts are shuffled.
_OVERSAMPLING_FACTOR = 1.25
_BATCH_ROWS = 32
_MIN_STEPS = 40
# Prevents AdaGrad from taking a full step on a rarely seen feature.
_DAMPING = 1e-3

Batches = list[tuple[Features, np.ndarray]]
# Maps (features, labels, weights of those features) to the gradient of the summed loss.
Gradient = Callable[[Features, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class StratifiedSample:
    """Sampled ``rows`` with a random ``draw``, a ``shard`` and a ``stratum`` index into ``strata``."""

    rows: DataFrame
    strata: list[str]
    shards: int


def draw_stratified_sample(
    df: DataFrame, stratum: Column, limit: int
) -> StratifiedSample:
    """Sample at most ``limit`` distinct rows per stratum, deterministically by row content."""
    with_draw_df = df.withColumns({"stratum": stratum, "draw": uniform(*df.columns)})
    sizes = dict(
        with_draw_df.groupBy("stratum").agg(approx_count_distinct("draw")).collect()
    )
    strata = sorted(sizes)
    expected_rows = sum(min(size, limit) for size in sizes.values())
    num_shards = max(1, min(expected_rows // _SHARD_ROWS, _MAX_SHARDS, limit))

    stratum_index = (
        array_position(lit(strata).cast("array<string>"), col("stratum")) - 1
    )
    rates = lit([_OVERSAMPLING_FACTOR * limit / sizes[name] for name in strata]).cast(
        "array<double>"
    )
    downsampled_df = (
        with_draw_df.withColumn("stratum", stratum_index.cast("int"))
        .filter(col("draw") < get(rates, "stratum"))
        .distinct()
        .withColumn("shard", pmod(F.hash("draw"), num_shards))
    )
    sample_df = top_k_per_group(
        downsampled_df, ["stratum", "shard"], ["draw"], limit // num_shards
    )
    return StratifiedSample(sample_df.drop("rank"), strata, num_shards)


def materialize_features(
    sample: StratifiedSample, featurize: Callable[[pa.RecordBatch], Features]
) -> DataFrame:
    """Featurize the sample's ``text`` and materialize it with ``label``, one shard per partition."""

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            features = featurize(chunk)
            offsets = sizes_to_offsets(features.sizes)
            yield pa.record_batch(
                {
                    "label": chunk["label"],
                    "indices": to_list_array(
                        offsets, features.indices.astype(np.int32)
                    ),
                    "values": to_list_array(offsets, features.values),
                }
            )

    sharded_df = sample.rows.repartitionById(
        sample.shards, "shard"
    ).sortWithinPartitions("draw")
    schema = "label int, indices array<int>, values array<float>"
    return materialize(sharded_df.mapInArrow(featurize_partition, schema))


def mean_over_shards(
    examples: DataFrame, compute: Callable[[Batches], np.ndarray]
) -> np.ndarray:
    """Run ``compute`` on each shard from :func:`materialize_features`; return the flattened mean."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(_iter_mini_batches(batches)):
            result = compute(shard).ravel().astype(np.float32)
            yield pa.record_batch(
                {"result": to_list_array(np.array([0, len(result)]), result)}
            )

    sizes, values = from_list_array(
        examples.mapInArrow(process_shard, "result array<float>").toArrow()[0]
    )
    return values.to_numpy().reshape(len(sizes), -1).mean(axis=0)


def fit_weights(
    examples: DataFrame,
    weights: np.ndarray,
    gradient: Gradient,
    learning_rate: float,
    num_rounds: int,
) -> np.ndarray:
    """Train ``weights`` (one column per feature) on non-empty, materialized ``examples``."""
    for round_num in range(1, num_rounds + 1):
        weights_bc = examples.sparkSession.sparkContext.broadcast(weights)
        step_size = learning_rate / math.sqrt(round_num)
        averaged = mean_over_shards(
            examples,
            lambda b: _run_gradient_descent(b, weights_bc.value, gradient, step_size),
        )
        weights = averaged.reshape(weights.shape)
        weights_bc.destroy()
    return weights


def _run_gradient_descent(
    batches: Batches,
    initial_weights: np.ndarray,
    gradient: Gradient,
    learning_rate: float,
) -> np.ndarray:
    weights = initial_weights.copy()
    grad_sq_sums = np.full_like(initial_weights, _DAMPING)
    compacted = [(*features.compact(), labels) for features, labels in batches]
    for indices, features, labels in islice(
        cycle(compacted), max(len(compacted), _MIN_STEPS)
    ):
        grad = gradient(features, labels, weights[:, indices]) / _BATCH_ROWS
        grad_sq_sums[:, indices] += grad**2
        weights[:, indices] -= learning_rate * grad / np.sqrt(grad_sq_sums[:, indices])
    return weights


def _iter_mini_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Features, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            mini_batch = batch.slice(start, _BATCH_ROWS)
            sizes, indices = from_list_array(mini_batch["indices"])
            values = mini_batch["values"].flatten().to_numpy()
            yield Features(sizes, indices.to_numpy(), values), mini_batch[
                "label"
            ].to_numpy()
