"""Score document quality with a factorization machine (Rendle, 2010).

Each feature has a linear weight and a short latent factor vector, and each feature pair contributes
the dot product of its vectors. This lets the model learn interactions, e.g. that few distinct words
indicate low quality only in a short text. The pairwise sum is half the difference between the
squared sum and the sum of squares, so it takes time linear in the number of features.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    floor,
    lit,
    log2,
    octet_length,
    struct,
    xxhash64,
)

from aerotally.llm.corpus import in_fold, read_corpus, sanitize_text
from aerotally.llm.features import Features, sigmoid
from aerotally.llm.fitting import (
    draw_stratified_sample,
    fit_weights,
    materialize_features,
)
from aerotally.llm.frames import with_struct_fields
from aerotally.llm.quality_features import FEATURE_COUNT, extract_quality_features
from aerotally.llm.words import slice_texts_by_bytes
from aerotally.operators.ranking import top_k_per_group

GOOD_SCORE = 0.7

_RATE, _ROUNDS = 0.2, 4
_L2_PENALTY = 1e-3
_INIT_SCALE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. Row 0 of ``weights`` holds linear weights; the rest are latent factors."""

    weights: np.ndarray
    metadata: Sequence[Column | str]


def compute_margins(features: Features, weights: np.ndarray) -> np.ndarray:
    """Return the log odds of good quality for each row."""
    sums = features.weighted_sums(weights)
    sum_of_squares = features.squared().weighted_sums(
        (weights[1:] ** 2).sum(axis=0, keepdims=True)
    )
    return sums[0] + 0.5 * ((sums[1:] ** 2).sum(axis=0) - sum_of_squares[0])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    num_factors: int = 8,
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit a model to the ``quality`` column of ``labels``, on at most ``max_examples`` full texts.

    ``metadata`` lists columns of ``docs`` to use as categorical features. Labels other than 0 and
    1, and labels without a document, are ignored; duplicate labels count once. If documents share
    an id, only one gets the label. With no training examples, the model scores everything 0.5.
    """
    int_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    sample = draw_stratified_sample(
        int_labels.filter("label IN (0, 1)"), lit("all"), max_examples
    )
    inputs = docs.select(
        "doc_id",
        sanitize_text().alias("text"),
        _hash_metadata(metadata).alias("metadata"),
    )
    joined = inputs.join(broadcast(sample.rows), "doc_id")
    labeled_docs = top_k_per_group(joined, ["draw"], [xxhash64("text", "metadata")], 1)
    sample = replace(sample, rows=labeled_docs)
    examples = materialize_features(
        sample, lambda batch: extract_quality_features(batch["text"], batch["metadata"])
    )
    weights = np.zeros((1 + num_factors, FEATURE_COUNT), np.float32)
    if not examples.isEmpty():
        weights[1:] = np.random.default_rng(0).normal(0, _INIT_SCALE, weights[1:].shape)
        weights = fit_weights(examples, weights, _compute_gradient, _RATE, _ROUNDS)
    return QualityModel(weights, metadata)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is of good quality.

    Rows are scored independently, and a null text is treated as empty. Other columns are kept,
    except an existing ``score``.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @arrow_udf("double")
    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        feature_chunks = (
            extract_quality_features(texts[row_slice], metadata[row_slice])
            for row_slice in slice_texts_by_bytes(texts)
        )
        margins = np.concatenate(
            [
                compute_margins(chunk, broadcast_weights.value)
                for chunk in feature_chunks
            ],
            dtype=float,
        )
        return pa.array(sigmoid(margins))

    return with_struct_fields(
        docs,
        struct(
            score_batch(sanitize_text(), _hash_metadata(model.metadata)).alias("score")
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model fitted on the labels outside a 25% holdout fold."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(4, 2)
    size_bucket = floor(log2(octet_length(sanitize_text()) + 1))
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(docs, fit_quality_model(docs, labels, [size_bucket]))
    predicted = (col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _hash_metadata(metadata: Sequence[Column | str]) -> Column:
    hashes = (xxhash64(lit(index), column) for index, column in enumerate(metadata))
    return array(*hashes).cast("array<long>")


def _compute_gradient(
    features: Features, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    errors = (sigmoid(compute_margins(features, weights)) - labels)[None]
    gradient = features.feature_sums(
        np.vstack([errors, errors * features.weighted_sums(weights[1:])])
    )
    gradient[1:] -= features.squared().feature_sums(errors) * weights[1:]
    return gradient + _L2_PENALTY * weights
