"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit has a logistic classifier on hashed byte n-grams. The
predicted language is the one whose codeword best matches the margins, which tolerates a few bit
errors. Decoding is loss-weighted (Escalera et al., 2010): each bit's loss is weighted by its
reliability for that language.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct

from aerotally.llm.corpus import in_fold, read_corpus, sanitize_text
from aerotally.llm.features import BUCKET_BITS, BUCKETS, Features, sigmoid
from aerotally.llm.fitting import (
    Batches,
    draw_stratified_sample,
    fit_weights,
    mean_over_shards,
    materialize_features,
)
from aerotally.llm.frames import with_struct_fields
from aerotally.llm.words import concat_texts, slice_texts_by_bytes

UNDETERMINED = "und"

# Map ASCII digits, punctuation and whitespace to a space.
_LETTERS_ONLY = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in range(256))
# One odd hash multiplier for each n-gram length from 1 to 4.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_MAX_EXHAUSTIVE_LANGUAGES = 5
_RATE, _ROUNDS = 1.0, 3


@dataclass(frozen=True)
class LanguageModel:
    """A fitted ECOC language classifier.

    ``codewords`` and ``reliability`` have one row per language; ``weights`` has one row per bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities as a softmax of negative codeword distances."""
        margins = [
            _extract_ngrams(texts[chunk]).weighted_sums(self.weights)
            for chunk in slice_texts_by_bytes(texts)
        ]
        distances = self.distances(np.hstack(margins).T.astype(float))
        exp_scores = np.exp(distances.min(axis=1, keepdims=True) - distances)
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of each row of bit margins against each codeword."""
        pos_weights, neg_weights = (
            self.reliability * (self.codewords == bit) for bit in (1, -1)
        )
        return (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )


def make_codewords(num_languages: int) -> np.ndarray:
    """Build a code matrix of 1 and -1 in which any two rows differ in at least half their bits.

    Uses an exhaustive code for a small number of languages, and Hadamard matrix rows otherwise.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        rows = 2 ** np.arange(num_languages) // 2
    else:
        rows = np.arange(num_languages)
    splits = np.arange(1, 2 ** int(rows.max(initial=0)).bit_length())
    return np.where(np.bitwise_count(rows[:, None] & splits) % 2, 1, -1)


def fit_language_model(
    docs: DataFrame, texts_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on up to ``texts_per_language`` distinct full texts for each ``lang``.

    Rows with a null language or no letters are ignored.
    """
    labelled_df = docs.select(sanitize_text().alias("text"), col("lang").cast("string"))
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = draw_stratified_sample(valid_df, col("lang"), texts_per_language)
    codewords = make_codewords(len(sample.strata))
    weights = np.zeros((codewords.shape[1], BUCKETS), np.float32)
    if len(sample.strata) < 2:
        return LanguageModel(
            sample.strata, codewords, weights, np.ones(codewords.shape)
        )

    def compute_gradient(
        features: Features, labels: np.ndarray, current_weights: np.ndarray
    ) -> np.ndarray:
        errors = sigmoid(features.weighted_sums(current_weights)) - (
            codewords[labels].T > 0
        )
        return features.feature_sums(errors)

    def count_correct_bits(batches: Batches) -> np.ndarray:
        counts = np.ones(codewords.shape)
        for features, labels in batches:
            np.add.at(
                counts,
                labels,
                features.weighted_sums(weights).T * codewords[labels] > 0,
            )
        return counts

    sample = replace(sample, rows=sample.rows.withColumnRenamed("stratum", "label"))
    examples = materialize_features(
        sample, lambda batch: _extract_ngrams(batch["text"])
    )
    weights = fit_weights(examples, weights, compute_gradient, _RATE, _ROUNDS)
    correct_counts = mean_over_shards(examples, count_correct_bits).reshape(
        codewords.shape
    )
    return LanguageModel(
        sample.strata,
        codewords,
        weights,
        correct_counts / correct_counts.mean(1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Classify each full ``text``, adding ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Ties go to the
    first language in code point order. Null texts and texts with no letters are labelled ``und``
    with score 0 and marked ambiguous. A model with no languages also labels all other texts
    ``und``, but does not mark them ambiguous. Existing columns with these names are overwritten;
    all others are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        probs = (
            local_model.probabilities(texts)
            if local_model.languages
            else np.ones((len(texts), 1))
        )
        second_score, top_score = np.sort(np.pad(probs, [(0, 0), (1, 0)]))[:, -2:].T
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.array([*local_model.languages, UNDETERMINED], object)
        columns = {
            "lang_pred": labels[np.where(has_letter, probs.argmax(axis=1), -1)],
            "score": top_score * has_letter * bool(local_model.languages),
            "ambiguous": ~has_letter | (top_score - second_score < min_score_gap),
        }
        return pa.record_batch(columns).to_struct_array()

    return with_struct_fields(docs, identify(sanitize_text()))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Drop rows that :func:`identify_languages` marks ambiguous, leaving the rest unchanged."""
    wrapped_df = docs.select("text", struct("*").alias("row"))
    return (
        identify_languages(wrapped_df, model, min_score_gap)
        .filter("NOT ambiguous")
        .select("row.*")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding one third of the corpus out of training."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(3, 1)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def _extract_ngrams(texts: pa.Array) -> Features:
    """Extract hashed byte n-grams from lowercased words, without crossing text boundaries."""
    content, offsets = concat_texts(pc.utf8_lower(texts))
    text_bytes = np.frombuffer(content.translate(_LETTERS_ONLY), np.uint8)
    keep_mask = text_bytes != 0x20
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[1:] - 1] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    row_prefixes = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << BUCKET_BITS, sizes
    )
    text_bytes = text_bytes[keep_mask].astype(np.uint32)
    text_starts = np.cumsum(sizes) - sizes

    keys = []
    prev_ngrams = np.zeros_like(text_bytes)
    padding = 0
    for multiplier in _MULTIPLIERS:
        ngrams = (prev_ngrams << 8) | text_bytes
        keys.append(row_prefixes | (ngrams * multiplier) >> (32 - BUCKET_BITS))
        prev_ngrams = np.roll(ngrams, 1)
        padding = (padding << 8) | 0x20
        prev_ngrams[text_starts] = padding
    return Features.bag(len(texts), np.concatenate(keys))
