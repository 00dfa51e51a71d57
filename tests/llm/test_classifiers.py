import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aerotally.llm.corpus import read_corpus
from aerotally.llm.features import Features
from aerotally.llm.language import (
    document_languages,
    drop_unidentified,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from aerotally.llm.quality import (
    document_quality,
    fit_quality_model,
    compute_margins,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_words,
    collect_records,
    write_corpus,
)
from tests.support import rows

# Synthetic languages with overlapping alphabets.
ALPHABETS = {f"l{n}": "abcdefghijklmnopñжзи"[2 * n : 2 * n + 6] for n in range(8)}


def random_sentence(rng, alphabet, num_words=20):
    return " ".join(random_words(rng, num_words, alphabet))


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(0)
    docs = [
        (0, random_sentence(rng, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for _ in range(200)
    ]
    edge_cases = (
        [(1, text, None) for text in EDGE_CASE_TEXTS]
        + [(2, "123", "digits")]
        + [docs[0]] * 1000
    )
    return fit_language_model(
        make_corpus_df(spark, docs + edge_cases), texts_per_language=130
    )


@pytest.mark.parametrize("count", [2, 3, 4, 5, 6, 9, 100])
def test_codewords_differ_in_at_least_half_of_their_bits(count):
    codewords = make_codewords(count)
    assert min(np.mean(a != b) for a, b in combinations(codewords, 2)) >= 0.5
    assert (np.abs(codewords.sum(axis=0)) < count).all()


def test_decoding_corrects_single_bit_errors(languages):
    assert languages.languages == list(ALPHABETS)
    for bit in range(languages.codewords.shape[1]):
        corrupted = 4.0 * languages.codewords
        corrupted[:, bit] *= -1
        assert list(languages.distances(corrupted).argmin(axis=1)) == list(
            range(len(ALPHABETS))
        )


def test_identifies_language_of_unseen_docs_from_full_text(spark, languages):
    rng = random.Random(1)
    docs = [
        (0, random_sentence(rng, alphabet).upper(), lang)
        for lang, alphabet in ALPHABETS.items()
    ]
    mixed_text = f"{random_sentence(rng, ALPHABETS['l0'], 500)} {random_sentence(rng, ALPHABETS['l6'], 30_000)}"
    docs += [
        (1, mixed_text, "l6"),
        (None, None, "und"),
        (2, "", "und"),
        (3, "12 ?! €", "und"),
    ]
    for row in collect_records(
        identify_languages(make_corpus_df(spark, docs), languages)
    ):
        assert row["lang_pred"] == row["lang"]
        assert row["ambiguous"] == (row["lang"] == "und") == (row["score"] == 0)


def test_batch_predictions_match_individual_predictions(languages):
    texts = ["", " abc", "ghij ", "?", "ж"]
    expected = [languages.probabilities(pa.array([text]))[0] for text in texts]
    assert languages.probabilities(pa.array(texts)) == pytest.approx(np.array(expected))


def test_drops_docs_with_ambiguous_language(spark):
    docs = [
        (1, "both", "a"),
        (2, "both", "b"),
        (3, "xxx", "a"),
        (4, "zzz", "b"),
        (5, None, "a"),
    ]
    docs = make_corpus_df(spark, docs)
    identified_docs = drop_unidentified(docs, fit_language_model(docs))
    assert identified_docs.dtypes == docs.dtypes
    assert rows(identified_docs.select("doc_id")) == [(3,), (4,)]


@pytest.mark.parametrize(
    ("lang", "result"), [("en", ("en", 1, False)), (None, ("und", 0, False))]
)
def test_handles_fewer_than_two_languages(spark, lang, result):
    docs = make_corpus_df(spark, [(1, "text", lang)])
    predictions = identify_languages(docs, fit_language_model(docs))
    assert rows(predictions["lang_pred", "score", "ambiguous"]) == [result]


def test_language_accuracy_on_held_out_docs(spark, sample_data):
    labels = read_corpus(spark, sample_data).select("doc_id", "lang")
    predictions = collect_records(
        document_languages(spark, sample_data).join(labels, "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in predictions
    )
    assert (
        np.mean(
            [row["lang_pred"] == row["lang"] for row in predictions if row["held_out"]]
        )
        > 0.98
    )


def test_linear_time_margin_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(4, 6))
    values = rng.normal(size=(3, 6))
    expected = [
        weights[0] @ x
        + sum(
            weights[1:, i] @ weights[1:, j] * x[i] * x[j]
            for i, j in combinations(range(6), 2)
        )
        for x in values
    ]
    features = Features.dense(np.arange(6), values)
    assert compute_margins(features, weights) == pytest.approx(expected, rel=1e-5)


def test_quality_model_learns_word_metadata_interactions(spark):
    cases = [
        ("cats", "a", 1),
        ("cats", "b", 0),
        ("dogs", "a", 0),
        ("dogs", "b", 1),
    ] * 20
    docs = make_corpus_df(
        spark, [(n, case[0], None, case[1]) for n, case in enumerate(cases)]
    )
    labels = [(n, case[2]) for n, case in enumerate(cases)] + [
        (0, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        docs, make_corpus_df(spark, labels, "labels"), metadata=["source"]
    )
    scores = [score for _, score in rows(score_quality(docs, model)["doc_id", "score"])]
    assert scores == pytest.approx([case[2] for case in cases], abs=0.2)

    edge_case_scores = rows(
        score_quality(make_corpus_df(spark, enumerate(EDGE_CASE_TEXTS)), model)[
            "doc_id", "score"
        ]
    )
    assert all(0 <= score <= 1 for _, score in edge_case_scores)
    assert edge_case_scores[0][1] == edge_case_scores[1][1]


def test_quality_recall_per_class_on_held_out_docs(spark, sample_data):
    labels = read_corpus(spark, sample_data, "labels")
    predictions = collect_records(
        document_quality(spark, sample_data).filter("held_out").join(labels, "doc_id")
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    r["predicted"] == quality
                    for r in predictions
                    if r["quality"] == quality
                ]
            )
            > 0.9
        )


def test_held_out_docs_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [n for n in range(200) if zlib.crc32(b"%d" % n) % 12 == 10]
    docs = [(n, "text", "en") for n in held_out_ids]
    labels = [(n, 1) for n in held_out_ids]
    corpus = write_corpus(tmp_path, documents=docs, labels=labels)
    assert rows(document_quality(spark, corpus)) == [
        (n, True, 0.5, 0) for n in held_out_ids
    ]
    assert rows(document_languages(spark, corpus)) == [
        (n, True, "und", 0, False) for n in held_out_ids
    ]
