import hashlib
import random

import pytest

from aerotally.llm.decontamination import (
    benchmark_overlap,
    measure_contamination,
    drop_contaminated,
)
from aerotally.llm.phrase_search import find_phrases
from aerotally.llm.postings import build_postings
from aerotally.workspace import materialize_columnar
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    random_words,
    words_of,
    write_corpus,
)
from tests.support import rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_overlap(text, benchmark, width, slop):
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    exact_ids = set()
    near_ids = set()
    for item_id, item_text in benchmark:
        item_words = words_of(item_text, WORD_PATTERN)
        for offset in range(max(len(item_words) - width + 1, bool(item_words))):
            ngram = item_words[offset : offset + width]
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    exact_ids.add(str(item_id))
                span = iter(words[start : start + len(ngram) + slop])
                if all(word in span for word in ngram):
                    near_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(exact_ids),
        sorted(near_ids - exact_ids),
    )


@pytest.mark.parametrize(("width", "slop"), [(4, 0), (5, 2)])
def test_contamination_matches_brute_force_across_segments(
    spark, monkeypatch, width, slop
):
    monkeypatch.setattr("aerotally.llm.phrase_search._ITEM_SEGMENT_BYTES", 1500)
    monkeypatch.setattr("aerotally.llm.phrase_search._CANDIDATES_AT_ONCE", 50)
    rng = random.Random(width)

    def random_text(word_limit):
        return " ".join(
            rng.choices(
                ["a", "A,", "b", "c_", "é", "É", "7"], k=rng.randrange(word_limit)
            )
        )

    docs = list(
        enumerate([*EDGE_CASE_TEXTS, *(random_text(50) for _ in range(60)), "a " * 500])
    )
    benchmark = [
        *enumerate(random_text(12) for _ in range(14)),
        (3, "a a a a a a"),
        (20, None),
    ]
    postings = materialize_columnar(
        build_postings(make_corpus_df(spark, docs), "doc_id", 4000)
    )
    actual = measure_contamination(
        postings, make_corpus_df(spark, benchmark, "benchmark"), width, slop
    )
    assert rows(actual) == [
        (n, *reference_overlap(text, benchmark, width, slop)) for n, text in docs
    ]


def test_exact_and_proximity_matches_do_not_cross_document_boundaries(spark):
    docs = [
        (1, "x one two three x one x two three"),
        (2, "x one two"),
        (3, "three"),
        (4, ""),
    ]
    postings = materialize_columnar(
        build_postings(make_corpus_df(spark, docs).coalesce(1), "doc_id")
    )
    benchmark = make_corpus_df(spark, [(9, "One, two; three")], "benchmark")
    matches = find_phrases(postings, benchmark, window=10, slop=1)
    assert rows(matches["id", "item_id", "start", "end", "exact"]) == [
        (1, 9, 1, 4, True),
        (1, 9, 5, 9, False),
    ]


def test_overlap_report_requires_ten_word_match_and_sorts_ids_as_strings(
    spark, tmp_path
):
    words = random_words(random.Random(0), 30)
    benchmark = [
        (10, " ".join(words)),
        (9, " ".join(words[:11])),
        (10, " ".join(words)),
    ]
    contaminated_text = " ".join(["so", *words[:12]])
    short_text = " ".join(words[:9])
    docs = [
        (1, contaminated_text),
        (1, contaminated_text),
        (1, short_text),
        (None, None),
    ]
    report = benchmark_overlap(
        spark, write_corpus(tmp_path, documents=docs, benchmark=benchmark)
    )
    empty_hash, matched_ids_hash = (
        hashlib.sha256(ids).hexdigest() for ids in (b"", b"10,9")
    )
    assert rows(report) == [
        (None, 0, 0, 0, empty_hash, False, 0),
        (1, 9, 0, 0, empty_hash, False, 0),
        *[(1, 13, 12, 2, matched_ids_hash, True, 0)] * 2,
    ]


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    docs = [
        (1, "the Answer is 42."),
        (1, "clean"),
        (1, "clean"),
        (None, "answer is 42"),
        (2, None),
    ]
    docs = make_corpus_df(spark, docs)
    clean_docs = drop_contaminated(
        docs, make_corpus_df(spark, [(None, "answer is 42")], "benchmark")
    )
    assert clean_docs.dtypes == docs.dtypes
    assert rows(clean_docs["doc_id", "text"]) == [(1, "clean"), (1, "clean"), (2, None)]
