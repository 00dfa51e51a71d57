import random
import re
from itertools import combinations

import pytest

from aerotally.llm.minhash import RepeatConfig
from aerotally.llm.passages import deduplicated_passages, remove_repeats
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    reference_components,
    random_words,
    collect_records,
    words_of,
    write_corpus,
)
from tests.support import rows


def reference_cuts(texts):
    """Return the word positions to remove from each text, computed by brute force."""
    removals = [set() for _ in texts]
    seen = set()
    paragraphs = []
    for doc_id, text in enumerate(texts):
        words, line_start = words_of(text), 0
        for window_start in range(len(words) - 49):
            window = tuple(words[window_start : window_start + 50])
            if window in seen:
                removals[doc_id].update(range(window_start, window_start + 50))
            seen.add(window)
        for line in map(words_of, (text or "").split("\n")):
            if len(line) >= 50:
                shingles = {tuple(line[i : i + 5]) for i in range(len(line) - 4)}
                paragraphs.append(
                    (shingles, doc_id, range(line_start, line_start + len(line)))
                )
            line_start += len(line)

    def jaccard(a, b):
        return len(paragraphs[a][0] & paragraphs[b][0]) / len(
            paragraphs[a][0] | paragraphs[b][0]
        )

    pairs = (
        pair
        for pair in combinations(range(len(paragraphs)), 2)
        if jaccard(*pair) >= 0.8
    )
    for paragraph_id, root in enumerate(reference_components(len(paragraphs), pairs)):
        if root != paragraph_id:
            removals[paragraphs[paragraph_id][1]].update(paragraphs[paragraph_id][2])
    return removals


@pytest.fixture(scope="module")
def texts():
    """Generate chains of near-duplicate paragraphs and repeated passages spanning paragraphs."""
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, "spam " * 51, "spam and " * 200]
    for _ in range(3):
        words = random_words(rng, 110)
        for _ in range(15):
            for _ in range(rng.choice([0, 1, 2, 2, 4])):
                words[rng.randrange(len(words))] = random_words(rng, 1)[0]
            texts.append(f"Héad line\n{' '.join(words)}\n\nshared short footer")
    texts += [" ".join(random_words(rng, 20_000))] * 2
    passage = random_words(rng, 80)
    for length in (49, 50, 51, 80, 80):
        words = [*random_words(rng, 70), *passage[:length], *random_words(rng, 70)]
        texts.append("".join(word + rng.choice(" " * 30 + "\n\t") for word in words))
    return rng.sample(texts, k=len(texts))


def test_removed_spans_match_brute_force_reference(spark, texts, monkeypatch):
    monkeypatch.setattr("aerotally.llm.paragraph_links._COLUMNS_AT_ONCE", 64)
    docs_df = make_corpus_df(spark, enumerate(texts))
    result_df = remove_repeats(docs_df, RepeatConfig(tile_words=250))
    assert result_df.dtypes[:-1] == docs_df.dtypes
    records = sorted(collect_records(result_df), key=lambda row: row["doc_id"])
    for text, removed_positions, row in zip(
        texts, reference_cuts(texts), records, strict=True
    ):
        expected = [
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ]
        assert words_of(row["text"]) == expected
        assert sum(span["words"] for span in row["removed"]) == len(removed_positions)
        for span in reversed(row["removed"]):
            assert re.fullmatch(r"(?s)\S.*\S", text[span["start"] : span["end"]])
            text = text[: span["start"]] + text[span["end"] :]
        assert row["text"] == text


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark, tmp_path):
    text = " ".join(random_words(random.Random(0), 60))
    docs = [(None, text), (5, text), (5, text), (9, f"so\n{text}"), (9, "short")]
    assert rows(
        deduplicated_passages(spark, write_corpus(tmp_path, documents=docs))
    ) == [
        (None, "", 60, f"0:{len(text)}"),
        *[(5, text, 0, "")] * 2,
        (9, "short", 0, ""),
        (9, "so\n", 60, f"3:{3 + len(text)}"),
    ]


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.95])
def test_lsh_band_count_is_minimal_for_target_recall(similarity):
    config = RepeatConfig(similarity=similarity)
    band_miss_prob = 1 - similarity**config.band_rows
    assert (
        band_miss_prob**config.bands
        <= config.miss_rate
        < band_miss_prob ** (config.bands - 1)
    )
