import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from aerotally.llm.components import find_connected_components
from aerotally.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_group_masks,
    simhash_components,
    simhash_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    reference_components,
    random_words,
    words_of,
    write_corpus,
)
from tests.support import create_df, rows


def reference_fingerprint(text):
    words = words_of(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


@pytest.fixture(scope="module")
def texts():
    """Generate chains of near-duplicate texts by successive one-word edits, plus edge cases."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "TWO\t\nwords ", "a b c d e", "ÜNÏ"]
    for _ in range(4):
        words = random_words(rng, 150)
        for _ in range(20):
            words[rng.randrange(len(words))] = random_words(rng, 1)[0]
            texts.append(" ".join(words))
    return rng.sample(texts + texts[-3:], k=len(texts) + 3)


@pytest.fixture(scope="module")
def expected(texts):
    hashes = [reference_fingerprint(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = ((a, b) for a, b in pairs if (hashes[a] ^ hashes[b]).bit_count() <= 4)
    roots = reference_components(len(texts), edges)
    assert any(
        (hashes[doc_id] ^ hashes[root]).bit_count() > 4
        for doc_id, root in enumerate(roots)
    )
    return [
        (doc_id, f"{hashes[doc_id]:016x}", root) for doc_id, root in enumerate(roots)
    ]


def test_groups_match_brute_force_reference(spark, tmp_path, texts, expected):
    corpus = write_corpus(
        tmp_path, documents=[*enumerate(texts), (0, texts[0]), (None, texts[5])]
    )
    assert rows(simhash_groups(spark, corpus)) == [
        (None, *expected[5][1:]),
        expected[0],
        *expected,
    ]


def test_result_is_independent_of_tile_and_group_size(spark, texts, expected):
    docs_df = make_corpus_df(spark, enumerate(texts))
    result_df = simhash_components(
        docs_df, SimHashConfig(tile_rows=1, group_rows=1)
    ).drop("fingerprint")
    assert rows(result_df) == [(doc_id, root) for doc_id, _, root in expected]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = [
        (2, "a b"),
        (1, "A  b"),
        (1, "A  b"),
        (1, "c"),
        (None, "a b"),
        (None, "d"),
        (7, None),
    ]
    docs = make_corpus_df(spark, [*docs, (8, "")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert rows(deduped_df.select("doc_id", "text")) == [
        (None, "d"),
        (1, "A  b"),
        (1, "c"),
        (7, None),
    ]


@given(st.integers(0, 40), st.sets(st.integers(0, 63), max_size=20))
def test_pair_within_hamming_radius_matches_under_some_mask(log2_count, flipped_bits):
    masks = build_group_masks(2**log2_count, SimHashConfig(radius=len(flipped_bits)))
    assert any(all(not mask >> bit & 1 for bit in flipped_bits) for mask in masks)
    assert max(masks) < 2**63


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(-10, 10), k=20)
    pairs = [*zip(chain, chain[1:]), *((500, spoke) for spoke in range(100, 200))]
    edges_df = create_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, root long"
    )
    expected = [(n, -10) for n in range(-9, 10)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]
    assert rows(find_connected_components(edges_df)) == expected
