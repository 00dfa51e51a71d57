from pathlib import Path

import numpy as np
import pytest

from aerotally.llm.graph_search import beam_search
from aerotally.llm.neighbour_graph import (
    NNDescentConfig,
    get_block_id,
    build_neighbour_graph,
)
from aerotally.llm.neighbours import build_index, embedding_neighbours, search
from aerotally.workspace import shared_folder
from tests.llm.support import make_corpus_df, write_corpus
from tests.support import create_df, rows


@pytest.fixture(scope="module")
def vectors():
    return np.random.default_rng(0).normal(size=(600, 8)).astype(np.float32)


def exact_neighbours(vectors, k):
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    return scores, np.argsort(-scores, axis=1, kind="stable")[:, :k]


def test_nn_descent_converges_to_nearest_neighbours(spark, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    points_df = create_df(
        spark, enumerate(unit_vectors.tolist()), "node long, point array<float>"
    )
    edges_df = build_neighbour_graph(
        points_df, len(unit_vectors), NNDescentConfig(degree=10, group_rows=30)
    )
    nearest = exact_neighbours(unit_vectors, 10)[1]
    hits = [
        neighbour in nearest[node]
        for node, neighbour in rows(edges_df["node", "neighbour"])
    ]
    assert len(hits) == nearest.size
    assert np.mean(hits) > 0.95


def test_search_meets_recall_target_with_exact_scores(spark, vectors):
    embeddings_df = make_corpus_df(spark, enumerate(vectors.tolist()), "embeddings")
    index = build_index(
        embeddings_df, NNDescentConfig(degree=16, group_rows=60, rounds=1)
    )
    result = search(index, embeddings_df.filter("vec_id % 5 = 0"), k=10, beam=40)
    scores, nearest = exact_neighbours(vectors, 10)
    actual = rows(result.neighbours)
    assert [row[:2] for row in actual] == [
        (q, n + 1) for q in range(0, 600, 5) for n in range(10)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [scores[q, v] for q, _, v, _ in actual], 1e-12
    )
    recall = np.mean([vec_id in nearest[query_id] for query_id, _, vec_id, _ in actual])
    assert recall >= 0.9
    assert result.recall == pytest.approx(recall, abs=0.03)


def test_edges_stay_within_their_block(spark, vectors):
    embeddings_df = make_corpus_df(spark, enumerate(vectors.tolist()), "embeddings")
    index = build_index(
        embeddings_df, NNDescentConfig(degree=8, group_rows=20, rounds=1, block_rows=50)
    )
    adjacency = rows(index.graph["node", "links"])
    assert [node for node, _ in adjacency] == list(range(600))
    for node, links in adjacency:
        assert set(get_block_id(np.array(links), index.blocks)) == {
            get_block_id(node, index.blocks)
        }


def test_batched_search_finds_all_neighbours_and_removes_temp_files(
    spark, vectors, monkeypatch
):
    monkeypatch.setattr("aerotally.llm.graph_search._QUERIES_PER_TASK", 70)
    embeddings_df = make_corpus_df(spark, enumerate(vectors.tolist()), "embeddings")
    index = build_index(embeddings_df, NNDescentConfig(block_rows=20))
    actual = rows(
        search(index, embeddings_df.filter("vec_id % 5 = 0"), k=10).neighbours
    )
    assert [row[2] for row in actual] == exact_neighbours(vectors, 10)[1][
        ::5
    ].ravel().tolist()

    shared_dir = Path(shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    queries_df = index.graph.selectExpr(
        "node AS query", "point", "array(node) AS frontier"
    )
    beams_df = beam_search(
        index.graph, queries_df.filter("query < 50"), index.blocks, width=5
    )
    assert beams_df.count() == 50
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1


def test_search_without_candidates_or_queries_returns_no_rows(spark, tmp_path):
    for embeddings in ([], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]):
        assert not rows(
            embedding_neighbours(spark, write_corpus(tmp_path, embeddings=embeddings))
        )


def test_single_block_can_fill_entire_beam(spark):
    ids = np.arange(2000)
    hub, *spokes = ids[get_block_id(ids, 12) == 0][:61].tolist()
    nodes = [(hub, [-1.0], spokes), *((node, [float(node)], None) for node in spokes)]
    graph_df = create_df(
        spark, nodes, "node long, point array<float>, links array<long>"
    )
    query_schema = "query long, point array<float>, frontier array<long>"
    query_df = create_df(spark, [(1, [1.0], [hub])], query_schema)
    beam = beam_search(graph_df, query_df, blocks=12, width=24).first().beam
    assert [entry.node for entry in beam] == spokes[::-1][:24]


def test_handles_ties_duplicates_and_invalid_embeddings(spark, tmp_path):
    duplicates = [(n, [1.0, 0.0]) for n in range(100, 125)]
    invalid = [
        [0.0, 0.0],
        [],
        None,
        [9.0, None],
        [9.0, float("nan")],
        [float("inf"), 0.0],
    ]
    others = [
        (-20, [0.0, 1.0]),
        (-20, [0.0, 2.0]),
        (7, [2.0]),
        (8, [0.0, 3.0, 5.0]),
        (None, [9.0]),
    ]
    embeddings = [
        *duplicates,
        *duplicates[:2],
        *others,
        *zip(range(200, 400, 20), invalid),
    ]
    actual = rows(
        embedding_neighbours(spark, write_corpus(tmp_path, embeddings=embeddings))
    )
    expected = {
        -20: [(8, 3.0), (7, 0.0), *((n, 0.0) for n in range(100, 118))],
        100: [(7, 2.0), *((n, 1.0) for n in range(101, 120))],
        120: [(7, 2.0), *((n, 1.0) for n in range(100, 119))],
    }
    assert actual == [
        (q, n, *hit) for q, hits in expected.items() for n, hit in enumerate(hits, 1)
    ]


def test_block_ids_match_between_spark_and_numpy(spark):
    nodes = [-(2**63), -(2**31) + 1, -7, 0, 5, 2**31 - 2, 2**40, 2**63 - 1]
    nodes_df = create_df(spark, [(node,) for node in nodes], "node long")
    expected = list(zip(nodes, get_block_id(np.array(nodes), 12).tolist()))
    assert rows(nodes_df.select("node", get_block_id(nodes_df.node, 12))) == expected
