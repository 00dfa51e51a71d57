import random

import pytest

from aerotally.operators.graph import connected_components, hop_counts, pagerank
from tests.support import create_df, rows

EDGE_SCHEMA = "net int, origin int, dest int"


@pytest.fixture
def chain():
    return random.Random(3).sample(range(70), 70)


def test_connected_components_handles_long_chain_self_loop_and_multiple_graphs(
    spark, chain
):
    edges = [(1, a, b) for a, b in zip(chain, chain[1:], strict=False)] + [
        (1, 99, 99),
        (2, 5, 6),
    ]
    assert rows(
        connected_components(create_df(spark, edges * 2, EDGE_SCHEMA), ["net"])
    ) == [
        *((1, airport, 0) for airport in range(70)),
        (1, 99, 99),
        (2, 5, 5),
        (2, 6, 5),
    ]


def test_hop_counts_on_long_directed_cycle(spark, chain):
    edges = [(1, chain[index - 1], airport) for index, airport in enumerate(chain)]
    expected = [
        (1, a, b, (j - i) % 70)
        for i, a in enumerate(chain)
        for j, b in enumerate(chain)
    ]
    hops_df = hop_counts(create_df(spark, edges, EDGE_SCHEMA), ["net"])
    assert rows(hops_df) == sorted(row for row in expected if row[3])


def test_pagerank_redistributes_dangling_node_score(spark):
    edges_df = create_df(
        spark, [(1, 0, 1, 3), (1, 0, 2, 1), (1, 1, 2, 5)], f"{EDGE_SCHEMA}, weight int"
    )
    scores = [1 / 3] * 3
    for _ in range(7):
        contributions = [0, scores[0] * 3 / 4, scores[0] / 4 + scores[1]]
        scores = [
            0.15 / 3 + 0.85 * (contrib + scores[2] / 3) for contrib in contributions
        ]
    assert [
        score for *_, score in rows(pagerank(edges_df, ["net"], 7))
    ] == pytest.approx(scores)
