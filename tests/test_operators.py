"""Compare the generic operators to brute-force results, forcing their large-input code paths."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, spark_partition_id

from aerotally.operators.as_of import join_next_event
from aerotally.operators.broadcast import broadcast_if_small
from aerotally.operators.multisets import count_copies, expand_copies, multiset_join
from aerotally.operators.ordered import with_preceding_aggregates
from aerotally.operators.quantiles import exact_median, exact_percentile
from aerotally.operators.ranking import (
    group_minima,
    with_global_rank,
    top_k,
    top_k_per_group,
)
from tests.support import create_df, get_physical_plan, rows


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def unmerged_partitions(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def test_top_k_breaks_ties_by_last_sort_column(spark):
    data = [("g", 1, "b"), ("g", 1, "a"), ("g", None, "z")]
    scores = create_df(spark, data, "g string, v int, c string")
    order = ["v", "c"]
    assert rows(top_k(scores, order, 2)) == [(1, "g", None, "z"), (2, "g", 1, "a")]
    assert rows(top_k_per_group(scores, ["g"], order, 2)) == [
        ("g", None, "z", 1),
        ("g", 1, "a", 2),
    ]
    with pytest.raises(ValueError, match="at least 1"):
        top_k(scores, ["v"], 0)


def test_global_rank_numbers_rows_across_partitions(spark, rng, unmerged_partitions):
    scores = [(rng.choice([0, rng.randrange(50)]), code) for code in range(2000)]
    ranked = with_global_rank(
        create_df(spark, scores, "score int, code int"), ["score", "code"]
    )
    assert ranked.rdd.getNumPartitions() > 1
    assert rows(ranked) == [(*row, rank) for rank, row in enumerate(sorted(scores), 1)]


def test_group_minima_keeps_ties_and_counts_duplicates(spark, rng):
    data = [
        (rng.randrange(20), rng.choice([None, 1, 2, 3]), rng.choice("ab"))
        for _ in range(200)
    ]
    data.append((99, None, "a"))
    non_null = [row for row in data if row[1] is not None]
    min_rows = [
        row
        for row in non_null
        if row[1] == min(r[1] for r in non_null if r[0] == row[0])
    ]
    minima = group_minima(
        create_df(spark, data, "g int, v int, c string").repartition(5), ["g"], "v"
    )
    assert rows(minima) == sorted(
        (*row, copies) for row, copies in Counter(min_rows).items()
    )


def test_group_minima_on_distinct_rows_gives_same_result_with_one_shuffle(spark):
    data = [
        (1, 5, "a", 2),
        (1, 5, None, 1),
        (1, 6, "a", 4),
        (None, 1, "a", 3),
        (2, None, "a", 1),
    ]
    df = create_df(spark, data, "g int, v int, c string, copies bigint")
    minima = group_minima(df, ["g"], "v", size="n", distinct=True)
    assert get_physical_plan(minima).count("Exchange") == 1
    assert rows(minima) == rows(
        group_minima(df, ["g"], "v", size="n").select(minima.columns)
    )


@pytest.mark.parametrize("block_size", [1, 16, 10_000])
def test_running_aggregates_are_independent_of_block_size(spark, rng, block_size):
    data = [
        (key, position, rng.choice([None, rng.randrange(100)]))
        for key in "ab"
        for position in rng.sample(range(-200, 200), 60)
    ]
    expected = []
    for key, position, value in sorted(data):
        preceding = [
            v for k, p, v in data if k == key and p < position and v is not None
        ]
        total = sum(preceding) if preceding else None
        expected.append((key, position, value, total, max(preceding, default=None)))
    df = create_df(spark, data, "k string, p bigint, v int")
    v = col("v")
    actual = with_preceding_aggregates(
        df, ["k"], col("p"), block_size, total=(F.sum, v), top=(F.max, v)
    )
    assert rows(actual) == expected


@pytest.mark.parametrize("tile", [3, 1024])
def test_multiset_join_multiplies_duplicate_counts(spark, rng, tile):
    left, right = (
        [
            (rng.choice([0, 0, rng.randrange(12)]), n, rng.choice([1, 1, 2, 10]))
            for n in range(30)
        ]
        for _ in range(2)
    )
    expected = [
        (k, a, b)
        for k, a, m in left
        for j, b, n in right
        if k == j
        for _ in range(m * n)
    ]
    joined = multiset_join(
        create_df(spark, left, "k int, a int, copies bigint"),
        create_df(spark, right, "k int, b int, copies bigint"),
        ["k"],
        tile,
    )
    assert rows(joined) == sorted(expected)


def test_multiset_join_distributes_duplicates_of_one_row_across_partitions(spark):
    left = create_df(spark, [(1, 100_000)], "k int, copies bigint")
    right = create_df(spark, [(1, 3)], "k int, copies bigint")
    counts = (
        multiset_join(left, right, ["k"], tile=100)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in rows(counts)]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 60_000


@pytest.mark.parametrize("tile", [10, 1024])
def test_multiset_join_assigns_dedicated_partitions_to_each_section(
    spark, monkeypatch, tile
):
    monkeypatch.setattr("aerotally.operators.partitions.ROWS_PER_TASK", 20_000)
    common_rows = [*((k, 20) for k in range(100)), (100, 2), (None, 3)]
    left, right = (
        create_df(spark, [*common_rows, (k, 1)], "k int, copies bigint")
        for k in (200, 300)
    )
    section = coalesce(floor(col("k") / 100), lit(-1))
    joined = multiset_join(left, right, ["k"], tile, section)
    assert rows(joined) == [
        (k,) for k, copies in common_rows[:-1] for _ in range(copies**2)
    ]
    partition_sections = rows(joined.select(spark_partition_id(), section).distinct())
    assert len(partition_sections) == len(dict(partition_sections))
    assert Counter(dict(partition_sections).values()) == {0: 4, 1: 1}


def test_expand_copies_restores_rows_across_partitions(spark):
    data = [(None,), (None,), *[(1,)] * 1005]
    restored = expand_copies(count_copies(create_df(spark, data, "v int")), piece=10)
    assert rows(restored) == data
    assert restored.filter("v = 1").select(spark_partition_id()).distinct().count() == 8


def test_join_next_event_finds_first_later_event(spark, rng):
    minutes = [-61, -60, -1, 0, 1, 58, 59, 60, 61, 119, 120, 5000, 10**9]
    events = [
        (rng.choice("abc"), rng.choice(minutes), rng.randrange(5)) for _ in range(25)
    ]
    probes = sorted((key, minute) for key in "abcdd" for minute in minutes)
    expected = [
        (
            key,
            ts,
            *min(
                ((m, d) for k, m, d in events if k == key and m > ts),
                default=(None, None),
            ),
        )
        for key, ts in probes
    ]
    timeline = events + [(*probe, None) for probe in probes]
    joined = join_next_event(
        create_df(spark, timeline, "k string, minute bigint, details int"), ["k"]
    )
    assert rows(expand_copies(joined)) == expected


@pytest.mark.parametrize("unit", [1.0, 0.0003], ids=["one value per bin", "mixed bins"])
def test_exact_quantiles(spark, rng, unit):
    sizes = (1, 2, 20, 21, 300)
    groups = {
        size: sorted(rng.randrange(-40, 40) * unit for _ in range(size))
        for size in sizes
    }
    values = create_df(
        spark, [(g, v) for g, group in groups.items() for v in group], "g int, v double"
    )
    counts = values.groupBy("g", "v").agg(count("*").alias("copies"))
    assert rows(exact_median(counts, ["g"], "v", "median")) == [
        (size, statistics.median(group)) for size, group in groups.items()
    ]
    assert rows(exact_percentile(values, ["g"], "v", 95, "p95")) == [
        (size, group[math.ceil(size * 95 / 100) - 1]) for size, group in groups.items()
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(6000, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, limit, join):
    lookup = create_df(spark, [(1, "x" * 5000)], "id bigint, text string")
    assert join in get_physical_plan(
        spark.range(10).join(broadcast_if_small(lookup, limit), "id")
    )
