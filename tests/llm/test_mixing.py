import random
from collections import Counter

import pytest

from aerotally.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix, source_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    collect_records,
    words_of,
    write_corpus,
)
from tests.support import create_df, get_physical_plan, rows


def test_source_targets_are_capped_redistributed_and_met(spark, tmp_path):
    sizes = {"B": [10], "a": [7] * 10, "é": [1, 2, 3, 4] * 50, None: [6] * 70}
    doc_fields = [
        ("w " * size, None, source) for source in sizes for size in sizes[source]
    ]
    docs = [(None if row[2] is None else n, *row) for n, row in enumerate(doc_fields)]
    corpus = write_corpus(tmp_path, documents=[*docs, (0, None, None, "B")])
    mix = collect_records(source_mix(spark, corpus))

    # Sources B and a are capped at 3x their size; the other two split the remaining 760 words 1:5.
    targets = {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    assert len(mix) == len(docs) + 1
    for source, target in targets.items():
        source_rows = [row for row in mix if row["source"] == source]
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row["source_size"] for row in source_rows} == {sum(sizes[source])}
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(sizes[source]) / 2
        )
        rate = target / sum(sizes[source])
        assert all(
            abs(row["taken"] - rate * row["size"]) < max(row["size"], 1)
            for row in source_rows
        )


def test_deep_tree_preserves_totals_and_sampling_rates_in_any_row_order(spark):
    docs = [(n, "w " * (20 if n % 4 == 0 else 1), None, "s") for n in range(4000)]
    weights_df = create_df(spark, [("s", 1.0)], "source string, weight double")
    ordered_plan, shuffled_plan = (
        rows(
            plan_mix(make_corpus_df(spark, d), weights_df, 0.3, fan_in=16)[
                "doc_id", "size", "copies"
            ]
        )
        for d in (docs, random.Random(0).sample(docs, k=len(docs)))
    )
    assert ordered_plan == shuffled_plan
    assert sum(size * copies for _, size, copies in ordered_plan) == pytest.approx(
        0.3 * 23_000, abs=10
    )
    for doc_size, doc_count in ((1, 3000), (20, 1000)):
        sampled_count = sum(
            copies for _, size, copies in ordered_plan if size == doc_size
        )
        assert sampled_count / doc_count == pytest.approx(0.3, abs=0.03)


def test_apply_mix_emits_planned_copies(spark, monkeypatch):
    monkeypatch.setattr("aerotally.llm.mixing._COPIES_PER_TASK", 7)
    docs = [
        (n, text, None, "b") for n, text in enumerate([*EDGE_CASE_TEXTS, "w " * 200])
    ]
    docs_df = make_corpus_df(spark, docs + [(50, "again", None, "a")] * 10)
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df))
    mixed_df = apply_mix(docs_df, plan_df)

    planned = {
        doc_id: (size, copies)
        for doc_id, size, copies in rows(plan_df["doc_id", "size", "copies"])
    }
    assert planned[50] == (1, 30)
    assert [planned[doc_id][0] for doc_id, *_ in docs] == [
        len(words_of(row[1])) for row in docs
    ]
    expected = [
        (doc_id, n + 1)
        for doc_id, (_, copies) in planned.items()
        for n in range(copies)
    ]
    assert Counter(rows(mixed_df.select("doc_id", "copy"))) == Counter(expected)
    assert mixed_df.dtypes[:-1] == docs_df.dtypes
    assert "Python" not in get_physical_plan(mixed_df)
