from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from fraudmart.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    generate_text,
    sample,
    words_of,
)
from tests.support.tables import to_multiset


def reference_targets(sizes, weights):
    """Allocate the budget by weight, repeatedly capping sources and redistributing the excess."""
    targets, uncapped = {}, dict(weights)
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped.values()
        )
        over_cap = [
            name
            for name in uncapped
            if uncapped[name] * words_per_weight > 2 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * words_per_weight for name, weight in uncapped.items()
            }
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            del uncapped[name]


def assert_meets_targets(plan, docs):
    sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    names = sorted(sizes, key=lambda name: (name is None, name))
    targets = reference_targets(
        sizes, {name: (3, 1, 2)[n % 3] for n, name in enumerate(names)}
    )
    assert to_multiset((r.doc_id, r.size) for r in plan) == to_multiset(
        (i, len(words_of(t))) for i, t in docs
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        assert (
            abs(sampled_words[row.source] - row.target) <= max_doc_sizes[row.source] / 2
        )


def create_balanced_corpus(spark, num_partitions=3):
    rows = [(n, generate_text(n, 10)) for n in range(1_200)]
    return create_docs_df(
        spark, rows, num_partitions, source=["web", "books", "code"] * 400
    )


def test_query_meets_all_source_targets(spark, data_root):
    plan_df = queries.source_mix(spark, f"{data_root}/sf0.01")
    docs = [(row["doc_id"], row["text"]) for row in sample(data_root, "documents")]
    assert_meets_targets(plan_df.collect(), docs)


def test_handles_skewed_and_capped_sources_and_edge_case_rows(spark, as_if_large):
    rows = [(n, generate_text(n, n % 30)) for n in range(400)] + [
        (None, text) for text in EDGE_CASE_TEXTS[:7]
    ]
    rows += [rows[25]] * 3
    sources = [
        ("hot", None, "hot", "Z", "hot", "é", "hot", "")[n % 8] for n in range(400)
    ]
    sources += ["blank"] * 3 + ["🙂"] * 4 + ["\uffff"] * 3
    docs_df = create_docs_df(spark, rows, source=sources)
    assert_meets_targets(mixing.plan_mix(docs_df, queries.CURRICULUM).collect(), rows)


def test_cumulative_counts_follow_schedule_integral(spark):
    weights = {"web": (4, 0), "books": (0, 0, 2, 6, 0), "code": (2,)}
    plan = mixing.plan_mix(
        create_balanced_corpus(spark), mixing.schedule_by_name(weights)
    ).collect()
    midpoints = (np.arange(10_000) + 0.5) / 10_000
    for source, curve in weights.items():
        positions = np.array(
            [p for row in plan if row.source == source for p in row.positions]
        )
        rates = np.interp(midpoints, np.linspace(0, 1, len(curve)), curve)
        assert len(positions) == 600
        for cutoff in (0.1, 0.25, 0.5, 0.7, 0.9, 1):
            expected = 600 * rates[midpoints < cutoff].sum() / rates.sum()
            assert (positions <= cutoff).sum() == pytest.approx(expected, abs=0.6)


def test_mix_is_sorted_and_independent_of_partitioning(spark):
    schedule = mixing.schedule_by_name({"web": (3, 1), "books": (1, 3)})
    baseline, repartitioned = (
        mixing.mix(create_balanced_corpus(spark, n), schedule, budget=1).collect()
        for n in (1, 7)
    )
    assert baseline == repartitioned == sorted(baseline, key=lambda row: row.position)
    assert Counter(row.source for row in baseline) == {"web": 600, "books": 600}


def test_samples_duplicate_rows_separately_and_preserves_columns(spark):
    docs_df = create_docs_df(
        spark, [(1, "a b")] * 4, source=[None] * 4, copy=["c"] * 4, size=["s"] * 4
    )
    mixed_df = mixing.mix(docs_df, queries.CURRICULUM)
    assert to_multiset(mixed_df.drop("position")) == to_multiset(
        [(1, "a b", None, "c", "s")] * 6
    )


def test_rows_differing_only_in_extra_columns_remain_distinct(spark):
    docs_df = spark.range(4).selectExpr(
        "1L AS doc_id",
        "'a b' AS text",
        "'web' AS source",
        "map('rank', id % 2) AS tags",
        "timestamp_micros(id DIV 2) AS `seen.at`",
    )
    mixed_df = mixing.mix(docs_df, queries.CURRICULUM, budget=2)
    result_df = mixed_df.selectExpr("tags.rank", "unix_micros(`seen.at`)")
    assert to_multiset(result_df) == to_multiset([(0, 0), (0, 1), (1, 0), (1, 1)] * 2)


def test_heavily_duplicated_row_is_salted(spark, as_if_large, plan_of):
    rows = [(n, generate_text(n, 2)) for n in range(300)] + [(None, "a b")] * 300
    mixed_df = mixing.mix(
        create_docs_df(spark, rows, source=["web"] * 600), queries.CURRICULUM, budget=2
    )
    plan = plan_of(mixed_df, "simple")
    assert "_salt" in plan and "1, Partial" in plan and "collect_list" not in plan
    assert to_multiset(mixed_df.select("doc_id", "text")) == to_multiset(rows * 2)
    assert mixed_df.select("position").distinct().count() == 1_200


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        mixing.schedule_round_robin((1, -1))


def test_handles_empty_input(spark):
    assert mixing.mix(
        create_docs_df(spark, [], source=[]), queries.CURRICULUM
    ).isEmpty()
