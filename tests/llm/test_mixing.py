"""Test source mixing against a reference implementation that redistributes the budget iteratively."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from moodmill.llm import queries
from moodmill.llm.mixing import plan_mix, round_robin_weights
from tests.comparing import bag
from tests.llm.corpora import create_documents_df


def compute_expected_targets(sizes, weights, budget, max_epochs):
    capped = set()
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped
                else remaining_budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_sources_interleaved(rows, budget):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = compute_expected_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, budget, 2
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.copies <= 2
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1
        for source in sizes
    )


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["a", "B", "b", "é", "\uffff", "\U0001f600", "", None]
    return create_documents_df(
        spark,
        [
            (doc_id, "word " * rng.randrange(30), rng.choice(sources))
            for doc_id in range(8000)
        ],
    )


def test_samples_meet_budgets_and_are_nested(skewed):
    budgets = (0, 0.3, 1, 1.5, 5)
    mix = plan_mix(skewed, round_robin_weights([5, 2, 1]), budgets, max_epochs=2)
    reports = [sorted(mix.report(budget).collect()) for budget in budgets]
    for budget, rows in zip(budgets, reports):
        assert_sources_interleaved(rows, budget)
    assert all(
        copies == tuple(sorted(copies))
        for copies in zip(*([row.copies for row in rows] for rows in reports))
    )
    with pytest.raises(ValueError, match="planned"):
        mix.report(0.7)


def test_mix_is_independent_of_partitioning_and_broadcasting(skewed, monkeypatch):
    expected = bag(queries.plan_standard_mix(skewed).report(1.5))
    monkeypatch.setattr("moodmill.llm.mixing.MAX_BROADCAST_BYTES", 0)
    assert bag(queries.plan_standard_mix(skewed.repartition(7)).report(1.5)) == expected


def test_sources_without_positive_weight_are_not_sampled(skewed):
    mix = plan_mix(
        skewed, when(col("source") == "a", 1).when(col("source") == "b", -1), [0.01]
    )
    assert set(bag(mix.take(skewed, 0.01).select("source"))) == {("a",)}
    assert all(
        row.source_size and (row.target > 0) == (row.source == "a")
        for row in mix.report(0.01).collect()
    )


def test_query_reports_sampled_word_counts(spark, small_dir):
    rows = queries.source_mix(spark, small_dir).collect()
    assert_sources_interleaved(rows, 1.5)
    assert all(row.taken == row.size * row.copies for row in rows)


def test_sampled_edge_case_rows_match_report_and_preserve_columns(odd_docs):
    mix = queries.plan_standard_mix(odd_docs)
    report = mix.report(1.5).collect()
    sampled_df = mix.take(odd_docs, 1.5)
    assert_sources_interleaved(report, 1.5)
    assert len(report) == odd_docs.count()
    assert sampled_df.columns == odd_docs.columns
    assert bag(sampled_df.select("doc_id")) == Counter(
        (row.doc_id,) for row in report for _ in range(row.copies)
    )
    assert not any(row.copies for row in report if not row.size)


def test_handles_empty_input(no_docs):
    assert queries.plan_standard_mix(no_docs).report(1.5).isEmpty()
