"""Tests for threshold metrics against brute-force references."""

import numpy as np
import pytest
from moodmill.plans import holdout, holdout_sql
from tests.comparing import brute_force_roc_auc, run_sql

SCORE_DISTRIBUTIONS = {
    "plain": "noise + label",
    "bunched": "0.5 + (noise + label) * 1e-12",
    "heavy_tailed": "exp(40 * (noise + label))",
    "mostly_tied": "if(id % 3 = 0, noise + label, 0.3D)",
    "separated": "label * 100 + noise",
}


@pytest.fixture(scope="module")
def shaped(spark):
    base_df = spark.range(6000, numPartitions=4).selectExpr(
        "id", "double(id % 10 < 3) AS label", "randn(5) AS noise"
    )
    stack_args = ", ".join(
        f"'{name}', {score_expr}" for name, score_expr in SCORE_DISTRIBUTIONS.items()
    )
    return base_df.selectExpr(
        "label", f"stack({len(SCORE_DISTRIBUTIONS)}, {stack_args}) AS (shape, score)"
    )


def test_approximate_auc_matches_brute_force_per_candidate(spark, data_dir):
    groups = (
        run_sql(holdout_sql.USABLE_SCORES_SQL, data_dir)
        .to_pandas()
        .groupby(["model_name", "candidate"])
    )
    estimates = holdout.area_under_roc_approx(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        group_pdf = groups.get_group((row.model_name, row.candidate))
        assert (row.positives, row.negatives) == (
            group_pdf["true_label"].sum(),
            (1 - group_pdf["true_label"]).sum(),
        )
        assert row.auc == pytest.approx(
            brute_force_roc_auc(group_pdf["score"], group_pdf["true_label"]), abs=0.0025
        )


def test_approximate_percentiles_are_within_rank_tolerance(spark, data_dir):
    scores_pdf = run_sql(holdout_sql.USABLE_SCORES_SQL, data_dir).to_pandas()
    groups = scores_pdf.groupby(["model_name", "candidate", "true_label"])["score"]
    percentiles = holdout.score_quantiles_approx(spark, data_dir).collect()
    assert len(percentiles) == 5 * len(groups)
    for row in percentiles:
        sorted_scores = np.sort(
            groups.get_group((row.model_name, row.candidate, row.true_label))
        )
        ranks = np.flatnonzero(sorted_scores == row.score) + 1
        assert row.examples == len(sorted_scores)
        assert (
            np.abs(ranks - len(sorted_scores) * row.pct / 100).min()
            <= 1 + len(sorted_scores) / 1000
        )
