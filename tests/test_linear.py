"""Tests for the shared-scan linear solver against Spark ML estimators and NumPy reference calculations."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector

from moodmill.learning import linear, losses
from moodmill.learning.linear import (
    HINGE,
    LOGISTIC,
    LinearSettings,
    fit_linear,
    fit_linear_folds,
)
from moodmill.models.word_vectors import from_matrix

LOGISTIC_SETTINGS = LinearSettings(LOGISTIC, max_iter=1000)
HINGE_SETTINGS = LinearSettings(HINGE, max_iter=150)

_random = np.random.default_rng(0)
FEATURES = _random.normal(size=(1500, 4)) @ _random.normal(size=(4, 4)) * [
    1,
    0.01,
    30,
    1,
] + [0, 1, 0, 2]
LABELS = (FEATURES @ [1, 50, 0.02, 0] - 50 + _random.logistic(size=1500) > 0).astype(
    float
)


def examples(spark, features=FEATURES, labels=LABELS):
    folds = np.arange(len(labels), dtype=np.int32) % 3
    table = pa.table(
        {"features": from_matrix(features), "label": labels, "fold": folds}
    )
    return spark.createDataFrame(table).coalesce(2)


def objective(settings, intercept, weights, features=FEATURES, labels=LABELS):
    margins = (2 * labels - 1) * (features @ np.asarray(weights) + intercept)
    loss = (
        np.logaddexp(0, -margins)
        if settings.loss == LOGISTIC
        else np.maximum(0, 1 - margins)
    )
    scaled_weights = np.asarray(weights) * features.std(axis=0, ddof=1)
    penalty = (
        settings.elastic_net * np.abs(scaled_weights).sum()
        + (1 - settings.elastic_net) * (scaled_weights**2).sum() / 2
    )
    return loss.mean() + settings.reg_param * penalty


def fit_spark_ml_coefficients(estimator, spark):
    model = estimator.fit(
        examples(spark).withColumn("features", array_to_vector("features")).coalesce(1)
    )
    return model.intercept, model.coefficients.toArray()


@pytest.mark.parametrize(
    "settings",
    [
        LOGISTIC_SETTINGS,
        replace(LOGISTIC_SETTINGS, reg_param=0.1),
        replace(LOGISTIC_SETTINGS, reg_param=0.1, elastic_net=0.5, fit_intercept=False),
        replace(LOGISTIC_SETTINGS, reg_param=0.05, elastic_net=1.0),
    ],
)
def test_logistic_regression_matches_spark_ml(spark, settings):
    (fit,) = fit_linear(examples(spark), 4, [settings])
    estimator = LogisticRegression(
        regParam=settings.reg_param,
        elasticNetParam=settings.elastic_net,
        fitIntercept=settings.fit_intercept,
        tol=1e-12,
    )
    intercept, weights = fit_spark_ml_coefficients(estimator, spark)
    assert fit.rows == len(LABELS)
    assert fit.objective == pytest.approx(
        objective(settings, fit.model.intercept, fit.model.weights), abs=1e-10
    )
    assert fit.objective <= objective(settings, intercept, weights) + 1e-10
    np.testing.assert_allclose(
        [fit.model.intercept, *fit.model.weights],
        [intercept, *weights],
        rtol=0.01,
        atol=1e-4,
    )


@pytest.mark.parametrize(
    "settings", [HINGE_SETTINGS, replace(HINGE_SETTINGS, reg_param=0.1)]
)
def test_svc_objective_is_no_worse_than_spark_ml(spark, settings):
    (fit,) = fit_linear(examples(spark), 4, [settings])
    assert fit.objective == pytest.approx(
        objective(settings, fit.model.intercept, fit.model.weights), abs=1e-10
    )
    assert fit.objective <= 1.001 * objective(
        settings,
        *fit_spark_ml_coefficients(LinearSVC(regParam=settings.reg_param), spark),
    )


def test_scans_are_shared_across_models_and_folds(spark, monkeypatch):
    queries_per_scan = []

    def measure_spy(packed_df, levels, loss_queries):
        queries_per_scan.append(len(loss_queries))
        return losses.measure(packed_df, levels, loss_queries)

    monkeypatch.setattr(linear, "measure", measure_spy)
    settings = [
        LOGISTIC_SETTINGS,
        replace(LOGISTIC_SETTINGS, elastic_net=1.0),
        replace(LOGISTIC_SETTINGS, reg_param=0.1, elastic_net=0.8),
    ]
    fits = fit_linear_folds(examples(spark), 4, settings, range(3))
    assert len(queries_per_scan) <= 10
    assert max(queries_per_scan) == 6
    assert fits[0] == fits[1]
    (standalone_fit,) = fit_linear(examples(spark).filter("fold != 1"), 4, settings[2:])
    assert fits[2][1].rows == standalone_fit.rows == 1000
    assert fits[2][1].model.weights == pytest.approx(standalone_fit.model.weights)


def test_constant_features_get_zero_weight_and_duplicate_features_preserve_objective(
    spark,
):
    padded_features = np.column_stack(
        [FEATURES, FEATURES[:, 0], np.full(len(LABELS), 0.3), np.zeros(len(LABELS))]
    )
    baseline_fits = fit_linear(examples(spark), 4, [LOGISTIC_SETTINGS, HINGE_SETTINGS])
    for fit, baseline_fit in zip(
        fit_linear(
            examples(spark, padded_features), 7, [LOGISTIC_SETTINGS, HINGE_SETTINGS]
        ),
        baseline_fits,
    ):
        assert fit.model.weights[5:] == (0, 0)
        assert fit.objective == pytest.approx(baseline_fit.objective)


@pytest.mark.parametrize(
    "labels",
    [(FEATURES[:60, 0] > 0.2).astype(float), np.ones(60)],
    ids=["separable", "one_label"],
)
def test_separable_examples_converge_to_near_zero_loss(spark, labels):
    for settings, fit in zip(
        [LOGISTIC_SETTINGS, HINGE_SETTINGS],
        fit_linear(
            examples(spark, FEATURES[:60], labels),
            4,
            [LOGISTIC_SETTINGS, HINGE_SETTINGS],
        ),
    ):
        assert (
            objective(
                settings, fit.model.intercept, fit.model.weights, FEATURES[:60], labels
            )
            < 1e-4
        )


def test_empty_input_returns_zero_coefficients(spark):
    (fit,) = fit_linear(examples(spark).filter("label > 1"), 4, [LOGISTIC_SETTINGS])
    assert (fit.rows, fit.model.intercept, fit.model.weights) == (0, 0, (0, 0, 0, 0))


def test_deeper_tree_aggregation_reduces_fan_in():
    assert [losses.plan_aggregation_levels(10_000, depth) for depth in (1, 2, 3)] == [
        (),
        (100,),
        (455, 21),
    ]


def test_each_fit_uses_its_own_aggregation_depth(spark, monkeypatch):
    observed_levels = set()

    def measure_spy(packed_df, levels, loss_queries):
        observed_levels.add(levels)
        return losses.measure(packed_df, levels, loss_queries)

    monkeypatch.setattr(linear, "measure", measure_spy)
    monkeypatch.setattr(losses, "MIN_FAN_IN", 2)
    settings = [
        replace(LOGISTIC_SETTINGS, max_iter=2, aggregation_depth=depth)
        for depth in (2, 3)
    ]
    shallow_fit, deep_fit = fit_linear(examples(spark).repartition(8), 4, settings)
    assert observed_levels == {(3,), (4, 2)}
    assert deep_fit.model.weights == pytest.approx(shallow_fit.model.weights)


def test_tree_aggregation_matches_direct_aggregation(spark):
    packed_df = losses.pack_examples(examples(spark)).repartition(5)
    loss_queries = [losses.LossQuery(0, 1.0, 0.5, (0.1, 2.0, 0.0, -0.3, 1.0))]
    (direct_result,) = losses.measure(packed_df, (), loss_queries)
    (tree_result,) = losses.measure(packed_df, (3, 2), loss_queries)
    for direct_value, tree_value in zip(direct_result, tree_result):
        np.testing.assert_allclose(direct_value, tree_value)


def test_examples_are_scanned_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(losses, "ROWS_PER_BLOCK", 400)
    packed_df = losses.pack_examples(examples(spark).coalesce(1))
    assert packed_df.count() == 4
    coefficients = (0.1, 2.0, 0.0, -0.3, 1.0)
    train_mask = np.arange(len(LABELS)) % 3 != 1
    (result,) = losses.measure(
        packed_df, (), [losses.LossQuery(1, 0.0, 1.0, coefficients)]
    )
    margins = (2 * LABELS - 1) * (FEATURES @ coefficients[:-1] + coefficients[-1])
    assert (result.rows, result.loss) == (
        1000,
        pytest.approx(np.logaddexp(0, -margins[train_mask]).mean(), rel=1e-12),
    )
