"""Tests for random forests stored as node tables, using Spark ML as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from moodmill.learning.forest import ForestSettings, fit_forest, fit_forest_folds
from moodmill.models.classifiers import NODE_COLUMNS, Forest
from moodmill.models.word_vectors import from_matrix
from moodmill.runtime import materialize
from moodmill.sources.spark_ml import read_forest

_random = np.random.default_rng(1)
FEATURES = _random.normal(size=(800, 3))
LABELS = (
    FEATURES[:, 0] * FEATURES[:, 1] + FEATURES[:, 2] + _random.normal(size=800) / 2 > 0
).astype(float)
STUMP = [
    (7, 5, -1, 0.0, -1, -1, 1, 3),
    (7, 0, 1, 0.5, 9, 5, 5, 3),
    (7, 9, -1, 0.0, -1, -1, 4, 0),
]


def build_forest(nodes):
    return Forest.from_nodes(pd.DataFrame(nodes, columns=NODE_COLUMNS))


@pytest.fixture(scope="module")
def examples(spark):
    return spark.createDataFrame(
        pa.table({"features": from_matrix(FEATURES), "label": LABELS})
    ).coalesce(2)


def fit_spark_ml_forest(examples_df, **params):
    train_df = examples_df.withColumn("features", array_to_vector("features"))
    model = RandomForestClassifier(seed=1, **params).fit(train_df)
    return model, [row.probability[1] for row in model.transform(train_df).collect()]


def test_value_at_split_threshold_goes_left_and_root_can_be_leaf():
    forest = build_forest([*STUMP, (2, 0, -1, 0.0, -1, -1, 1, 1)])
    assert forest.score(np.array([[9, 0.5], [9, 0.5000001]])).tolist() == [0.25, 0.625]


@pytest.mark.parametrize(
    "nodes",
    [[], STUMP[:2], [(0, 0, 0, 0.0, 0, 0, 1, 1)]],
    ids=["empty", "torn", "cyclic"],
)
def test_rejects_malformed_forests(nodes):
    with pytest.raises(ValueError, match="forest"):
        build_forest(nodes)


def test_rejects_vectors_with_too_few_features():
    with pytest.raises(ValueError, match="needs vectors"):
        build_forest(STUMP).score(np.zeros((3, 1)))


def test_forest_scores_match_spark_ml(spark, examples, tmp_path):
    model, expected = fit_spark_ml_forest(examples, numTrees=8, maxDepth=6)
    model.save(f"{tmp_path}/forest")
    np.testing.assert_allclose(
        read_forest(spark, f"{tmp_path}/forest").score(FEATURES), expected
    )


def test_fitted_forest_has_expected_tree_count_depth_and_accuracy(examples):
    forest = fit_forest(examples, ForestSettings(num_trees=10, max_depth=5))
    assert (forest.nodes["tree_no"].nunique(), forest.depths.max()) == (10, 5)
    assert ((forest.score(FEATURES) > 0.5) == LABELS).mean() > 0.8


def test_forest_fitted_on_only_negative_examples_scores_zero(examples):
    assert (
        not fit_forest(examples.where("label = 0"), ForestSettings(2, 2))
        .score(FEATURES)
        .any()
    )


def create_examples_with_folds(spark, num_rows, num_features, num_partitions):
    rng = np.random.default_rng(num_rows)
    features = rng.normal(size=(num_rows, num_features)) * (
        rng.random((num_rows, 1)) > 0.1
    )
    features[:, 1:3] = [0.0, 1.0] * features[:, 1:3].round()
    labels = (features[:, :4].sum(axis=1) + rng.normal(size=num_rows) > 0).astype(float)
    table = pa.table(
        {
            "features": from_matrix(features),
            "label": labels,
            "fold": np.arange(num_rows, dtype=np.int32) % 3,
        }
    )
    return materialize(
        spark.createDataFrame(table).repartition(num_partitions, "features")
    )


def assert_forest_matches_spark_ml(forest, examples_df, settings, path):
    estimator = RandomForestClassifier(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        impurity=settings.impurity,
        seed=settings.seed,
    )
    label_col = col("label").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    estimator.fit(
        examples_df.select(array_to_vector("features").alias("features"), label_col)
    ).save(path)
    expected = read_forest(examples_df.sparkSession, path).nodes
    pd.testing.assert_frame_equal(
        forest.nodes, expected, check_dtype=False, check_exact=True
    )


@pytest.mark.parametrize(
    ("rows", "size", "partitions"), [(3, 3, 5), (900, 25, 3), (18_000, 25, 2)]
)
def test_jointly_fitted_forests_match_spark_ml_nodes(
    spark, tmp_path, monkeypatch, rows, size, partitions
):
    monkeypatch.setattr("moodmill.learning.splits.ROWS_PER_BLOCK", 1000)
    monkeypatch.setattr("moodmill.learning.forest.NODES_PER_SCAN", 3000)
    examples_df = create_examples_with_folds(spark, rows, size, partitions)
    settings = [
        ForestSettings(40, 7, "entropy"),
        ForestSettings(20, 5),
        ForestSettings(4, 6, seed=7),
    ]
    settings += [ForestSettings(1, 3), ForestSettings(2, 0)]
    for i, forests in enumerate(fit_forest_folds(examples_df, settings, range(2))):
        train_df = examples_df.where(col("fold") != i % 2)
        assert_forest_matches_spark_ml(
            forests[i % 2], train_df, settings[i], f"{tmp_path}/{i}"
        )


def test_parameter_grid_runs_no_more_jobs_than_deepest_forest(spark):
    examples_df = create_examples_with_folds(spark, 600, 9, 2)
    sc = spark.sparkContext
    grid = [
        ForestSettings(5, depth, impurity)
        for impurity in ("entropy", "gini")
        for depth in (2, 3, 4)
    ]
    for job_group, settings in (
        ("deepest forest", grid[-1:]),
        ("grid of forests", grid),
    ):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            fit_forest_folds(examples_df, settings, range(2))
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    get_job_ids = sc.statusTracker().getJobIdsForGroup
    assert 0 < len(get_job_ids("grid of forests")) <= len(get_job_ids("deepest forest"))


@pytest.mark.parametrize(
    ("feature", "label"),
    [("double('nan')", "1D"), ("1D", "2D"), ("1D", "double(NULL)")],
)
def test_rejects_non_finite_features_and_invalid_labels(spark, feature, label):
    invalid_df = spark.range(4, numPartitions=1).selectExpr(
        f"array({feature}) AS features", f"{label} AS label"
    )
    with pytest.raises(PythonException, match="finite features, and labels"):
        fit_forest(invalid_df, ForestSettings(2, 2))
