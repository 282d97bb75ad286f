"""Tests for Spark ML model export and nearest-neighbour search over word vectors."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    LinearSVCModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.linalg import Vectors

from moodmill.models.classifiers import NODE_COLUMNS, Forest, LinearModel
from moodmill.models.word_vectors import WordVectors
from moodmill.operators.neighbours import nearest_words
from moodmill.sources.spark_ml_export import export_models

VECTORS = [
    ("a", [1.0, 0.0]),
    ("b", [0.0, 2.0]),
    ("B", [0.0, 9.0]),
    ("c", [3.0, 4.0]),
    ("zero", [0.0, 0.0]),
]

# Covers non-contiguous tree and node IDs, a child with a lower ID than its parent, and a single-leaf tree.
NODES = [
    (7, 0, 1, 0.5, 9, 5, 5, 7),
    (7, 9, 0, 0.0, 2, 3, 4, 4),
    (7, 2, -1, 0.0, -1, -1, 4, 0),
    (7, 3, -1, 0.0, -1, -1, 0, 4),
    (7, 5, -1, 0.0, -1, -1, 1, 3),
    (2, 0, -1, 0.0, -1, -1, 1, 1),
]


@pytest.fixture
def vectors(spark):
    return spark.createDataFrame(VECTORS, "word string, vec array<float>")


def test_export_preserves_model_thresholds(vectors, tmp_path):
    models = {
        "logreg": LinearModel(0.5, (1.0, -2.0), threshold=1.0),
        "randforest": Forest.from_nodes(
            pd.DataFrame(NODES, columns=NODE_COLUMNS), threshold=0.7
        ),
        "svc": LinearModel(-0.5, (1.0, 1.0), threshold=0.4),
    }
    export_models(WordVectors(vectors), models, str(tmp_path))
    loaded_models = {
        "logreg": LogisticRegressionModel.load(f"{tmp_path}/logRegModel"),
        "randforest": RandomForestClassificationModel.load(
            f"{tmp_path}/randomForestModel"
        ),
        "svc": LinearSVCModel.load(f"{tmp_path}/svcModel"),
    }
    points = np.random.default_rng(1).normal(size=(60, 2))
    for name, model in models.items():
        expected = model.score(points) > model.threshold
        assert [
            loaded_models[name].predict(Vectors.dense(point)) for point in points
        ] == expected.tolist()
    assert loaded_models["randforest"].featureImportances.numNonzeros() == 2
    assert Word2VecModel.load(f"{tmp_path}/word2VecModel").getVectors().count() == len(
        VECTORS
    )


def test_export_writes_nothing_if_any_target_directory_exists(vectors, tmp_path):
    (tmp_path / "svcModel").mkdir()
    with pytest.raises(FileExistsError, match="svcModel"):
        export_models(
            WordVectors(vectors), {"svc": LinearModel(0.0, (1.0, 1.0))}, str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["svcModel"]


def test_nearest_words_breaks_ties_by_code_point_and_skips_zero_vectors(vectors):
    neighbours = nearest_words(vectors, ["c", "zero", "unknown"], 10).collect()
    assert neighbours == [("c", 1, "B", 0.8), ("c", 2, "b", 0.8), ("c", 3, "a", 0.6)]
    assert nearest_words(vectors, ["unknown"], 10).isEmpty()


def test_nearest_words_sorts_only_top_k_per_task_even_when_all_tie(spark):
    vectors_df = spark.range(30_000, numPartitions=2).selectExpr(
        "string(id) AS word", "array(3F, 4F) AS vec"
    )
    neighbours_df = nearest_words(vectors_df, ["0", "7"], 2)
    neighbours = sorted(neighbours_df.collect())
    assert neighbours == [
        ("0", 1, "1", 1.0),
        ("0", 2, "10", 1.0),
        ("7", 1, "0", 1.0),
        ("7", 2, "1", 1.0),
    ]
    plan_node = neighbours_df._jdf.queryExecution().executedPlan().executedPlan()
    while plan_node.nodeName() != "MapInArrow":
        plan_node = (
            plan_node.plan()
            if plan_node.nodeName().endswith("QueryStage")
            else plan_node.children().head()
        )
    assert "Sort" not in plan_node.toString()
    assert plan_node.metrics().apply("pythonNumRowsReceived").value() == 2 * len(
        neighbours
    )
