"""Import models fitted or saved by Spark ML."""

import math

from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
from pyspark.sql import SparkSession

from moodmill.models.classifiers import (
    MAX_FOREST_NODES,
    RANDFOREST,
    SVC,
    Classifier,
    Forest,
    LinearModel,
    check_model_names,
)
from moodmill.models.word_vectors import WordVectors
from moodmill.operators.partitioning import collect_bounded
from moodmill.sources import folders


def read_word_vectors(spark: SparkSession, path: str) -> WordVectors:
    """Read a saved ``Word2VecModel``. Its data is scanned as a DataFrame, so it need not fit in memory."""
    vectors_df = spark.read.schema("word string, vector array<float>").parquet(
        f"{path}/data"
    )
    return WordVectors(vectors_df.toDF("word", "vec"))


def read_forest(spark: SparkSession, path: str) -> Forest:
    """Read a saved binary ``RandomForestClassificationModel`` with numeric features."""
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree_no",
        "nodeData.id AS node_no",
        "nodeData.split.featureIndex AS feature_no",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS split_value",
        "nodeData.leftChild AS left_no",
        "nodeData.rightChild AS right_no",
        "bigint(nodeData.impurityStats[0]) AS negatives",
        "bigint(coalesce(get(nodeData.impurityStats, 1), 0)) AS positives",
    )
    return Forest.from_nodes(
        collect_bounded(nodes_df, MAX_FOREST_NODES, "a forest").to_pandas()
    )


def read_classifier(spark: SparkSession, model_name: str, path: str) -> Classifier:
    """Read a saved Spark ML classifier of the given type, preserving the threshold of linear models.

    If the path holds a ``CrossValidatorModel``, read its best model.
    """
    check_model_names([model_name])
    if folders.exists(spark, f"{path}/bestModel"):
        path = f"{path}/bestModel"
    if model_name == RANDFOREST:
        return read_forest(spark, path)
    if model_name == SVC:
        model = LinearSVCModel.load(path)
        margin_threshold = model.getThreshold()
    else:
        model = LogisticRegressionModel.load(path)
        margin_threshold = math.log(model.getThreshold() / (1 - model.getThreshold()))
    return LinearModel(
        model.intercept, tuple(model.coefficients.toArray().tolist()), margin_threshold
    )
