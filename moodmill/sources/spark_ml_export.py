"""Export models in Spark ML's persistence format so that any Spark application can load them."""

import json
import math
import time
import uuid
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from moodmill.models.classifiers import (
    LOGREG,
    RANDFOREST,
    SVC,
    Classifier,
    Forest,
    LinearModel,
)
from moodmill.models.word_vectors import WordVectors
from moodmill.runtime import parallel_map
from moodmill.sources import folders

# Export directory names, and the input column that the exported Word2Vec model transforms into ``features``.
VECTORS_FOLDER = "word2VecModel"
CLASSIFIER_FOLDERS = {
    LOGREG: "logRegModel",
    RANDFOREST: "randomForestModel",
    SVC: "svcModel",
}
WORDS_COLUMN = "words"


def export_models(
    vectors: WordVectors, classifiers: Mapping[str, Classifier], root: str
) -> None:
    """Write the vectors and each classifier, including its threshold, to new directories under ``root``.

    Nothing is written if any target directory exists. The vectors are written in parallel as a DataFrame,
    so they only need to fit in the memory of the application that loads them.
    """
    spark = vectors.table.sparkSession
    write_forest = partial(_write_forest, features=vectors.size)
    writers = {
        LOGREG: _write_logistic_regression,
        RANDFOREST: write_forest,
        SVC: _write_linear_svc,
    }
    tasks = {
        CLASSIFIER_FOLDERS[name]: partial(writers[name], spark, model)
        for name, model in classifiers.items()
    }
    tasks[VECTORS_FOLDER] = partial(_write_word_vectors, spark, vectors)
    folders.require_absent(spark, *(f"{root}/{folder}" for folder in tasks))
    parallel_map(
        spark, lambda folder: folders.publish(spark, root, folder, tasks[folder]), tasks
    )


def _metadata(spark: SparkSession, kind: str, parameters: dict, **sizes: int) -> str:
    model_info = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": f"{kind.rpartition('.')[2]}_{uuid.uuid4().hex[:12]}",
    }
    provenance = {"timestamp": time.time_ns() // 10**6, "sparkVersion": spark.version}
    return json.dumps(
        model_info
        | provenance
        | {"paramMap": parameters, "defaultParamMap": {}}
        | sizes
    )


def _write_metadata(
    spark: SparkSession, path: str, kind: str, parameters: dict, **sizes: int
) -> None:
    metadata_col = lit(_metadata(spark, kind, parameters, **sizes))
    spark.range(1, numPartitions=1).select(metadata_col).write.text(f"{path}/metadata")


def _write_row(spark: SparkSession, path: str, **fields) -> None:
    df = spark.createDataFrame([tuple(fields.values())], list(fields))
    int_casts = {
        name: col(name).cast("int") for name, dtype in df.dtypes if dtype == "bigint"
    }
    df.withColumns(int_casts).repartition(1).write.parquet(f"{path}/data")


def _write_word_vectors(spark: SparkSession, vectors: WordVectors, path: str) -> None:
    parameters = {
        "inputCol": WORDS_COLUMN,
        "outputCol": "features",
        "vectorSize": vectors.size,
    }
    _write_metadata(spark, path, "feature.Word2VecModel", parameters)
    vectors.table.select("word", col("vec").alias("vector")).write.parquet(
        f"{path}/data"
    )


def _write_logistic_regression(
    spark: SparkSession, model: LinearModel, path: str
) -> None:
    probability_threshold = 1 / (1 + math.exp(-model.threshold))
    _write_metadata(
        spark,
        path,
        "classification.LogisticRegressionModel",
        {"threshold": probability_threshold},
    )
    _write_row(
        spark,
        path,
        numClasses=2,
        numFeatures=len(model.weights),
        interceptVector=Vectors.dense([model.intercept]),
        coefficientMatrix=DenseMatrix(
            1, len(model.weights), model.weights, isTransposed=True
        ),
        isMultinomial=False,
    )


def _write_linear_svc(spark: SparkSession, model: LinearModel, path: str) -> None:
    _write_metadata(
        spark,
        path,
        "classification.LinearSVCModel",
        {"threshold": float(model.threshold)},
    )
    _write_row(
        spark,
        path,
        coefficients=Vectors.dense(model.weights),
        intercept=float(model.intercept),
    )


def _write_forest(
    spark: SparkSession, forest: Forest, path: str, features: int
) -> None:
    trees = range(forest.nodes["tree_no"].nunique())
    sizes = {"numFeatures": features, "numClasses": 2, "numTrees": len(trees)}
    parameters = {
        "numTrees": len(trees),
        "impurity": "gini",
        "thresholds": [1.0 - forest.threshold, forest.threshold],
    }
    _write_metadata(
        spark,
        path,
        "classification.RandomForestClassificationModel",
        parameters,
        **sizes,
    )
    make_meta = partial(
        _metadata,
        spark,
        "classification.DecisionTreeClassificationModel",
        {"impurity": "gini"},
    )
    trees_meta = pa.table(
        {
            "treeID": np.int32(trees),
            "metadata": [make_meta() for _ in trees],
            "weights": np.ones(len(trees)),
        }
    )
    spark.createDataFrame(trees_meta).coalesce(1).write.parquet(f"{path}/treesMetadata")
    nodes_df = spark.createDataFrame(_renumbered_nodes(forest)).selectExpr(
        "treeID",
        """struct(
            id, double(positives > negatives) AS prediction, impurity,
            array(double(negatives), double(positives)) AS impurityStats, negatives + positives AS rawCount,
            gain, leftChild, rightChild,
            struct(
                featureIndex, if(featureIndex < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
                -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    )
    nodes_df.coalesce(1).write.parquet(f"{path}/data")


def _renumbered_nodes(forest: Forest) -> pa.Table:
    """Return the nodes with their Gini impurity and gain. Spark ML numbers trees and nodes from 0, parents first."""
    nodes, (left, right) = forest.nodes.assign(depth=forest.depths), forest.children.T
    reachable = nodes[nodes["depth"] >= 0]
    ids = (reachable.groupby("tree_no")["depth"].rank(method="first") - 1).reindex(
        nodes.index, fill_value=-1
    )
    ids = ids.to_numpy(np.int32)
    is_internal = nodes["feature_no"].to_numpy() >= 0
    impurity = 2 * forest.shares * (1 - forest.shares)
    counts = (nodes["negatives"] + nodes["positives"]).to_numpy()
    child_impurity = (
        counts[left] * impurity[left] + counts[right] * impurity[right]
    ) / (counts[left] + counts[right])
    columns = {
        "treeID": np.unique(nodes["tree_no"], return_inverse=True)[1].astype(np.int32),
        "id": ids,
        "impurity": impurity,
        "gain": np.where(is_internal, impurity - child_impurity, -1.0),
        "leftChild": np.where(is_internal, ids[left], -1),
        "rightChild": np.where(is_internal, ids[right], -1),
        "featureIndex": nodes["feature_no"].to_numpy(np.int32),
        "threshold": nodes["split_value"],
        "negatives": nodes["negatives"],
        "positives": nodes["positives"],
    }
    return pa.table(columns).filter(ids >= 0)
