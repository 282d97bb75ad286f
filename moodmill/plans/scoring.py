"""Scoring and evaluation with the saved models."""

import numpy as np
from pyspark.ml.classification import (
    LinearSVCModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.jobs.reports import summary_table
from moodmill.jobs.training import preview_predictions
from moodmill.models.classifiers import (
    LOGREG,
    MODEL_NAMES,
    RANDFOREST,
    SVC,
    Classifier,
    Forest,
)
from moodmill.models.word_vectors import MAX_BROADCAST_BYTES, WordVectors
from moodmill.operators import diagnosis, metrics
from moodmill.operators.features import with_features, with_words
from moodmill.operators.inspection import with_valid_label
from moodmill.operators.scoring import (
    unpivot_by_model,
    with_predictions,
    with_probability,
)
from moodmill.operators.splitting import TEST
from moodmill.plans.inputs import read_labelled_set, open_model_store, load_scorer
from moodmill.runtime import scratch_folder
from moodmill.sources.model_store import WORD_VECTORS
from moodmill.sources.spark_ml_export import (
    CLASSIFIER_FOLDERS,
    VECTORS_FOLDER,
    export_models,
)
from moodmill.sources.tables import ModelTables, read_table, read_texts

SWEPT_THRESHOLDS = (0.0, 0.4, 0.5, 0.6)
ERRORS_PER_LABEL = 20

# Model name -> (Spark ML model class, output column holding the score, score type).
SPARK_ML_MODELS = {
    LOGREG: (LogisticRegressionModel, "probability", "probability"),
    RANDFOREST: (RandomForestClassificationModel, "probability", "probability"),
    SVC: (LinearSVCModel, "rawPrediction", "margin"),
}


def score_logreg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's margin, probability and prediction from the saved logistic regression."""
    scored_df = with_probability(_score_tweets(spark, data_dir, LOGREG))
    return scored_df.selectExpr(
        "item_id", "score AS margin", "probability", "prediction"
    )


def score_randforest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's probability and prediction from the saved random forest."""
    return with_probability(_score_tweets(spark, data_dir, RANDFOREST)).select(
        "item_id", "probability", "prediction"
    )


def score_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's margin and prediction from the saved linear SVC."""
    return _score_tweets(spark, data_dir, SVC).selectExpr(
        "item_id", "score AS margin", "prediction"
    )


def score_with_large_vocabulary(
    spark: SparkSession, data_dir: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Score labelled texts with the saved classifiers, using pretrained vectors that need not fit on one machine."""
    model_tables = ModelTables(spark, data_dir)
    word_vectors = WordVectors(
        read_table(spark, data_dir, "large_word_vectors"), max_broadcast_bytes
    )
    texts_df = with_words(
        read_texts(spark, data_dir, "labelled_texts"),
        "raw_text",
        model_tables.load_stop_words(),
    )
    features_df = with_features(texts_df.select("row_id", "words"), word_vectors)
    predictions_df = with_predictions(
        features_df, model_tables.load_classifiers(MODEL_NAMES)
    )
    return unpivot_by_model(predictions_df, MODEL_NAMES).select(
        "model_name", "row_id", "score", "prediction"
    )


def preview_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's first 20 test predictions with cleaned text, raw score and probability."""
    test_df = with_valid_label(
        read_table(spark, data_dir, "labelled_texts").filter(col("set_name") == TEST)
    )
    return preview_predictions(test_df, load_scorer(spark, data_dir, MODEL_NAMES)).drop(
        "features"
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's confusion matrix, precision, recall and F1 on the test set."""
    return metrics.with_rates(
        metrics.confusion_counts(
            _score_test_set(spark, data_dir, *MODEL_NAMES), ["model_name"]
        )
    )


def svc_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved SVC at each margin threshold to show trade-offs that ROC AUC does not capture."""
    return metrics.threshold_sweep(
        _score_test_set(spark, data_dir, SVC), SWEPT_THRESHOLDS
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved logistic regression's 20 most confident test set misclassifications per label."""
    errors_df = metrics.most_confident_errors(
        _score_test_set(spark, data_dir, LOGREG), "row_id", ERRORS_PER_LABEL
    )
    return errors_df.selectExpr(
        "label", "place", "row_id", "raw_text", "score AS margin"
    )


def evaluate_by_text_trait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the saved models' test metrics by text trait (negations, links, markup, etc.) for error analysis."""
    test_df = with_valid_label(read_labelled_set(spark, data_dir, TEST))
    return diagnosis.metrics_by_trait(
        test_df, "raw_text", load_scorer(spark, data_dir, MODEL_NAMES)
    )


def words_behind_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's signed contribution to the saved logistic regression's margins on the live posts."""
    model_tables = ModelTables(spark, data_dir)
    posts_df = with_words(
        read_texts(spark, data_dir, "stream_lines"),
        "line_text",
        model_tables.load_stop_words(),
    )
    return diagnosis.word_contributions(
        posts_df,
        model_tables.load_word_vectors(),
        model_tables.load_classifiers([LOGREG])[LOGREG],
    )


def model_store_round_trip(
    spark: SparkSession, data_dir: str, model_root: str | None = None
) -> DataFrame:
    """Copy the saved models into a model store, load them by name, and return a checksum of each copy."""
    model_tables = ModelTables(spark, data_dir)
    store = open_model_store(spark, model_root)
    store.require_absent([WORD_VECTORS, *MODEL_NAMES])
    store.save_word_vectors(model_tables.load_word_vectors())
    store.save_classifiers(model_tables.load_classifiers(MODEL_NAMES))
    vector_checksum_df = store.load_word_vectors().table.selectExpr(
        f"'{WORD_VECTORS}'",
        "count(*)",
        "coalesce(sum(aggregate(vec, 0D, (total, number) -> total + abs(number))), 0)",
    )
    checksums = [
        (name, *_checksum(model))
        for name, model in store.load_classifiers(MODEL_NAMES).items()
    ]
    return summary_table(
        spark, checksums, "model_name string, entries bigint, abs_sum double"
    ).union(vector_checksum_df)


def export_saved_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the saved models in Spark ML format, then reload them with Spark ML and score every tweet."""
    model_tables = ModelTables(spark, data_dir)
    target = target or scratch_folder(spark, "export")
    export_models(
        model_tables.load_word_vectors(),
        model_tables.load_classifiers(MODEL_NAMES),
        target,
    )
    tweets_df = with_words(
        read_texts(spark, data_dir, "tweets"),
        "sentiment_text",
        model_tables.load_stop_words(),
    )
    scored_df = (
        Word2VecModel.load(f"{target}/{VECTORS_FOLDER}")
        .transform(tweets_df)
        .select("item_id", "features")
    )
    for name, (model_cls, output_col, score_type) in SPARK_ML_MODELS.items():
        predictions_df = model_cls.load(
            f"{target}/{CLASSIFIER_FOLDERS[name]}"
        ).transform(scored_df)
        positive_score = vector_to_array(col(output_col))[1].alias(
            f"{name}_{score_type}"
        )
        scored_df = predictions_df.select(
            *scored_df.columns,
            positive_score,
            col("prediction").alias(f"{name}_prediction"),
        )
    return scored_df.drop("features")


def _checksum(model: Classifier) -> tuple[int, float]:
    """Return a model's weight or node count and the sum of the absolute values of its scoring parameters."""
    if isinstance(model, Forest):
        magnitudes = np.where(
            model.nodes["feature_no"] < 0,
            model.shares,
            model.nodes["split_value"].abs(),
        )
        return len(magnitudes), float(magnitudes.sum())
    return len(model.weights), abs(model.intercept) + sum(map(abs, model.weights))


def _score_tweets(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_scorer(spark, data_dir, [name]).score(
        read_texts(spark, data_dir, "tweets"), "sentiment_text"
    )


def _score_test_set(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return load_scorer(spark, data_dir, names).score(
        with_valid_label(read_labelled_set(spark, data_dir, TEST)), "raw_text"
    )
