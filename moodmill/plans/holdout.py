"""Queries for comparing hyperparameter candidates by their holdout scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.functions.labels import is_binary
from moodmill.operators import curves, metrics
from moodmill.sources.tables import read_table

CANDIDATE = ("model_name", "candidate")
PERCENTILES = (5, 25, 50, 75, 95)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's precision, recall and F1 at every score threshold."""
    return curves.threshold_curve(_scores(spark, data_dir), CANDIDATE).drop("fn")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 for each candidate."""
    return curves.best_f1_points(_scores(spark, data_dir), CANDIDATE)


def f1_at_max_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's F1 at its maximum predicted value, as reported by the training job."""
    valid_df = _scores(spark, data_dir).filter(
        is_binary(col("prediction")) & is_binary(col("label"))
    )
    metrics_df = metrics.confusion_counts(valid_df, CANDIDATE).withColumn(
        "point", metrics.f1_at_max_prediction()
    )
    return metrics_df.select(*CANDIDATE, "point.*")


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each candidate and fold."""
    return curves.roc_area(_scores(spark, data_dir), [*CANDIDATE, "fold"])


def area_under_roc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's ROC AUC over all folds in a single scan."""
    return curves.approximate_roc_area(_scores(spark, data_dir), CANDIDATE)


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score percentiles per candidate and true label, to guide threshold tuning."""
    percentiles_df = curves.score_percentiles(
        _scores(spark, data_dir), CANDIDATE, PERCENTILES
    )
    return percentiles_df.selectExpr(
        *CANDIDATE, "int(label) AS true_label", "pct", "examples", "score"
    )


def select_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each model's best candidate by mean ROC AUC across folds, along with any ties."""
    return curves.rank_candidates(area_under_roc(spark, data_dir), *CANDIDATE)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores").withColumnRenamed(
        "true_label", "label"
    )
