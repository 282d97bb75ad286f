"""Reports on the prediction logs and their hand labels."""

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs.live import write_labelling_samples
from moodmill.models.classifiers import MODEL_NAMES
from moodmill.operators import hand_labels, logs
from moodmill.plans.inputs import load_scorer
from moodmill.runtime import scratch_folder
from moodmill.sources.tables import read_table, read_texts


def log_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes in which the three logs have mismatched counts or malformed rows, e.g. after a crash or replay."""
    return logs.incomplete_minutes(
        read_table(spark, data_dir, "prediction_log"), MODEL_NAMES
    )


def log_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes in each model's log."""
    return logs.outages(read_table(spark, data_dir, "prediction_log"))


def log_sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post count and positive share by model and hour."""
    return logs.sentiment_by_hour(read_table(spark, data_dir, "prediction_log"))


def sentiment_by_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post count and positive share by model and mentioned account."""
    return logs.sentiment_by_handle(read_table(spark, data_dir, "prediction_log"))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate for each pair of models on the texts that both logged."""
    return logs.agreement(read_table(spark, data_dir, "prediction_log"))


def sample_log_for_labelling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return an unbiased 500-row sample of each model's log and write it as CSV for hand labelling."""
    log_df = read_table(spark, data_dir, "prediction_log")
    return write_labelling_samples(log_df, output or scratch_folder(spark, "to-label"))


def apply_hand_labels_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logged predictions against hand labels, joining on text so each text needs labelling only once."""
    log_df, labels_df = (
        read_table(spark, data_dir, table)
        for table in ("prediction_log", "hand_labels")
    )
    return hand_labels.evaluate_log(log_df, labels_df)


def rescore_hand_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the hand-labelled posts with the saved models and compare accuracy with the logged predictions."""
    return hand_labels.rescore(
        read_texts(spark, data_dir, "hand_labels"),
        load_scorer(spark, data_dir, MODEL_NAMES),
    )
