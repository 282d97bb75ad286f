"""Evaluate logged predictions against hand-labelled data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from moodmill.functions.labels import binary_label, is_binary
from moodmill.operators.inspection import with_valid_label
from moodmill.operators.metrics import OUTCOMES, outcome_counts, with_rates
from moodmill.operators.partitioning import (
    MAX_BROADCAST_TEXT_BYTES,
    texts_fit_broadcast,
)
from moodmill.operators.scoring import TextScorer, prediction_of_named_model


def evaluate(hand_labels: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics per model. ``skipped_rows`` counts rows with no valid prediction or label."""
    labelled = hand_labels.withColumn("label", binary_label(col("hand_label")))
    return _compute_metrics(labelled, "skipped_rows")


def majority_labels(hand_labels: DataFrame) -> DataFrame:
    """Assign each ``original_text`` a ``label`` by majority vote over its valid labels. Ties are dropped."""
    votes = (
        with_valid_label(
            hand_labels.filter(col("original_text").isNotNull()), "hand_label"
        )
        .groupBy("original_text")
        .agg(F.sum(2 * col("label") - 1).alias("lead"))
    )
    return votes.filter("lead != 0").select(
        "original_text", (col("lead") > 0).cast("double").alias("label")
    )


def evaluate_log(
    log: DataFrame,
    hand_labels: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Evaluate each log row against its text's majority label. ``unjudged_rows`` counts rows that cannot be evaluated.

    Hand labels are usually small enough to broadcast, which avoids shuffling the log. Otherwise the
    log is aggregated before the join, so that a viral text does not cause skew.
    """
    ground_truth = majority_labels(hand_labels)
    if texts_fit_broadcast(hand_labels, "original_text", max_broadcast_bytes):
        return _compute_metrics(
            log.join(broadcast(ground_truth), "original_text", "left"), "unjudged_rows"
        )
    log_counts = log.groupBy("original_text", "model_name", "prediction").agg(
        count("*").alias("copies")
    )
    return _compute_metrics(
        log_counts.join(ground_truth, "original_text", "left"),
        "unjudged_rows",
        "copies",
    )


def rescore(hand_labels: DataFrame, scorer: TextScorer) -> DataFrame:
    """Rescore the labelled rows and count the correct logged and rescored predictions per model."""
    model_names = scorer.names
    valid_df = hand_labels.filter(
        col("model_name").isin(model_names) & is_binary(col("prediction"))
    )
    scored = scorer.outcomes(with_valid_label(valid_df, "hand_label"), "original_text")
    return scored.groupBy("model_name").agg(
        count("*").alias("judged_rows"),
        count_if(col("prediction") == col("label")).alias("logged_right"),
        count_if(prediction_of_named_model(model_names) == col("label")).alias(
            "rescored_right"
        ),
    )


def _compute_metrics(df: DataFrame, skipped_col: str, copies: str = "1") -> DataFrame:
    counts = df.groupBy("model_name").agg(
        expr(f"sum({copies}) AS all_rows"), *outcome_counts(copies=copies)
    )
    return with_rates(
        counts.selectExpr(
            "model_name", f"all_rows - tp - fp - fn - tn AS {skipped_col}", *OUTCOMES
        )
    )
