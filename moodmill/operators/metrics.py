"""Binary classification metrics. Label 1 is the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from moodmill.operators.partitioning import top_k

# The (prediction, label) pair for each cell of the confusion matrix.
OUTCOMES = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}


def outcome_counts(prediction: str = "prediction", copies: str = "1") -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates against ``label``. Both arguments are SQL expressions.

    Each row is weighted by ``copies`` and counted only if both its prediction and label are 0 or 1.
    """
    return [
        expr(
            f"coalesce(sum(if({prediction} = {predicted} AND label = {actual}, {copies}, 0)), 0) AS {name}"
        )
        for name, (predicted, actual) in OUTCOMES.items()
    ]


def confusion_counts(df: DataFrame, group_cols: Sequence[Column | str]) -> DataFrame:
    """Compute the confusion matrix counts of ``prediction`` against ``label`` per group."""
    return df.groupBy(*group_cols).agg(*outcome_counts())


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``pos_precision``, ``pos_recall`` and ``f1`` to confusion counts. Undefined metrics are null."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS pos_precision",
        "try_divide(tp, tp + fn) AS pos_recall",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
    )


def f1_at_max_prediction() -> Column:
    """Build a ``threshold, tp, fp, fn, f1`` struct from confusion counts, thresholded at the largest predicted value.

    This is the standard F1, except that a model that never predicts 1 is scored as if it always did.
    """
    return expr(
        "if(tp + fp > 0,"
        " struct(1D AS threshold, tp, fp, fn, try_divide(2 * tp, 2 * tp + fp + fn) AS f1),"
        " struct(0D AS threshold, fn AS tp, tn AS fp, 0L AS fn, try_divide(2 * fn, 2 * fn + tn) AS f1))"
    )


def threshold_sweep(df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute confusion counts and metrics per threshold in a single scan, predicting 1 when ``score`` exceeds it."""
    threshold_counts = [
        struct(
            lit(threshold).alias("threshold"),
            *outcome_counts(f"int(score > {threshold}D)"),
        )
        for threshold in map(float, thresholds)
    ]
    return with_rates(
        df.agg(array(*threshold_counts).alias("points")).select(inline("points"))
    )


def most_confident_errors(df: DataFrame, key_col: str, max_per_label: int) -> DataFrame:
    """Return the misclassified rows with the largest absolute ``score`` per ``label``, with their rank as ``place``.

    Scores are rounded to nine decimals so that ties are broken by ``key_col``, not by floating-point noise.
    Correct predictions are ranked last and dropped afterwards, since filtering first would score texts twice.
    """
    is_misclassified = col("prediction") != col("label")
    order_by = [is_misclassified.desc(), F.round(F.abs("score"), 9).desc(), key_col]
    return top_k(df, ["label"], order_by, max_per_label, "place").filter(
        is_misclassified
    )
