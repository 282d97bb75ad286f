"""DuckDB reference SQL for the holdout score queries."""

USABLE_SCORES_SQL = (
    "SELECT * FROM holdout_scores WHERE isfinite(score) AND true_label IN (0, 1)"
)

_CURVE = f"""(
    SELECT model_name, candidate, score AS threshold,
           (sum(count(*) FILTER (true_label = 1)) OVER downwards)::BIGINT AS tp,
           (sum(count(*) FILTER (true_label = 0)) OVER downwards)::BIGINT AS fp,
           (sum(count(*) FILTER (true_label = 1)) OVER (PARTITION BY model_name, candidate))::BIGINT AS positives
    FROM ({USABLE_SCORES_SQL})
    GROUP BY model_name, candidate, score
    WINDOW downwards AS (PARTITION BY model_name, candidate ORDER BY score DESC)
)"""

THRESHOLD_CURVE_SQL = f"""
SELECT model_name, candidate, threshold, tp, fp, tp / (tp + fp) AS pos_precision,
       tp / nullif(positives, 0) AS pos_recall, 2 * tp / (tp + fp + positives) AS f1
FROM {_CURVE}
"""

BEST_F1_SQL = f"""
SELECT model_name, candidate, threshold, tp, fp, positives - tp AS fn, 2 * tp / (tp + fp + positives) AS f1
FROM {_CURVE}
QUALIFY row_number() OVER (PARTITION BY model_name, candidate ORDER BY f1 DESC, threshold DESC) = 1
"""

F1_AT_MAX_PREDICTION_SQL = """
SELECT model_name, candidate, threshold,
       count(*) FILTER (prediction = threshold AND true_label = 1) AS tp,
       count(*) FILTER (prediction = threshold AND true_label = 0) AS fp,
       count(*) FILTER (prediction < threshold AND true_label = 1) AS fn,
       2 * tp / (2 * tp + fp + fn) AS f1
FROM (
    SELECT *, max(prediction) OVER (PARTITION BY model_name, candidate) AS threshold
    FROM holdout_scores WHERE prediction IN (0, 1) AND true_label IN (0, 1)
)
GROUP BY model_name, candidate, threshold
"""

FOLD_AREAS_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, candidate, fold ORDER BY score)
              + (count(*) OVER (PARTITION BY model_name, candidate, fold, score) - 1) / 2 AS mean_rank
    FROM ({USABLE_SCORES_SQL})
)
SELECT model_name, candidate, fold,
       count(*) FILTER (true_label = 1) AS positives, count(*) FILTER (true_label = 0) AS negatives,
       (sum(mean_rank * true_label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY model_name, candidate, fold
"""

BEST_CANDIDATES_SQL = f"""
WITH means AS (
    SELECT model_name, candidate, count(*)::INTEGER AS folds, avg(auc) AS mean_auc,
           max(avg(auc)) OVER (PARTITION BY model_name) - avg(auc) <= 1e-12 AS ties_best
    FROM ({FOLD_AREAS_SQL}) WHERE auc IS NOT NULL
    GROUP BY model_name, candidate
)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY ties_best DESC, candidate) = 1 AS is_best FROM means
"""
