"""DuckDB SQL equivalents of the prediction log queries."""

from moodmill.plans import shared_sql as sql

_SENTIMENT_AGGREGATES = "count(*) AS posts, count(*) FILTER (prediction = 1) AS positives, positives / posts AS positive_share"

INCOMPLETE_MINUTES_SQL = f"""
SELECT date_trunc('minute', {sql.utc("logged_at")}) AS minute_start,
       count(*) FILTER (model_name = 'logreg') AS logreg_rows,
       count(*) FILTER (model_name = 'randforest') AS randforest_rows,
       count(*) FILTER (model_name = 'svc') AS svc_rows,
       count(*) FILTER (prediction IS NULL OR prediction NOT IN (0, 1)) AS torn_rows
FROM prediction_log
WHERE model_name IN ('logreg', 'randforest', 'svc') AND logged_at IS NOT NULL
GROUP BY minute_start
HAVING logreg_rows <> randforest_rows OR logreg_rows <> svc_rows OR torn_rows > 0
"""

OUTAGES_SQL = f"""
SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM (
    SELECT model_name, lag(instant) OVER (PARTITION BY model_name ORDER BY instant) AS silent_from,
           instant AS silent_until
    FROM (SELECT DISTINCT model_name, {sql.utc("logged_at")} AS instant FROM prediction_log WHERE logged_at IS NOT NULL)
)
WHERE silent_seconds > 300
"""

HOURLY_SENTIMENT_SQL = f"""
SELECT model_name, date_trunc('hour', {sql.utc("logged_at")}) AS hour_start, {_SENTIMENT_AGGREGATES}
FROM prediction_log
WHERE logged_at IS NOT NULL AND prediction IN (0, 1)
GROUP BY model_name, hour_start
"""

HANDLE_SENTIMENT_SQL = rf"""
SELECT model_name, handle, {_SENTIMENT_AGGREGATES}
FROM (
    SELECT model_name, prediction,
           unnest(list_distinct([lower(found) FOR found IN regexp_extract_all(original_text, '@(\w+)', 1)])) AS handle
    FROM prediction_log WHERE prediction IN (0, 1)
)
GROUP BY model_name, handle
"""

MODEL_AGREEMENT_SQL = """
WITH verdicts AS (
    SELECT model_name, original_text, prediction
    FROM prediction_log
    WHERE logged_at IS NOT NULL AND prediction IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY model_name, original_text ORDER BY logged_at DESC, prediction DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b,
       count(*) FILTER (a.prediction = 1 AND b.prediction = 1) AS both_positive,
       count(*) FILTER (a.prediction = 0 AND b.prediction = 0) AS both_negative,
       count(*) FILTER (a.prediction > b.prediction) AS only_a_positive,
       count(*) FILTER (a.prediction < b.prediction) AS only_b_positive,
       (both_positive + both_negative) / count(*) AS agreement
FROM verdicts AS a JOIN verdicts AS b ON a.original_text = b.original_text AND a.model_name < b.model_name
GROUP BY model_a, model_b
"""

LOG_EVALUATION_SQL = f"""
WITH truths AS (
    SELECT original_text, avg({sql.binary_label("hand_label")}) AS mean, round(mean) AS label
    FROM hand_labels GROUP BY original_text HAVING mean <> 0.5
),
counts AS (
    SELECT model_name, count(*) AS all_rows, {sql.OUTCOME_COUNTS}
    FROM prediction_log LEFT JOIN truths USING (original_text)
    GROUP BY model_name
)
SELECT model_name, all_rows - tp - fp - fn - tn AS unjudged_rows, tp, fp, fn, tn, {sql.RATES} FROM counts
"""

RESCORED_LABELS_SQL = f"""
WITH {sql.scored_texts("hand_labels", "original_text")}
SELECT model_name, count(*) AS judged_rows, count(*) FILTER (logged = label) AS logged_right,
       count(*) FILTER (prediction = label) AS rescored_right
FROM (
    SELECT model_name, coalesce(original_text, '') AS text, prediction AS logged,
           {sql.binary_label("hand_label")} AS label
    FROM hand_labels WHERE prediction IN (0, 1) AND label IS NOT NULL
) JOIN scored USING (model_name, text)
GROUP BY model_name
"""
