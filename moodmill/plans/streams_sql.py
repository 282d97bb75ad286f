"""DuckDB SQL equivalents of the streaming queries, computing their final results in one batch over the full table."""

from moodmill.plans import shared_sql as sql

_SCORED_POSTS = f"""{sql.linear_scores("stream_lines", "line_text")},
    scored_posts AS (SELECT * FROM stream_lines JOIN margins ON line_text = text AND model_name = 'logreg')"""

PREPARED_POSTS_SQL = f"""
SELECT line_id, original_text, clean_text, {sql.join_tokens(sql.kept(sql.tokens("clean_text")))} AS kept_words,
       1::DOUBLE AS label
FROM (SELECT line_id, line_text AS original_text, {sql.clean_text("line_text")} AS clean_text FROM stream_lines),
     {sql.STOP_LIST}
"""

MINUTE_SENTIMENT_SQL = f"""
WITH {_SCORED_POSTS}
SELECT date_trunc('minute', {sql.utc("received_at")}) AS minute_start, count(*) AS posts,
       count(*) FILTER (prediction = 1) AS positives, positives / posts AS positive_share
FROM scored_posts
GROUP BY minute_start
"""

HASHTAG_SENTIMENT_SQL = rf"""
WITH {_SCORED_POSTS}
SELECT hashtag, count(*) FILTER (prediction = 1) AS positives, count(*) FILTER (prediction = 0) AS negatives
FROM (
    SELECT prediction,
           unnest(list_distinct([lower(found) FOR found IN regexp_extract_all(line_text, '#(\w+)', 1)])) AS hashtag
    FROM scored_posts
)
GROUP BY hashtag
"""

UNKNOWN_WORD_RATE_SQL = f"""
WITH {sql.text_vectors("stream_lines", "line_text")},
counts AS (
    SELECT text, count(word) AS all_words, count(vec) AS known_words
    FROM texts LEFT JOIN occurrences USING (text) LEFT JOIN word_vectors USING (word)
    GROUP BY text
)
SELECT date_trunc('hour', {sql.utc("received_at")}) AS hour_start, count(*) AS posts, sum(all_words)::BIGINT AS words,
       sum(all_words - known_words)::BIGINT AS unknown_words, count(*) FILTER (known_words = 0) AS blind_posts,
       unknown_words / nullif(words, 0) AS unknown_share
FROM stream_lines JOIN counts ON line_text = text
GROUP BY hour_start
"""

TEXT_PREDICTIONS_SQL = f"""
WITH {_SCORED_POSTS}
SELECT line_text, prediction, count(DISTINCT line_id) AS posts,
       {sql.utc("min(received_at)")} AS first_seen, {sql.utc("max(received_at)")} AS last_seen
FROM scored_posts
GROUP BY line_text, prediction
"""

DAILY_METRICS_SQL = f"""
SELECT model_name, {sql.utc("logged_at")}::DATE AS log_day, {sql.OUTCOME_COUNTS}, {sql.RATES}
FROM (SELECT *, {sql.binary_label("hand_label")} AS label FROM hand_labels)
WHERE logged_at IS NOT NULL AND prediction IN (0, 1) AND label IS NOT NULL
GROUP BY model_name, log_day
"""

UNTIMED_LOG_ROWS_SQL = f"""
WITH {sql.scored_texts("stream_lines", "line_text")}
SELECT model_name, nullif(line_text, '') AS original_text, prediction FROM stream_lines JOIN scored ON line_text = text
"""
