"""DuckDB reference SQL for the dataset queries."""

from moodmill.plans import shared_sql as sql

COLUMN_PROFILES_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM {table}) AS row_count, non_null_count
    FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (non_null_count FOR column_name IN (COLUMNS(*)))
    """ for table in ("tweets", "movie_reviews", "review_lines", "labelled_texts"))

CLASS_BALANCE_SQL = """
WITH labelled AS (
    SELECT 'tweets' AS corpus, sentiment FROM tweets WHERE sentiment IN (0, 1)
    UNION ALL
    SELECT 'movies', (split_part(file_path, '/', 2) = 'pos')::INTEGER
    FROM movie_reviews WHERE regexp_full_match(file_path, '(train|test)/(neg|pos)/[^/]+')
    UNION ALL
    SELECT 'sentences', ends_with(line_text, '1')::INTEGER FROM review_lines WHERE regexp_matches(line_text, '[01]$')
)
SELECT corpus, sentiment, count(*) AS examples,
       count(*) / sum(count(*)) OVER (PARTITION BY corpus) AS corpus_share,
       count(*) / sum(count(*)) OVER () AS total_share
FROM labelled
GROUP BY corpus, sentiment
"""

SET_PREVIEWS_SQL = """
SELECT row_id, set_name,
       CASE WHEN length(raw_text) > 20 THEN left(raw_text, 17) || '...' ELSE raw_text END AS short_text, sentiment
FROM labelled_texts
QUALIFY row_number() OVER (PARTITION BY set_name ORDER BY row_id) <= 20
"""

MATCHING_TWEETS_SQL = """
SELECT item_id, sentiment, sentiment_text FROM tweets WHERE sentiment_text = 'good morning everyone!'
"""

ROW_VALIDATION_SQL = f"""
SELECT row_id, {sql.binary_label("sentiment")} AS label,
       CASE WHEN set_name NOT IN ('train', 'test') THEN 'bad_set'
            WHEN label IS NULL THEN 'bad_label'
            WHEN coalesce(raw_text, '') = '' THEN 'no_text'
            ELSE 'ok' END AS verdict
FROM labelled_texts
"""

EXPORTED_SETS_SQL = """
SELECT row_id, set_name, nullif(raw_text, '') AS raw_text, nullif(sentiment, '') AS sentiment
FROM labelled_texts
WHERE set_name IN ('train', 'test')
"""
