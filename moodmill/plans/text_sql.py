"""DuckDB SQL equivalents of the text preprocessing queries."""

from moodmill.plans import shared_sql as sql

WITHOUT_MENTIONS_SQL = rf"""
SELECT item_id, {sql.without_mentions("sentiment_text")} AS stripped_text,
       coalesce(len(regexp_extract_all(sentiment_text, '@\w+')), 0)::INTEGER AS mentions,
       coalesce(len(regexp_extract_all(sentiment_text, '#\w+')), 0)::INTEGER AS hashtags
FROM tweets
"""

WITHOUT_LINKS_SQL = rf"""
SELECT item_id, {sql.without_links("sentiment_text")} AS stripped_text,
       coalesce(len(regexp_extract_all(sentiment_text, 'http[^\s\v]+')), 0)::INTEGER AS links
FROM tweets
"""

WITHOUT_MARKUP_SQL = f"""
SELECT file_path, {sql.without_markup("file_text")} AS greedy_text,
       regexp_replace(file_text, '<[^>]*>', ' ', 'g') AS tagwise_text
FROM movie_reviews
"""

WITHOUT_REPEATS_SQL = f"SELECT item_id, {sql.without_repeats('sentiment_text')} AS collapsed_text FROM tweets"

CLEAN_TEXTS_SQL = (
    f"SELECT row_id, {sql.clean_text('raw_text')} AS clean_text FROM labelled_texts"
)

TOKENS_SQL = f"""
SELECT item_id, {sql.join_tokens("found")} AS tokens, len(found)::INTEGER AS token_count
FROM (SELECT item_id, {sql.tokens("sentiment_text")} AS found FROM tweets)
"""

WITHOUT_STOP_WORDS_SQL = f"""
WITH tokenized AS (SELECT file_path, {sql.tokens("file_text")} AS found FROM movie_reviews)
SELECT file_path, {sql.join_tokens("kept")} AS kept_words, len(kept)::INTEGER AS kept_count,
       (len(found) - len(kept))::INTEGER AS dropped_count
FROM (SELECT file_path, found, {sql.kept("found")} AS kept FROM tokenized, {sql.STOP_LIST})
"""

PREPARED_TEXTS_SQL = f"""
WITH tokenized AS (SELECT *, {sql.tokens("clean_text")} AS found FROM ({CLEAN_TEXTS_SQL}))
SELECT row_id, clean_text, {sql.join_tokens("found")} AS tokens, {sql.join_tokens(sql.kept("found"))} AS kept_words
FROM tokenized, {sql.STOP_LIST}
"""

CLEANING_LOSSES_SQL = f"""
WITH versions AS (
    SELECT set_name, raw_text AS raw, {sql.without_mentions("raw")} AS mentions,
           {sql.without_links("mentions")} AS links, {sql.without_markup("links")} AS markup,
           {sql.without_repeats("markup")} AS repeats
    FROM labelled_texts
),
tokenized AS (
    SELECT set_name, stage, {sql.tokens("text")} AS found
    FROM versions UNPIVOT INCLUDE NULLS (text FOR stage IN (raw, mentions, links, markup, repeats))
),
staged AS (
    SELECT * FROM tokenized
    UNION ALL
    SELECT set_name, 'stop_words', {sql.kept("found")} FROM tokenized, {sql.STOP_LIST} WHERE stage = 'repeats'
)
SELECT set_name, stage, sum(len(found))::BIGINT AS tokens, len(list_distinct(flatten(list(found)))) AS distinct_tokens,
       count(*) FILTER (len(found) = 0) AS empty_texts
FROM staged
GROUP BY set_name, stage
"""
