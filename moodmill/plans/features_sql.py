"""DuckDB reference SQL for the vocabulary and feature queries."""

from moodmill.plans import shared_sql as sql

_NUMERIC_LABEL = r"""
    CASE WHEN regexp_full_match(sentiment, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
         THEN TRY_CAST(sentiment AS DOUBLE) END AS label"""

WORDS_BY_ORIGIN_SQL = f"""
SELECT origin, {sql.words("text")} AS found
FROM (
    SELECT set_name AS origin, raw_text AS text FROM labelled_texts WHERE set_name IN ('train', 'test')
    UNION ALL
    SELECT 'stream', line_text FROM stream_lines
), {sql.STOP_LIST}
"""

TRAIN_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT row_id) AS texts
FROM (
    SELECT row_id, unnest({sql.words("raw_text")}) AS word FROM labelled_texts, {sql.STOP_LIST} WHERE set_name = 'train'
)
GROUP BY word
"""

VOCABULARY_SQL = f"SELECT * FROM ({TRAIN_WORD_COUNTS_SQL}) WHERE occurrences >= 15"

VOCABULARY_CHANGES_SQL = f"""
SELECT word, coalesce(counts.occurrences, 0) AS occurrences,
       CASE WHEN vec IS NULL THEN 'added' ELSE 'dropped' END AS effect
FROM ({TRAIN_WORD_COUNTS_SQL}) AS counts FULL JOIN word_vectors USING (word)
WHERE (vec IS NULL) = (coalesce(counts.occurrences, 0) >= 15)
"""

TRAINING_FRAME_SQL = f"""
WITH {sql.text_vectors("labelled_texts", "raw_text")}
SELECT row_id, features, {_NUMERIC_LABEL}
FROM labelled_texts JOIN vectors ON coalesce(raw_text, '') = text
WHERE set_name = 'train'
"""

SCORING_FRAME_SQL = f"""
WITH {sql.text_vectors("labelled_texts", "raw_text")}
SELECT row_id, {sql.clean_text("raw_text")} AS clean_text, features, {_NUMERIC_LABEL}
FROM labelled_texts JOIN vectors ON coalesce(raw_text, '') = text
WHERE set_name = 'test'
"""

COVERAGE_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS text_no FROM ({WORDS_BY_ORIGIN_SQL})),
occurrences AS (
    SELECT origin, text_no, word, vec IS NOT NULL AS known
    FROM (SELECT origin, text_no, unnest(found) AS word FROM numbered) LEFT JOIN word_vectors USING (word)
)
SELECT origin, count(DISTINCT text_no) AS texts, count(word) AS words,
       count(*) FILTER (NOT known) AS unknown_words, count(DISTINCT word) FILTER (NOT known) AS distinct_unknown,
       count(DISTINCT text_no) - count(DISTINCT text_no) FILTER (known) AS blind_texts,
       count(*) FILTER (known) / nullif(count(word), 0) AS coverage
FROM numbered LEFT JOIN occurrences USING (origin, text_no)
GROUP BY origin
"""

NEAREST_WORDS_SQL = """
WITH measured AS (
    SELECT word, vec::DOUBLE[] AS numbers, sqrt(list_dot_product(numbers, numbers)) AS norm
    FROM large_word_vectors WHERE norm > 0
),
cosines AS (
    SELECT sought.word, other.word AS neighbour,
           list_dot_product(sought.numbers, other.numbers) / (sought.norm * other.norm) AS cosine
    FROM measured sought JOIN measured other ON sought.word <> other.word
    WHERE sought.word IN ('good', 'great', 'happy', 'awesome', 'bad', 'sad', 'awful', 'terrible')
)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY round(cosine, 9) DESC, neighbour)::INTEGER AS place,
       neighbour, cosine
FROM cosines
QUALIFY place <= 10
"""
