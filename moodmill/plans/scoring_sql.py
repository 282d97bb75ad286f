"""DuckDB SQL equivalents of the scoring and evaluation queries."""

from moodmill.plans import shared_sql as sql

_TEST_SET = f"""(
    SELECT row_id, raw_text, coalesce(raw_text, '') AS text, {sql.binary_label("sentiment")} AS label
    FROM labelled_texts WHERE set_name = 'test' AND label IS NOT NULL
)"""

LOGREG_SCORES_SQL = f"""
WITH {sql.linear_scores("tweets", "sentiment_text")}
SELECT item_id, margin, 1 / (1 + exp(-margin)) AS probability, prediction
FROM tweets JOIN margins ON coalesce(sentiment_text, '') = text AND model_name = 'logreg'
"""

SVC_SCORES_SQL = f"""
WITH {sql.linear_scores("tweets", "sentiment_text")}
SELECT item_id, margin, prediction
FROM tweets JOIN margins ON coalesce(sentiment_text, '') = text AND model_name = 'svc'
"""

FOREST_SCORES_SQL = f"""
WITH {sql.scored_texts("tweets", "sentiment_text")}
SELECT item_id, score AS probability, prediction
FROM tweets JOIN scored ON coalesce(sentiment_text, '') = text AND model_name = 'randforest'
"""

EXPORTED_MODEL_SCORES_SQL = f"""
WITH {sql.scored_texts("tweets", "sentiment_text")}
SELECT item_id, 1 / (1 + exp(-logreg.score)) AS logreg_probability, logreg.prediction AS logreg_prediction,
       forest.score AS randforest_probability, forest.prediction AS randforest_prediction,
       svc.score AS svc_margin, svc.prediction AS svc_prediction
FROM tweets
JOIN scored logreg ON logreg.text = coalesce(sentiment_text, '') AND logreg.model_name = 'logreg'
JOIN scored forest ON forest.text = logreg.text AND forest.model_name = 'randforest'
JOIN scored svc ON svc.text = logreg.text AND svc.model_name = 'svc'
"""

LARGE_VOCABULARY_SCORES_SQL = f"""
WITH {sql.scored_texts("labelled_texts", "raw_text", "large_word_vectors")}
SELECT model_name, row_id, score, prediction FROM labelled_texts JOIN scored ON coalesce(raw_text, '') = text
"""

FIRST_PREDICTIONS_SQL = f"""
WITH {sql.scored_texts(_TEST_SET, "raw_text")},
first_rows AS (SELECT *, {sql.clean_text("raw_text")} AS clean_text FROM {_TEST_SET} ORDER BY row_id LIMIT 20)
SELECT model_name, row_id,
       CASE WHEN length(clean_text) > 20 THEN left(clean_text, 17) || '...' ELSE clean_text END AS short_text, label,
       score * if(model_name = 'randforest', (SELECT count(DISTINCT tree_no) FROM forest_nodes), 1) AS raw_score,
       CASE model_name WHEN 'logreg' THEN 1 / (1 + exp(-score)) WHEN 'randforest' THEN score END AS probability,
       prediction
FROM first_rows JOIN scored USING (text)
"""

TEST_METRICS_SQL = f"""
WITH {sql.scored_texts(_TEST_SET, "raw_text")}
SELECT model_name, {sql.OUTCOME_COUNTS}, {sql.RATES}
FROM {_TEST_SET} JOIN scored USING (text)
GROUP BY model_name
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {sql.linear_scores(_TEST_SET, "raw_text")},
predicted AS (
    SELECT threshold, label, (margin > threshold)::INTEGER AS prediction
    FROM (SELECT unnest([0, 0.4, 0.5, 0.6])::DOUBLE AS threshold)
    LEFT JOIN (SELECT * FROM {_TEST_SET} JOIN margins USING (text)) ON model_name = 'svc'
)
SELECT threshold, {sql.OUTCOME_COUNTS}, {sql.RATES} FROM predicted GROUP BY threshold
"""

WORST_ERRORS_SQL = f"""
WITH {sql.linear_scores(_TEST_SET, "raw_text")}
SELECT label, row_number() OVER (PARTITION BY label ORDER BY round(abs(margin), 9) DESC, row_id)::INTEGER AS place,
       row_id, raw_text, margin
FROM {_TEST_SET} JOIN margins USING (text)
WHERE model_name = 'logreg' AND prediction <> label
QUALIFY place <= 20
"""

TRAIT_METRICS_SQL = f"""
WITH {sql.scored_texts(_TEST_SET, "raw_text")},
traits AS (
    SELECT text, 'all' AS trait FROM texts
    UNION SELECT text, 'mention_or_hashtag' FROM texts WHERE {sql.without_mentions("text")} <> text
    UNION SELECT text, 'link' FROM texts WHERE {sql.without_links("text")} <> text
    UNION SELECT text, 'markup' FROM texts WHERE {sql.without_markup("text")} <> text
    UNION SELECT text, 'stretched_letters' FROM texts WHERE {sql.without_repeats("text")} <> text
    UNION SELECT text, 'negation' FROM occurrences WHERE word IN ('against', 'no', 'not')
    UNION SELECT text, 'no_words' FROM texts ANTI JOIN occurrences USING (text)
)
SELECT model_name, trait, {sql.OUTCOME_COUNTS}, {sql.RATES}
FROM {_TEST_SET} JOIN scored USING (text) JOIN traits USING (text)
GROUP BY model_name, trait
"""

WORD_CONTRIBUTIONS_SQL = f"""
WITH posts AS (SELECT {sql.words("line_text")} AS found FROM stream_lines, {sql.STOP_LIST}),
leans AS (
    SELECT word, list_dot_product(weights, vec::DOUBLE[]) AS lean
    FROM word_vectors, linear_models WHERE model_name = 'logreg'
)
SELECT word, count(*) AS occurrences, lean, sum(lean / words) AS contribution
FROM (SELECT unnest(found) AS word, len(found) AS words FROM posts) JOIN leans USING (word)
GROUP BY word, lean
"""

MODEL_CHECKSUMS_SQL = """
SELECT 'word_vectors' AS model_name, count(*) AS entries,
       coalesce(sum(list_sum([abs(number::DOUBLE) FOR number IN vec])), 0) AS abs_sum
FROM word_vectors
UNION ALL
SELECT model_name, len(weights), abs(intercept) + list_sum([abs(weight) FOR weight IN weights])
FROM linear_models WHERE model_name IN ('logreg', 'svc')
UNION ALL
SELECT 'randforest', count(*),
       sum(CASE WHEN feature_no < 0 THEN positives / (negatives + positives) ELSE abs(split_value) END)
FROM forest_nodes
"""
