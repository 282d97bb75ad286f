"""Shared DuckDB SQL fragments for tokenisation, text vectors, predictions and metrics."""

import string
from functools import reduce

OUTCOME_COUNTS = """
    count(*) FILTER (prediction = 1 AND label = 1) AS tp, count(*) FILTER (prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (prediction = 0 AND label = 1) AS fn, count(*) FILTER (prediction = 0 AND label = 0) AS tn"""

RATES = """
    tp / nullif(tp + fp, 0) AS pos_precision, tp / nullif(tp + fn, 0) AS pos_recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""

STOP_LIST = "(SELECT coalesce(list(word), []) AS stop_list FROM stop_words WHERE word NOT IN ('against', 'no', 'not'))"


def without_mentions(text: str) -> str:
    """Build an expression that strips mentions and hashtags."""
    return rf"regexp_replace({text}, '[#@]\w+', ' ', 'g')"


def without_links(text: str) -> str:
    """Build an expression that strips links."""
    return rf"regexp_replace({text}, 'http[^\s\v]+', ' ', 'g')"


def without_markup(text: str) -> str:
    """Build an expression that strips markup with a greedy match."""
    return rf"regexp_replace({text}, '<[^\n\r\x85\x{{2028}}\x{{2029}}]*>', ' ', 'g')"


def without_repeats(text: str) -> str:
    """Build an expression that collapses runs to two, with one regex per character as DuckDB lacks backreferences."""
    word_chars = string.ascii_letters + string.digits + "_"
    return reduce(
        lambda expr, char: f"regexp_replace({expr}, '{char * 3}+', '{char * 2}', 'g')",
        word_chars,
        text,
    )


def clean_text(text: str) -> str:
    """Build an expression that applies the full cleaning pipeline."""
    return without_repeats(without_markup(without_links(without_mentions(text))))


def tokens(text: str) -> str:
    """Build an expression that splits text into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower(replace(coalesce({text}, ''), chr(304), 'i' || chr(775))), '\w+')"


def kept(token_list: str) -> str:
    """Build an expression that drops tokens in ``stop_list``. The query must select from ``STOP_LIST``."""
    return (
        f"list_filter({token_list}, lambda token: NOT list_contains(stop_list, token))"
    )


def words(text: str) -> str:
    """Build an expression that cleans and tokenises raw text, then drops stop words. Requires ``STOP_LIST``."""
    return kept(tokens(clean_text(text)))


def join_tokens(token_list: str) -> str:
    """Build an expression that joins tokens with spaces."""
    return f"coalesce(array_to_string({token_list}, ' '), '')"


def binary_label(text: str) -> str:
    """Build an expression that parses text as a 0 or 1 label, or null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({text}, ' *[01](\\.0)? *') THEN contains({text}, '1')::INTEGER END)::DOUBLE"


def text_vectors(table: str, column: str, vocabulary: str = "word_vectors") -> str:
    """Build CTEs ending in ``vectors(text, features)``. Null text is treated as an empty string."""
    mean_exprs = ", ".join(
        f"coalesce(sum(vec[{dim}]::DOUBLE), 0) / count(*)" for dim in range(1, 26)
    )
    return f"""
    texts AS (SELECT DISTINCT coalesce({column}, '') AS text FROM {table}),
    occurrences AS (SELECT text, unnest({words("text")}) AS word FROM texts, {STOP_LIST}),
    vectors AS (
        SELECT text, [{mean_exprs}] AS features
        FROM texts LEFT JOIN occurrences USING (text) LEFT JOIN {vocabulary} USING (word)
        GROUP BY text
    )"""


def linear_scores(table: str, column: str, vocabulary: str = "word_vectors") -> str:
    """Build CTEs ending in ``margins(text, model_name, margin, prediction)`` for the linear models."""
    return f"""{text_vectors(table, column, vocabulary)},
    margins AS (
        SELECT text, model_name, intercept + list_dot_product(weights, features) AS margin,
               (margin > CASE model_name WHEN 'svc' THEN 0.6::DOUBLE ELSE 0 END)::INTEGER::DOUBLE AS prediction
        FROM vectors, linear_models
        WHERE model_name IN ('logreg', 'svc')
    )"""


def scored_texts(table: str, column: str, vocabulary: str = "word_vectors") -> str:
    """Build CTEs ending in ``scored(text, model_name, score, prediction)`` for all models."""
    return f"""RECURSIVE {linear_scores(table, column, vocabulary)},
    descent AS (
        SELECT text, tree_no, node_no FROM vectors, forest_nodes WHERE node_no = 0
        UNION ALL
        SELECT text, tree_no, CASE WHEN features[feature_no + 1] <= split_value THEN left_no ELSE right_no END
        FROM descent JOIN forest_nodes USING (tree_no, node_no) JOIN vectors USING (text)
        WHERE feature_no >= 0
    ),
    scored AS (
        SELECT text, 'randforest' AS model_name, avg(positives / (negatives + positives)) AS score,
               (score > 0.5)::INTEGER::DOUBLE AS prediction
        FROM descent JOIN forest_nodes USING (tree_no, node_no)
        WHERE feature_no < 0
        GROUP BY text
        UNION ALL
        SELECT * FROM margins
    )"""


def utc(timestamp: str) -> str:
    """Build an expression that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"
