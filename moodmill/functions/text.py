"""Text cleaning and tokenisation for posts and reviews.

Character classes are ASCII, so accented letters split words and other scripts yield no tokens.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    transform,
    when,
)

# Cleaning and tokenisation patterns. Changing them invalidates saved word vectors.
MENTION_OR_HASHTAG_PATTERN = r"[#@]\w+"
URL_PATTERN = r"http\S+"
GREEDY_MARKUP_PATTERN = r"<.*>"
REPEATED_CHARS_PATTERN = r"(\w)\1\1+"
TOKEN_PATTERN = r"\w+"

# These stop words are retained because they reverse a text's sentiment.
NEGATIONS = ("against", "no", "not")

SINGLE_TAG_PATTERN = r"<[^>]*>"

# Anchored prefixes that capture everything before a line's first "<" and the text's next "<", respectively.
LINE_UP_TO_BRACKET_PATTERN = r"(?m)^([^<\n\r\x85\u2028\u2029]*+)"
REST_UP_TO_BRACKET_PATTERN = r"\G([^<]*+)"

ASCII_WHITESPACE = " \t\n\x0b\f\r"


def strip_mentions_hashtags(text: Column) -> Column:
    """Replace each mention and hashtag with a space."""
    return regexp_replace(text, MENTION_OR_HASHTAG_PATTERN, " ")


def strip_links(text: Column) -> Column:
    """Replace each URL (lowercase ``http`` up to the next whitespace) with a space."""
    return regexp_replace(text, URL_PATTERN, " ")


def strip_markup(text: Column, greedy: bool = True) -> Column:
    """Replace markup with a space.

    Greedy mode matches from a line's first ``<`` to its last ``>``, including text between
    tags. Otherwise each tag is replaced separately, even if it spans lines.

    If one ``<`` is unclosed, so are all later ones. Anchoring the pattern avoids retrying at each of
    them, which would take quadratic time on text with many brackets.
    """
    pattern = (
        LINE_UP_TO_BRACKET_PATTERN + GREEDY_MARKUP_PATTERN
        if greedy
        else REST_UP_TO_BRACKET_PATTERN + SINGLE_TAG_PATTERN
    )
    return regexp_replace(text, pattern, "$1 ")


def collapse_repeats(text: Column) -> Column:
    """Collapse runs of three or more identical word characters to two: ``soooo`` becomes ``soo``."""
    return regexp_replace(text, REPEATED_CHARS_PATTERN, "$1$1")


CLEANING_STEPS = {
    "mentions": strip_mentions_hashtags,
    "links": strip_links,
    "markup": strip_markup,
    "repeats": collapse_repeats,
}


def clean(text: Column) -> Column:
    """Apply all cleaning steps in order, preserving case, whitespace and nulls.

    Most posts have neither links nor markup, so cheap substring checks are used to skip those
    regexes. This is safe because no cleaning step can introduce a link or markup.
    """
    stripped = strip_mentions_hashtags(text)
    return collapse_repeats(
        when(
            text.contains("http") | text.contains("<"),
            strip_markup(strip_links(stripped)),
        )
        .when(text.contains("@") | text.contains("#"), stripped)
        .otherwise(text)
    )


def tokenize(text: Column) -> Column:
    """Split text into lowercase tokens, in order. Null input yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)


def is_stop_word(token: Column, stop_words: Iterable[str]) -> Column:
    """Check whether a token is a stop word, excluding negations. Entries such as ``don't`` never match a token."""
    stop_word_set = {word.lower() for word in stop_words}.difference(NEGATIONS)
    return token.isin(
        sorted(
            word
            for word in stop_word_set
            if re.fullmatch(TOKEN_PATTERN, word, re.ASCII)
        )
    )


def drop_stop_words(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Remove stop words other than negations, preserving token order and duplicates."""
    return F.filter(tokens, lambda token: ~is_stop_word(token, stop_words))


def words(text: Column, stop_words: Iterable[str]) -> Column:
    """Preprocess raw text for the models: clean, tokenise and remove stop words."""
    return drop_stop_words(tokenize(clean(text)), stop_words)


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a pattern in the text. Null input yields zero."""
    return coalesce(regexp_count(text, lit(pattern)), lit(0))


def extract_prefixed_names(text: Column, prefix: str) -> Column:
    """Extract the distinct lowercased names following ``prefix``: ``@`` for handles, ``#`` for hashtags."""
    names = regexp_extract_all(text, lit(rf"{re.escape(prefix)}(\w+)"), 1)
    return array_distinct(transform(names, lambda name: lower(name)))


def first_line(text: Column) -> Column:
    """Return the text before the first CR or LF."""
    return substring_index(substring_index(text, "\n", 1), "\r", 1)


def trim_whitespace(text: Column) -> Column:
    """Strip all leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def truncate_text(text: Column, width: int) -> Column:
    """Truncate text to ``width`` characters for display, ending with an ellipsis if shortened."""
    truncated = concat(substring(text, 1, width - 3), lit("..."))
    return when(length(text) > width, truncated).otherwise(text)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``collapse_repeats(text)`` as a SQL function. Spark inlines it, so no Python UDF is involved."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION collapse_repeats(text STRING) RETURNS STRING "
        f"RETURN regexp_replace(text, r'{REPEATED_CHARS_PATTERN}', '$1$1')"
    )
