"""Tests for text, label, time and random sampling expressions. All texts are synthetic."""

import re
import time
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace

from moodmill.functions import draws, labels, text
from moodmill.sources.tables import english_stop_words


def evaluate(spark, expression, values, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in input_df.select(expression(F.col("value"))).collect()]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_text_cleaning(spark):
    cases = {
        "hi @bob #fun x": "hi     x",
        "see http://a.b/c?d now": "see   now",
        "HTTP://a.b www.c http": "HTTP://a.b ww.c http",
        "http://a#b/c": "  /c",
        "p <b>hi</b> q": "p   q",
        "<b\n>x": "<b\n>x",
        "soooo coool": "soo cool",
        "aaa aaaaa": "aa aa",
        "1000 OOoo !!!": "100 OOoo !!!",
        "": "",
        None: None,
    }
    assert_expression_results(spark, text.clean, cases)


def test_non_greedy_strip_markup_removes_individual_tags(spark):
    cases = {"p <b>hi</b> q": "p  hi  q", "<b\n>x <": " x <"}
    assert_expression_results(
        spark, lambda col: text.strip_markup(col, greedy=False), cases
    )


@pytest.mark.parametrize("greedy", [True, False])
def test_strip_markup_handles_unclosed_brackets_in_linear_time(spark, greedy):
    pathological_text = "<b> x" + "<3" * 500_000
    start_time = time.monotonic()
    assert evaluate(
        spark, lambda col: text.strip_markup(col, greedy), [pathological_text]
    ) == ["  x" + "<3" * 500_000]
    assert time.monotonic() - start_time < 60


def test_tokenization(spark):
    cases = {
        "café Привет": ["caf"],
        "NOT against No": ["not", "against", "no"],
        "don't": [],
        "isn't": ["isn"],
        "a &amp; b": ["amp", "b"],
        "good the good": ["good", "good"],
        "": [],
        None: [],
    }
    assert_expression_results(
        spark, lambda col: text.words(col, english_stop_words()), cases
    )


@pytest.mark.parametrize(
    ("stop_words", "kept"),
    [([], ["the", "it", "s"]), (["THE", "it's", "a') --"], ["it", "s"])],
)
def test_tokenization_accepts_custom_stop_words(spark, stop_words, kept):
    assert_expression_results(
        spark, lambda col: text.words(col, stop_words), {"The it's": kept}
    )


TEXT_FRAGMENTS = [
    *"aAb_1 \t\n\r\x0b\x85\u2028<>#@'éİ\u212a",
    "http",
    "aaa",
    "the",
    "not",
]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=50,
        max_size=50,
    )
)
def test_tokenization_matches_python_reference(spark, texts):
    def tokenize_in_python(raw_text):
        for pattern in (r"[#@]\w+", r"http\S+", "<[^\n\r\x85\u2028\u2029]*>"):
            raw_text = re.sub(pattern, " ", raw_text, flags=re.ASCII)
        raw_text = re.sub(r"(\w)\1\1+", r"\1\1", raw_text, flags=re.ASCII)
        return [
            token
            for token in re.findall(r"\w+", raw_text.lower(), re.ASCII)
            if token not in ("the", "a")
        ]

    assert evaluate(
        spark, lambda col: text.words(col, ["the", "a", "not"]), texts
    ) == list(map(tokenize_in_python, texts))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("<>a$\\\n\r\x85\u2028\u2029", max_size=12), min_size=100, max_size=100
    )
)
def test_strip_markup_matches_unanchored_regex(spark, texts):
    for greedy, pattern in (
        (True, text.GREEDY_MARKUP_PATTERN),
        (False, text.SINGLE_TAG_PATTERN),
    ):
        anchored_results = evaluate(
            spark, partial(text.strip_markup, greedy=greedy), texts
        )
        assert anchored_results == evaluate(
            spark, partial(regexp_replace, pattern=pattern, replacement=" "), texts
        )


def test_collapse_repeats_is_callable_from_sql(spark):
    text.register_sql_functions(spark)
    assert tuple(
        spark.sql("SELECT collapse_repeats('soooo'), collapse_repeats(NULL)").first()
    ) == ("soo", None)


def test_binary_labels(spark):
    cases = {
        "0": 0.0,
        " 1.0 ": 1.0,
        "0.0": 0.0,
        "1.00": None,
        "\t1": None,
        "2": None,
        "": None,
        None: None,
    }
    assert_expression_results(spark, labels.binary_label, cases)


def test_numeric_labels(spark):
    cases = {
        " 4": 4.0,
        "-.5": -0.5,
        "1.": 1.0,
        "1d": None,
        "NaN": None,
        "1\n": None,
        "positive": None,
        None: None,
    }
    assert_expression_results(spark, labels.numeric_label, cases)


def test_random_fractions_are_uniform_and_uncorrelated_across_salts(spark):
    fractions_df = spark.range(20_000).select(
        *(draws.random_fraction(salt, 1, "id").alias(salt) for salt in "ab")
    )
    mean, correlation, min_value, max_value = fractions_df.selectExpr(
        "avg(a)", "corr(a, b)", "min(a)", "max(a)"
    ).first()
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
    assert 0 < min_value < max_value < 1
