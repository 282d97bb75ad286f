"""Tests for physical plan properties that affect performance at scale."""

import contextlib
import io
import re

import pytest
from moodmill.operators.splitting import stable_split, stratified_split
from moodmill.plans import datasets, features, holdout, logs, scoring, text
from moodmill.sources.tables import read_table


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def find_operators(plan: str, name: str) -> list[str]:
    """Return the details section of each operator with the given name in a formatted plan."""
    return re.findall(
        rf"^\(\d+\) {name}\b.*?(?:\n\n|\Z)", plan, re.DOTALL | re.MULTILINE
    )


def test_scoring_uses_single_python_udf_without_shuffle(spark, tiny_dir, scorer):
    plan = get_query_plan(
        scorer.score(read_table(spark, tiny_dir, "tweets"), "sentiment_text").select(
            "prediction"
        )
    )
    assert len(find_operators(plan, "ArrowEvalPython")) == 1
    assert not find_operators(plan, "Exchange")
    assert "ReadSchema: struct<sentiment_text:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        text.prepare_texts,
        text.cleaning_loss_report,
        features.build_vocabulary,
        features.build_scoring_frame,
        features.vocabulary_coverage,
        features.stale_vocabulary_check,
        features.vocabulary_size_approx,
        features.frequent_unknown_words_approx,
        scoring.score_logreg,
        scoring.evaluate_saved_models,
        scoring.svc_threshold_sweep,
        scoring.worst_errors,
        scoring.words_behind_sentiment,
        logs.rescore_hand_labels,
    ],
)
def test_each_text_is_cleaned_once(spark, tiny_dir, query):
    plan = get_query_plan(query(spark, tiny_dir))
    text_scans = [
        scan for scan in find_operators(plan, "Scan parquet") if "_text:" in scan
    ]
    assert plan.count(r"http\S+") == len(text_scans)


def test_evaluate_by_text_trait_tokenises_once(spark, tiny_dir):
    assert (
        get_query_plan(scoring.evaluate_by_text_trait(spark, tiny_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_text_filter_is_pushed_down(spark, tiny_dir):
    assert "EqualTo(sentiment_text,hello)" in get_query_plan(
        datasets.find_tweets_by_text(spark, tiny_dir, "hello")
    )


def test_preview_row_id_filter_is_pushed_down(spark, tiny_dir):
    assert "LessThanOrEqual(row_id," in get_query_plan(
        datasets.preview_labelled_sets(spark, tiny_dir)
    )


def test_splits_do_not_shuffle(spark, tiny_dir):
    tweets_df = read_table(spark, tiny_dir, "tweets")
    for split_df in (
        stratified_split(tweets_df, "sentiment", "item_id", 0.2),
        stable_split(tweets_df, "item_id", 0.2),
    ):
        assert not find_operators(get_query_plan(split_df), "Exchange")


@pytest.mark.parametrize(
    "query",
    [datasets.preview_labelled_sets, scoring.worst_errors, features.nearest_words],
)
def test_top_n_applies_partial_limit_before_shuffle(spark, tiny_dir, query):
    assert any(
        "Partial" in limit
        for limit in find_operators(
            get_query_plan(query(spark, tiny_dir)), "WindowGroupLimit"
        )
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (holdout.threshold_metrics, "score"),
        (holdout.area_under_roc, "score"),
        (datasets.shuffle_and_index, "raw_text"),
    ],
)
def test_ordered_windows_are_partitioned_by_range(spark, tiny_dir, query, column):
    windows = [
        window
        for window in find_operators(get_query_plan(query(spark, tiny_dir)), "Window")
        if f"{column}#" in window
    ]
    assert windows
    assert all(
        re.search(r"windowspecdefinition\([^)]*(_section|range)#\w+,", window)
        for window in windows
    )
