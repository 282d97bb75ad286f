"""Tests for reading raw corpora and labelled datasets from externally written files. All texts are synthetic."""

import csv
import random
from collections import Counter

import pandas as pd
import pytest
from moodmill.runtime import session_settings
from moodmill.sources import corpora
from moodmill.sources.corpora import (
    read_review_tree,
    read_sentence_files,
    read_tweet_files,
)
from tests.comparing import bag


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_tweets_from_latin1_csv(spark, tmp_path, line_end):
    rows = [
        (1, 0, " café £ "),
        (2, None, 'a "b", c\\'),
        (3, 4, "two\nlines"),
        (4, 1, "NULL"),
        (5, 1, None),
    ]
    with open(tmp_path / "tweets.csv", "w", encoding="latin-1", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("ItemID", "Sentiment", "SentimentText"), *rows]
        )
    assert set(bag(read_tweet_files(spark, str(tmp_path / "tweets.csv")))) == set(rows)


def write_tweets(path, texts, line_end, quoting=csv.QUOTE_MINIMAL):
    rows = [(i, i % 2, text) for i, text in enumerate(texts)]
    with open(path, "w", encoding="latin-1", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=quoting)
        writer.writerows([("ItemID", "Sentiment", "SentimentText"), *rows])
        file.write(f"-1,0,bare\rreturn{line_end}")
    return Counter([*rows, (-1, 0, "bare\rreturn")])


def test_rejects_reordered_csv_columns(spark, tmp_path):
    (tmp_path / "tweets.csv").write_text("Sentiment,ItemID,SentimentText\n1,7,hello\n")
    with pytest.raises(Exception, match="(?s)header does not conform|FAILED_READ_FILE"):
        read_tweet_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("listing", ["_list_mounted", "_list_remote"])
def test_reads_reviews_from_paginated_directory_listing(
    spark, tmp_path, monkeypatch, listing
):
    monkeypatch.setattr(corpora, "NAMES_PER_PAGE", 4)
    monkeypatch.setattr(corpora, "_list_mounted", getattr(corpora, listing))
    (tmp_path / "test/pos/deeper").mkdir(parents=True)
    files = {f"test/pos/{i}.txt": "x" * i for i in range(10)}
    for path, content in files.items():
        (tmp_path / path).write_text(content)
    assert bag(read_review_tree(spark, str(tmp_path))) == Counter(files.items())


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("".join(f"line {i}\n" for i in range(3000)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = read_sentence_files(
            spark, {"site": str(tmp_path / "lines.txt")}
        ).collect()
    expected = [(i, f"line {i}") for i in range(3000)]
    assert sorted((line.line_id, line.line_text) for line in lines) == expected


def test_numbered_lines_keep_their_ids(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("17\tNice.\t1\n4\t\n")
    lines_df = read_sentence_files(spark, {"site": str(tmp_path)}, numbered=True)
    assert set(bag(lines_df)) == {(17, "site", "Nice.\t1"), (4, "site", "")}
