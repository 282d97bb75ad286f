"""Tests for streaming across micro-batches, including stops, crashes and model updates. All posts are synthetic."""

import time
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from moodmill.plans import streams_sql
from moodmill.sources.tables import read_table
from moodmill.streaming import monitors
from moodmill.streaming.running_table import AggregateSpec, RunningAggregateTable
from tests.comparing import bag

TOTALS = AggregateSpec("key bigint, amount bigint", ["key"], {"amount": F.sum})

MONITORS = {
    "minutes": (
        "stream_lines",
        monitors.track_minute_sentiment,
        streams_sql.MINUTE_SENTIMENT_SQL,
    ),
    "hashtags": (
        "stream_lines",
        monitors.track_hashtag_sentiment,
        streams_sql.HASHTAG_SENTIMENT_SQL,
    ),
    "texts": (
        "stream_lines",
        monitors.track_text_predictions,
        streams_sql.TEXT_PREDICTIONS_SQL,
    ),
    "unknown_words": (
        "stream_lines",
        lambda feed, scorer, *args: monitors.track_unknown_words(
            feed, scorer.stop_words, scorer.vectors, *args
        ),
        streams_sql.UNKNOWN_WORD_RATE_SQL,
    ),
    "hand_labels": (
        "hand_labels",
        lambda feed, scorer, *args: monitors.track_hand_label_metrics(feed, *args),
        streams_sql.DAILY_METRICS_SQL,
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_file_atomically(folder, name, content):
    (folder / f".{name}").write_text(content)
    (folder / f".{name}").rename(folder / name)


def test_upsert_stores_one_row_per_key_for_small_table(spark, tmp_path):
    table = RunningAggregateTable(spark, str(tmp_path), TOTALS)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3):
        table.upsert(
            spark.range(batch_id + 1).selectExpr("id AS key", "1L AS amount"), batch_id
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "batches-0-2",
        "batches-0-3",
    ]
    assert sorted(spark.read.parquet(f"{tmp_path}/batches-0-3").collect()) == [
        (0, 4),
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_upsert_does_not_rewrite_large_table_on_every_batch(spark, tmp_path):
    for batch_id in range(8):
        key_expr = f"if(id = 1, 0, xxhash64(id, {batch_id})) AS key"
        batch_df = spark.range(1, 1000, numPartitions=1).selectExpr(
            key_expr, "1L AS amount"
        )
        table = RunningAggregateTable(spark, str(tmp_path), TOTALS, rewrite_bytes=0)
        table.upsert(batch_df, batch_id)
    assert len(list(tmp_path.iterdir())) == 8, "parts of earlier runs are never removed"
    assert len(list(tmp_path.glob("batches-0-*"))) <= 3
    assert bag(table.read().select("amount")) == {(8,): 1, (1,): 8 * 998}
