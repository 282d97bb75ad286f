"""Streaming jobs that incrementally update aggregate tables.

Each function runs its query on a schedule and returns the table. The table and the query's
checkpoint are both stored under ``output``, so calling it again with the same path resumes the query.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    max_by,
    size,
    try_divide,
)

from moodmill.functions.text import extract_prefixed_names
from moodmill.functions.times import HOUR, MINUTE, period_start, utc_date
from moodmill.models.word_vectors import WordVectors
from moodmill.operators.features import with_unknown_words, with_words
from moodmill.operators.inspection import with_valid_label
from moodmill.operators.logs import intact, sentiment_counts, with_positive_share
from moodmill.operators.metrics import OUTCOMES, confusion_counts, with_rates
from moodmill.operators.partitioning import repartition_if_small
from moodmill.operators.scoring import TextScorer
from moodmill.runtime import session_settings
from moodmill.streaming.runner import Schedule, run, start_batches
from moodmill.streaming.running_table import AggregateSpec, RunningAggregateTable

# Use RocksDB for state that may outgrow memory. Changelog checkpointing persists only each batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

MINUTE_SENTIMENT = AggregateSpec(
    "minute_start timestamp, posts bigint, positives bigint",
    keys=["minute_start"],
    merges={"posts": F.sum, "positives": F.sum},
    derive=with_positive_share,
)
HASHTAG_SENTIMENT = AggregateSpec(
    "hashtag string, positives bigint, negatives bigint",
    keys=["hashtag"],
    merges={"positives": F.sum, "negatives": F.sum},
)
UNKNOWN_WORD_RATE = AggregateSpec(
    "hour_start timestamp, posts bigint, words bigint, unknown_words bigint, blind_posts bigint",
    keys=["hour_start"],
    merges={
        "posts": F.sum,
        "words": F.sum,
        "unknown_words": F.sum,
        "blind_posts": F.sum,
    },
    derive=lambda df: df.withColumn(
        "unknown_share", try_divide("unknown_words", "words")
    ),
)
DAILY_METRICS = AggregateSpec(
    "model_name string, log_day date, tp bigint, fp bigint, fn bigint, tn bigint",
    keys=["model_name", "log_day"],
    merges=dict.fromkeys(OUTCOMES, F.sum),
    derive=with_rates,
)
TEXT_PREDICTIONS = AggregateSpec(
    "line_text string, prediction double, posts bigint, first_seen timestamp, last_seen timestamp",
    keys=["line_text"],
    merges={
        "prediction": lambda col_name: max_by(col_name, "last_seen"),
        "posts": F.sum,
        "first_seen": F.min,
        "last_seen": F.max,
    },
)


def track_minute_sentiment(
    feed: DataFrame, scorer: TextScorer, output: str, schedule: Schedule
) -> DataFrame:
    """Track the post count and positive share per minute of ``received_at``, using a single-model scorer."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        minute = period_start(col("received_at"), MINUTE).alias("minute_start")
        return sentiment_counts(
            _predict(repartition_if_small(batch_df), scorer), minute
        )

    return _track_aggregates(
        feed.select("received_at", "line_text"),
        aggregate_batch,
        MINUTE_SENTIMENT,
        output,
        schedule,
    )


def track_hashtag_sentiment(
    feed: DataFrame, scorer: TextScorer, output: str, schedule: Schedule
) -> DataFrame:
    """Count positive and negative posts per hashtag, using a single-model scorer. Posts without "#" are not scored."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        hashtag = explode(extract_prefixed_names(col("line_text"), "#")).alias(
            "hashtag"
        )
        counts_df = sentiment_counts(
            _predict(repartition_if_small(batch_df), scorer).select(
                hashtag, "prediction"
            ),
            "hashtag",
        )
        return counts_df.selectExpr(
            "hashtag", "positives", "posts - positives AS negatives"
        )

    tagged_df = feed.select("line_text").filter(col("line_text").contains("#"))
    return _track_aggregates(
        tagged_df, aggregate_batch, HASHTAG_SENTIMENT, output, schedule
    )


def track_unknown_words(
    feed: DataFrame,
    stop_words: Sequence[str],
    vectors: WordVectors,
    output: str,
    schedule: Schedule,
) -> DataFrame:
    """Count out-of-vocabulary words and posts with no known words per hour of ``received_at``."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        words_df = with_unknown_words(
            with_words(repartition_if_small(batch_df), "line_text", stop_words), vectors
        )
        return words_df.groupBy(
            period_start(col("received_at"), HOUR).alias("hour_start")
        ).agg(
            count("*").alias("posts"),
            F.sum(size("words")).alias("words"),
            F.sum(size("unknown")).alias("unknown_words"),
            count_if(size("unknown") == size("words")).alias("blind_posts"),
        )

    return _track_aggregates(
        feed.select("received_at", "line_text"),
        aggregate_batch,
        UNKNOWN_WORD_RATE,
        output,
        schedule,
    )


def track_hand_label_metrics(
    hand_labels_df: DataFrame, output: str, schedule: Schedule
) -> DataFrame:
    """Track confusion matrix counts and rates per model and UTC day of ``logged_at``, from streamed hand labels."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return confusion_counts(batch_df, ["model_name", "log_day"])

    valid_df = with_valid_label(intact(hand_labels_df), "hand_label").select(
        "model_name", utc_date(col("logged_at")).alias("log_day"), "prediction", "label"
    )
    return _track_aggregates(valid_df, aggregate_batch, DAILY_METRICS, output, schedule)


def track_text_predictions(
    feed: DataFrame, scorer: TextScorer, output: str, schedule: Schedule
) -> DataFrame:
    """Track the prediction, post count and first and last seen timestamps for each distinct text.

    A line may be redelivered at any time, so deduplication keeps all seen IDs, and only the IDs, in
    on-disk state. Posts are grouped by text before scoring, so a repeated text is scored once per batch.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        texts_df = batch_df.groupBy("line_text").agg(
            count("*").alias("posts"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        return _predict(texts_df, scorer)

    deduplicated_df = feed.select("line_id", "received_at", "line_text").dropDuplicates(
        ["line_id"]
    )
    with session_settings(feed.sparkSession, ROCKSDB_STATE_SETTINGS):
        return _track_aggregates(
            deduplicated_df, aggregate_batch, TEXT_PREDICTIONS, output, schedule
        )


def _predict(posts_df: DataFrame, scorer: TextScorer) -> DataFrame:
    if len(scorer.names) != 1:
        raise ValueError(f"a monitor follows one model, not {scorer.names}")
    return scorer.score(posts_df, "line_text").drop("model_name", "score")


def _track_aggregates(
    feed: DataFrame,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    spec: AggregateSpec,
    output: str,
    schedule: Schedule,
) -> DataFrame:
    table = RunningAggregateTable(feed.sparkSession, output, spec)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.covers(batch_id):
            # A replayed batch must still be evaluated so that the state store is updated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(aggregate_batch(batch_df), batch_id)

    run(partial(start_batches, feed, process_batch, f"{output}/_progress"), schedule)
    return table.read()
