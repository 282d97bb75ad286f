"""Preprocess streaming posts with the same expressions used in training."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from moodmill.functions.text import clean, drop_stop_words, tokenize
from moodmill.streaming.runner import Schedule, run, start

# Streaming posts are unlabelled. This placeholder gives them the same schema as a labelled dataset.
PLACEHOLDER_LABEL = 1.0


def prepare_posts(posts_df: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Rename ``line_text`` to ``original_text`` and add ``clean_text``, ``words`` and a placeholder ``label``."""
    return (
        posts_df.withColumnRenamed("line_text", "original_text")
        .withColumn("clean_text", clean(col("original_text")))
        .withColumn("words", drop_stop_words(tokenize(col("clean_text")), stop_words))
        .withColumn("label", lit(PLACEHOLDER_LABEL))
    )


def append_prepared_posts(
    feed: DataFrame, stop_words: Sequence[str], output: str, schedule: Schedule
) -> DataFrame:
    """Preprocess incoming posts, append them exactly once to the Parquet table at ``output`` and return the table."""
    prepared_df = prepare_posts(feed, stop_words)
    writer = prepared_df.writeStream.format("parquet").option("path", output)
    run(partial(start, writer, f"{output}/_progress"), schedule)
    return feed.sparkSession.read.schema(prepared_df.schema).parquet(output)
