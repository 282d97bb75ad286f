"""Word counts and vocabulary statistics for tokenized texts (DataFrames with a ``words`` column).

Counts are partially aggregated before the shuffle, so even a frequent word produces only one row per task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    try_divide,
    when,
)

from moodmill.models.word_vectors import MIN_COUNT, WordVectors
from moodmill.operators.features import with_unknown_words
from moodmill.operators.partitioning import sketch_shard

HLL_BITS = 14
SKETCH_WORDS_PER_HEAVY_WORD = 40


def word_occurrences(df: DataFrame, words: Column, *extra_cols: str) -> DataFrame:
    """Explode ``words`` into one row per ``word``, with its ``position`` and ``extra_cols``.

    Uses an outer explode because Spark adds an empty-array filter to an inner one, tokenizing each text twice.
    """
    return df.select(
        *extra_cols, posexplode_outer(words).alias("position", "word")
    ).filter("word IS NOT NULL")


def word_counts(df: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``word``."""
    return (
        word_occurrences(df, col("words"))
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
    )


def vocabulary(df: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return words seen at least ``min_count`` times, with their ``occurrences`` and document frequency (``texts``).

    Each text's distinct words are appended to its words before exploding, so neither count needs a row ID.
    """
    lengths_df = df.select("words", size("words").alias("length"))
    words_df = word_occurrences(
        lengths_df, concat("words", array_distinct("words")), "length"
    )
    counts_df = words_df.groupBy("word").agg(
        count_if(col("position") < col("length")).alias("occurrences"),
        count_if(col("position") >= col("length")).alias("texts"),
    )
    return counts_df.filter(col("occurrences") >= min_count)


def vocabulary_changes(
    df: DataFrame, vectors: WordVectors, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the words that would be added or dropped by retraining the word vectors on ``df``."""
    saved_df = vectors.table.select("word", lit(True).alias("saved"))
    joined_df = (
        word_counts(df)
        .join(saved_df, "word", "full")
        .fillna({"occurrences": 0, "saved": False})
    )
    return joined_df.filter(col("saved") != (col("occurrences") >= min_count)).select(
        "word",
        "occurrences",
        when(col("saved"), "dropped").otherwise("added").alias("effect"),
    )


def coverage(df: DataFrame, group_col: str, vectors: WordVectors) -> DataFrame:
    """Compute vocabulary coverage per group, including the number of texts with no in-vocabulary words."""
    unknown_df = with_unknown_words(df.select(group_col, "words"), vectors)
    lengths_df = unknown_df.select(
        group_col,
        "unknown",
        size("words").alias("length"),
        size("unknown").alias("missing"),
    )
    words_df = lengths_df.select(
        group_col,
        "length",
        "missing",
        posexplode_outer("unknown").alias("position", "word"),
    )
    is_first_row = coalesce("position", lit(0)) == 0
    counts_df = words_df.groupBy(group_col).agg(
        count_if(is_first_row).alias("texts"),
        F.sum(when(is_first_row, col("length"))).alias("words"),
        count("word").alias("unknown_words"),
        count_distinct("word").alias("distinct_unknown"),
        count_if(is_first_row & (col("length") == col("missing"))).alias("blind_texts"),
    )
    return counts_df.withColumn(
        "coverage", try_divide(col("words") - col("unknown_words"), "words")
    )


def estimate_vocabulary_sizes(
    df: DataFrame, origins: Sequence[str], total_label: str
) -> DataFrame:
    """Compute exact word counts and approximate vocabulary sizes per ``origin`` and overall.

    Builds a 16 kB HyperLogLog sketch per origin in one scan, with about 1% error. No words are shuffled.
    """
    sketches_df = (
        word_occurrences(df, col("words"), "origin")
        .groupBy("origin", sketch_shard().alias("shard"))
        .agg(
            count("*").alias("words"), hll_sketch_agg("word", HLL_BITS).alias("sketch")
        )
    )
    origin_filters = {name: col("origin") == name for name in origins} | {
        total_label: lit(True)
    }
    size_exprs = [
        struct(
            lit(name).alias("origin"),
            coalesce(F.sum(when(condition, col("words"))), lit(0)).alias("words"),
            hll_sketch_estimate(hll_union_agg(when(condition, col("sketch")))).alias(
                "distinct_words"
            ),
        )
        for name, condition in origin_filters.items()
    ]
    return sketches_df.agg(array(*size_exprs).alias("sizes")).select(inline("sizes"))


def frequent_unknown_words(
    df: DataFrame, vectors: WordVectors, min_share: float = 1 / 200
) -> DataFrame:
    """Find out-of-vocabulary (OOV) words that account for at least ``min_share`` of all OOV occurrences.

    Uses fixed-size frequent-item sketches to avoid shuffling the long tail of typos. The error in a word's
    share is less than 10% of ``min_share``, and words below 80% of ``min_share`` are never reported.
    """
    max_items = math.ceil(SKETCH_WORDS_PER_HEAVY_WORD / min_share)
    unknown_df = word_occurrences(
        with_unknown_words(df.select("words"), vectors), col("unknown")
    )
    shards_df = unknown_df.groupBy(sketch_shard().alias("shard")).agg(
        count("*").alias("seen"),
        expr(f"approx_top_k(word, {max_items}, {2 * max_items})").alias("heavy"),
    )
    items_df = shards_df.withColumn(
        "total", F.sum("seen").over(Window.partitionBy())
    ).select("total", inline("heavy"))
    counts_df = items_df.groupBy(col("item").alias("word"), "total").agg(
        F.sum("count").alias("occurrences")
    )
    return counts_df.filter(col("occurrences") >= 0.9 * min_share * col("total")).drop(
        "total"
    )
