"""Queries for vocabulary statistics, word vectors and classifier features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodmill.functions.labels import numeric_label
from moodmill.functions.text import clean, drop_stop_words, tokenize
from moodmill.jobs.training import prepare_texts_and_vectors
from moodmill.operators import neighbours, vocabulary
from moodmill.operators.features import with_features, with_words
from moodmill.operators.splitting import SET_NAMES, TEST, TRAIN
from moodmill.plans.inputs import (
    read_labelled_set,
    open_model_store,
    read_prepared_set,
    load_vectors,
)
from moodmill.sources.model_store import WORD_VECTORS
from moodmill.sources.tables import has_table, read_stop_words, read_table, read_texts

STREAM = "stream"
SENTIMENT_WORDS = (
    "good",
    "great",
    "happy",
    "awesome",
    "bad",
    "sad",
    "awful",
    "terrible",
)
NEIGHBOURS = 10


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words in the train set that meet the minimum count for a word vector."""
    return vocabulary.vocabulary(read_prepared_set(spark, data_dir, TRAIN))


def fit_word_vectors(
    spark: SparkSession, data_dir: str, model_root: str | None = None
) -> DataFrame:
    """Fit word vectors on the train set and save them. Fails if ``model_root`` already contains word vectors."""
    store = open_model_store(spark, model_root)
    store.require_absent([WORD_VECTORS])
    _, vectors = prepare_texts_and_vectors(
        read_labelled_set(spark, data_dir, TRAIN),
        read_stop_words(spark, data_dir),
        store,
    )
    return vectors.table.select("word", "occurrences", col("vec").cast("array<double>"))


def nearest_words(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = SENTIMENT_WORDS,
    count: int = NEIGHBOURS,
) -> DataFrame:
    """Find the nearest neighbours of sentiment words to sanity-check the pretrained vectors before use."""
    return neighbours.nearest_words(
        read_table(spark, data_dir, "large_word_vectors"), words, count
    )


def build_training_frame(
    spark: SparkSession, data_dir: str, model_root: str | None = None
) -> DataFrame:
    """Build features and numeric labels for the train set.

    Uses the word vectors in ``data_dir`` if present. Otherwise falls back to those under ``model_root``,
    fitting and saving them first if needed.
    """
    if has_table(spark, data_dir, WORD_VECTORS):
        df = read_prepared_set(spark, data_dir, TRAIN)
        vectors = load_vectors(spark, data_dir)
    else:
        train_df = read_labelled_set(spark, data_dir, TRAIN)
        stop_words = read_stop_words(spark, data_dir)
        df, vectors = prepare_texts_and_vectors(
            train_df, stop_words, open_model_store(spark, model_root)
        )
    return with_features(df, vectors).select(
        "row_id", "features", numeric_label(col("sentiment")).alias("label")
    )


def build_scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cleaned text, features and numeric labels for the test set. Fails without saved word vectors."""
    test_df = (
        read_labelled_set(spark, data_dir, TEST)
        .withColumn("clean_text", clean(col("raw_text")))
        .withColumn(
            "words",
            drop_stop_words(
                tokenize(col("clean_text")), read_stop_words(spark, data_dir)
            ),
        )
    )
    return with_features(test_df, load_vectors(spark, data_dir)).select(
        "row_id",
        "clean_text",
        "features",
        numeric_label(col("sentiment")).alias("label"),
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved word vectors' vocabulary coverage of the train, test and stream texts."""
    return vocabulary.coverage(
        _texts_by_origin(spark, data_dir, *SET_NAMES),
        "origin",
        load_vectors(spark, data_dir),
    )


def stale_vocabulary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that would be added or dropped by retraining the word vectors on the train set."""
    return vocabulary.vocabulary_changes(
        read_prepared_set(spark, data_dir, TRAIN), load_vectors(spark, data_dir)
    )


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words in the train and stream texts, to size the word vector job."""
    return vocabulary.estimate_vocabulary_sizes(
        _texts_by_origin(spark, data_dir, TRAIN), [TRAIN, STREAM], "both"
    )


def frequent_unknown_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of the stream's most frequent out-of-vocabulary words, such as new slang."""
    stream_df = with_words(
        read_texts(spark, data_dir, "stream_lines"),
        "line_text",
        read_stop_words(spark, data_dir),
    )
    return vocabulary.frequent_unknown_words(stream_df, load_vectors(spark, data_dir))


def _texts_by_origin(spark: SparkSession, data_dir: str, *set_names: str) -> DataFrame:
    """Union and tokenize the named sets and the stream texts, tagging each row with its ``origin``."""
    labelled_df = read_texts(spark, data_dir, "labelled_texts").filter(
        col("set_name").isin(*set_names)
    )
    stream_df = read_texts(spark, data_dir, "stream_lines").select(
        lit(STREAM), "line_text"
    )
    texts_df = labelled_df.select(col("set_name").alias("origin"), "raw_text").union(
        stream_df
    )
    return with_words(texts_df, "raw_text", read_stop_words(spark, data_dir))
