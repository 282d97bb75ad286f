"""Text preprocessing queries for the individual steps and the full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from moodmill.functions import text
from moodmill.operators.cleaning_losses import cleaning_losses
from moodmill.sources.tables import read_stop_words, read_table, read_texts


def strip_mentions_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and count the mentions and hashtags in each tweet."""
    tweet_col = col("sentiment_text")
    return read_table(spark, data_dir, "tweets").select(
        "item_id",
        text.strip_mentions_hashtags(tweet_col).alias("stripped_text"),
        text.count_matches(tweet_col, r"@\w").alias("mentions"),
        text.count_matches(tweet_col, r"#\w").alias("hashtags"),
    )


def strip_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip and count the links in each tweet."""
    tweet_col = col("sentiment_text")
    return read_table(spark, data_dir, "tweets").select(
        "item_id",
        text.strip_links(tweet_col).alias("stripped_text"),
        text.count_matches(tweet_col, text.URL_PATTERN).alias("links"),
    )


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup from each review in two ways: greedily, as in training, and tag by tag."""
    review_col = col("file_text")
    return read_texts(spark, data_dir, "movie_reviews").select(
        "file_path",
        text.strip_markup(review_col).alias("greedy_text"),
        text.strip_markup(review_col, greedy=False).alias("tagwise_text"),
    )


def collapse_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated characters in each tweet using the registered SQL function."""
    text.register_sql_functions(spark)
    tweets_df = read_table(spark, data_dir, "tweets")
    return tweets_df.selectExpr(
        "item_id", "collapse_repeats(sentiment_text) AS collapsed_text"
    )


def clean_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the full cleaning pipeline to the labelled texts."""
    cleaned_col = text.clean(col("raw_text")).alias("clean_text")
    return read_texts(spark, data_dir, "labelled_texts").select("row_id", cleaned_col)


def tokenize_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw tweet into lowercase tokens."""
    tokenized_df = read_table(spark, data_dir, "tweets").withColumn(
        "tokens", text.tokenize(col("sentiment_text"))
    )
    return tokenized_df.selectExpr(
        "item_id", "array_join(tokens, ' ') AS tokens", "size(tokens) AS token_count"
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each raw review and remove stop words, preserving negations."""
    return (
        read_texts(spark, data_dir, "movie_reviews")
        .withColumn("tokens", text.tokenize(col("file_text")))
        .withColumn(
            "kept",
            text.drop_stop_words(col("tokens"), read_stop_words(spark, data_dir)),
        )
        .select(
            "file_path",
            array_join("kept", " ").alias("kept_words"),
            size("kept").alias("kept_count"),
            (size("tokens") - size("kept")).alias("dropped_count"),
        )
    )


def prepare_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenise each labelled text and remove stop words, as in training and scoring."""
    filtered_tokens = text.drop_stop_words(
        col("tokens"), read_stop_words(spark, data_dir)
    )
    return (
        clean_texts(spark, data_dir)
        .withColumn("tokens", text.tokenize(col("clean_text")))
        .select(
            "row_id",
            "clean_text",
            array_join("tokens", " ").alias("tokens"),
            array_join(filtered_tokens, " ").alias("kept_words"),
        )
    )


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens and empty texts per set after each preprocessing step to show how much the step removes."""
    labelled_df = read_texts(spark, data_dir, "labelled_texts")
    return cleaning_losses(
        labelled_df, "set_name", "raw_text", read_stop_words(spark, data_dir)
    )
