"""Queries for inspecting, splitting, shuffling and exporting labelled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.functions.draws import DEFAULT_SEED
from moodmill.functions.labels import is_binary
from moodmill.jobs.datasets import quarantine_faulty_rows
from moodmill.operators import inspection, splitting
from moodmill.operators.corpora import TWEET_TEST_SHARE, class_balance
from moodmill.plans.inputs import read_corpora
from moodmill.runtime import scratch_folder
from moodmill.sources.labelled_sets import read_labelled_sets, write_labelled_sets
from moodmill.sources.tables import read_table

PROFILED_TABLES = ("tweets", "movie_reviews", "review_lines", "labelled_texts")


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and per-column non-null counts for the corpora and labelled sets."""
    return inspection.profile(
        {table: read_table(spark, data_dir, table) for table in PROFILED_TABLES}
    )


def corpus_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the negative and positive examples that each corpus contributes to the merged dataset."""
    return class_balance(read_corpora(spark, data_dir).examples())


def preview_labelled_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of each labelled set, with long texts truncated."""
    return inspection.preview(read_table(spark, data_dir, "labelled_texts"))


def find_tweets_by_text(
    spark: SparkSession, data_dir: str, text: str = "good morning everyone!"
) -> DataFrame:
    """Find tweets that exactly match ``text`` so their labels can be checked."""
    return inspection.find_text(
        read_table(spark, data_dir, "tweets"), "sentiment_text", text
    )


def validate_labelled_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that would break training and return each row's parsed label and validation status."""
    return quarantine_faulty_rows(
        read_table(spark, data_dir, "labelled_texts"),
        scratch_folder(spark, "validated"),
    )


def labelled_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the train and test sets to CSV and reload them with the reader used for training."""
    export_dir = scratch_folder(spark, "exported-sets")
    write_labelled_sets(read_table(spark, data_dir, "labelled_texts"), export_dir)
    return read_labelled_sets(spark, export_dir)


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return an exact 80/20 train/test split of the labelled tweets, stratified by label."""
    return splitting.stratified_split(
        _labelled_tweets(spark, data_dir),
        "sentiment",
        "item_id",
        TWEET_TEST_SHARE,
        seed,
    )


def stratified_split_approx(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return an approximate 80/20 train/test split of the labelled tweets that is stable as tweets are added."""
    return splitting.stable_split(
        _labelled_tweets(spark, data_dir), "item_id", TWEET_TEST_SHARE, seed
    )


def shuffle_and_index(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each labelled set a contiguous row index in shuffled order."""
    labelled_df = read_table(spark, data_dir, "labelled_texts")
    indexed_df = splitting.with_shuffled_index(
        labelled_df, ["set_name"], ["row_id"], seed
    )
    return indexed_df.select("row_id", "set_name", "row_index", "raw_text", "sentiment")


def assign_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each training row with a valid label to the same cross-validation fold used in tuning."""
    train_df = read_table(spark, data_dir, "labelled_texts").filter(
        col("set_name") == splitting.TRAIN
    )
    folds_df = splitting.with_folds(
        inspection.with_valid_label(train_df), "row_id", seed=seed
    )
    return folds_df.select("row_id", "label", "fold")


def _labelled_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "tweets")
        .filter(is_binary(col("sentiment")))
        .select("item_id", "sentiment")
    )
