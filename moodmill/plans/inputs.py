"""Shared helpers for loading query inputs from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.models.word_vectors import WordVectors
from moodmill.operators.corpora import Corpora
from moodmill.operators.features import with_words
from moodmill.operators.scoring import TextScorer
from moodmill.runtime import scratch_folder
from moodmill.sources.model_store import ModelStore
from moodmill.sources.tables import ModelTables, read_stop_words, read_table, read_texts


def read_labelled_set(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read the train or test set."""
    return read_texts(spark, data_dir, "labelled_texts").filter(
        col("set_name") == set_name
    )


def read_prepared_set(spark: SparkSession, data_dir: str, set_name: str) -> DataFrame:
    """Read the train or test set and tokenize its text into a ``words`` column."""
    return with_words(
        read_labelled_set(spark, data_dir, set_name),
        "raw_text",
        read_stop_words(spark, data_dir),
    )


def read_corpora(spark: SparkSession, data_dir: str) -> Corpora:
    """Read the three source corpora."""
    return Corpora(
        *(
            read_table(spark, data_dir, table)
            for table in ("tweets", "movie_reviews", "review_lines")
        )
    )


def load_vectors(spark: SparkSession, data_dir: str) -> WordVectors:
    """Load the saved word vectors. Fails if none exist."""
    return ModelTables(spark, data_dir).load_word_vectors()


def load_scorer(
    spark: SparkSession, data_dir: str, model_names: Sequence[str]
) -> TextScorer:
    """Load a scorer from the saved stop words, word vectors and named classifiers."""
    return TextScorer.load(ModelTables(spark, data_dir), model_names)


def open_model_store(spark: SparkSession, model_root: str | None) -> ModelStore:
    """Open the model store at ``model_root``, defaulting to a new scratch directory."""
    return ModelStore(spark, model_root or scratch_folder(spark, "models"))
