"""Read the Parquet tables in a data directory. Each is a file or directory named ``<table>.parquet``."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.models.classifiers import (
    MAX_FOREST_NODES,
    NODE_SCHEMA,
    RANDFOREST,
    THRESHOLDS,
    Classifier,
    Forest,
    LinearModel,
    check_model_names,
)
from moodmill.models.word_vectors import WordVectors
from moodmill.operators.partitioning import collect_bounded, repartition_if_small
from moodmill.sources import folders

SCHEMAS = {
    "tweets": "item_id bigint, sentiment int, sentiment_text string",
    "movie_reviews": "file_path string, file_text string",
    "review_lines": "line_id bigint, site string, line_text string",
    "labelled_texts": "row_id bigint, set_name string, raw_text string, sentiment string",
    "stream_lines": "line_id bigint, received_at timestamp, line_text string",
    "prediction_log": "model_name string, logged_at timestamp, original_text string, prediction double",
    "hand_labels": (
        "model_name string, logged_at timestamp, original_text string, prediction double, hand_label string"
    ),
    "holdout_scores": (
        "example_id bigint, model_name string, candidate int, fold int, "
        "score double, prediction double, true_label double"
    ),
    "stop_words": "word string",
    "word_vectors": "word string, vec array<float>",
    "large_word_vectors": "word string, vec array<float>, occurrences bigint",
    "linear_models": "model_name string, intercept double, weights array<double>",
    "forest_nodes": f"node_id bigint, {NODE_SCHEMA}",
}

MAX_STOP_WORDS = 100_000


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in the data directory."""
    return folders.exists(spark, f"{data_dir}/{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table for text preprocessing, with enough partitions to use all cores."""
    return repartition_if_small(read_table(spark, data_dir, table_name))


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words."""
    return StopWordsRemover.loadDefaultStopWords("english")


def collect_stop_words(words_df: DataFrame) -> list[str]:
    """Collect a single-column DataFrame of stop words into a list."""
    return (
        collect_bounded(words_df, MAX_STOP_WORDS, "a stop list").column(0).to_pylist()
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the stop words from the data directory."""
    return collect_stop_words(read_table(spark, data_dir, "stop_words"))


class ModelTables:
    """Loads a data directory's ``stop_words``, ``word_vectors``, ``linear_models`` and ``forest_nodes`` as models."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def load_stop_words(self) -> list[str]:
        """Load the stop words used by the models."""
        return read_stop_words(self.spark, self.data_dir)

    def load_word_vectors(self) -> WordVectors:
        """Load the saved word vectors. Raise if the table is missing."""
        return WordVectors(read_table(self.spark, self.data_dir, "word_vectors"))

    def load_classifiers(self, names: Sequence[str]) -> dict[str, Classifier]:
        """Load only the requested classifiers."""
        check_model_names(names)
        models = self._linear_models({name for name in names if name != RANDFOREST})
        if RANDFOREST in names:
            nodes_df = read_table(self.spark, self.data_dir, "forest_nodes")
            models[RANDFOREST] = Forest.from_nodes(
                collect_bounded(nodes_df, MAX_FOREST_NODES, "a forest").to_pandas()
            )
        return {name: models[name] for name in names}

    def _linear_models(self, names: set[str]) -> dict[str, Classifier]:
        if not names:
            return {}
        selected_df = read_table(self.spark, self.data_dir, "linear_models").where(
            col("model_name").isin(names)
        )
        models = {
            row["model_name"]: LinearModel(
                row["intercept"], tuple(row["weights"]), THRESHOLDS[row["model_name"]]
            )
            for row in collect_bounded(
                selected_df, len(names), "the chosen linear models"
            ).to_pylist()
        }
        if missing := sorted(names - models.keys()):
            raise LookupError(f"linear_models has no row for {', '.join(missing)}")
        return models
