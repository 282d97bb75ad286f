"""Persist scoring artifacts (stop words, word vectors and classifiers) as Parquet tables in a directory."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moodmill.models.classifiers import (
    MAX_FOREST_NODES,
    NODE_SCHEMA,
    RANDFOREST,
    Classifier,
    Forest,
    LinearModel,
    check_model_names,
)
from moodmill.models.word_vectors import WordVectors
from moodmill.operators.partitioning import collect_bounded
from moodmill.operators.scoring import TextScorer
from moodmill.runtime import parallel_map, run_concurrently
from moodmill.sources import folders
from moodmill.sources.tables import SCHEMAS, english_stop_words, collect_stop_words

STOP_WORDS = "stop_words"
WORD_VECTORS = "word_vectors"
LINEAR_SCHEMA = "intercept double, weights array<double>, threshold double"
FOREST_SCHEMA = f"{NODE_SCHEMA}, threshold double"


def tuning_results_name(model_name: str) -> str:
    """Return the artifact name for a model's tuning results."""
    return f"{model_name}_findings"


class ModelStore:
    """Stores models under ``root/<name>``. Each model is written atomically and never overwritten."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def has(self, name: str) -> bool:
        """Return whether a model with the given name exists."""
        return folders.exists(self.spark, f"{self.root}/{name}")

    def require_absent(self, names: Sequence[str]) -> None:
        """Raise if any of the named models already exists."""
        folders.require_absent(self.spark, *(f"{self.root}/{name}" for name in names))

    def keep_stop_words(self, stop_words: Sequence[str]) -> None:
        """Save the stop words used to train this store's models. Raise if a different set is already saved."""
        if not self.has(STOP_WORDS):
            words_df = self.spark.createDataFrame(
                pa.table({"word": pa.array(stop_words, pa.string())})
            )
            folders.publish(
                self.spark, self.root, STOP_WORDS, words_df.coalesce(1).write.parquet
            )
        elif set(stop_words) != set(self.load_stop_words()):
            raise ValueError(
                f"the models under {self.root} are trained with another stop list"
            )

    def load_stop_words(self) -> list[str]:
        """Load the saved stop words, falling back to Spark's default English list."""
        if not self.has(STOP_WORDS):
            return english_stop_words()
        return collect_stop_words(
            self.spark.read.schema(SCHEMAS[STOP_WORDS]).parquet(self._saved(STOP_WORDS))
        )

    def save_word_vectors(self, vectors: WordVectors) -> None:
        """Save the word vector table, including any extra columns."""
        folders.publish(
            self.spark, self.root, WORD_VECTORS, vectors.table.write.parquet
        )

    def load_word_vectors(self) -> WordVectors:
        """Load the saved word vectors. Raise if they are missing."""
        return WordVectors(self.spark.read.parquet(self._saved(WORD_VECTORS)))

    def save_classifiers(self, classifiers: Mapping[str, Classifier]) -> None:
        """Save classifiers by name. Nothing is written if any of the names already exists."""
        check_model_names(list(classifiers))
        self.require_absent(list(classifiers))

        def save(name: str) -> None:
            folders.publish(
                self.spark,
                self.root,
                name,
                self._as_table(classifiers[name]).coalesce(1).write.parquet,
            )

        parallel_map(self.spark, save, classifiers)

    def load_classifiers(self, names: Sequence[str]) -> dict[str, Classifier]:
        """Load only the requested classifiers."""
        check_model_names(names)
        return dict(zip(names, parallel_map(self.spark, self._load_classifier, names)))

    def save_findings(self, name: str, results_df: DataFrame) -> None:
        """Save a model's tuning results: one row per candidate with its parameters, mean metric and ``is_best``."""
        folders.publish(
            self.spark,
            self.root,
            tuning_results_name(name),
            results_df.coalesce(1).write.parquet,
        )

    def load_findings(self, name: str) -> DataFrame:
        """Load a model's tuning results. Raise if the model was not tuned."""
        return self.spark.read.parquet(self._saved(tuning_results_name(name)))

    def _saved(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(f"no model named {name} is saved under {self.root}")
        return f"{self.root}/{name}"

    def _as_table(self, model: Classifier) -> DataFrame:
        if isinstance(model, Forest):
            nodes_df = self.spark.createDataFrame(
                pa.Table.from_pandas(model.nodes), NODE_SCHEMA
            )
            return nodes_df.withColumn("threshold", lit(float(model.threshold)))
        row = {
            "intercept": model.intercept,
            "weights": model.weights,
            "threshold": model.threshold,
        }
        return self.spark.createDataFrame(pa.Table.from_pylist([row]), LINEAR_SCHEMA)

    def _load_classifier(self, name: str) -> Classifier:
        if name == RANDFOREST:
            model_df = self.spark.read.schema(FOREST_SCHEMA).parquet(self._saved(name))
            nodes = collect_bounded(model_df, MAX_FOREST_NODES, "a forest").to_pandas()
            return Forest.from_nodes(nodes, float(nodes["threshold"].iloc[0]))
        model_df = self.spark.read.schema(LINEAR_SCHEMA).parquet(self._saved(name))
        (row,) = collect_bounded(model_df, 1, "a linear model").to_pylist()
        return LinearModel(row["intercept"], tuple(row["weights"]), row["threshold"])


class ModelReleases:
    """Versioned releases of word vectors and the classifiers trained on them.

    Releases are published atomically, so a running stream never pairs new vectors with old classifiers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def latest(self) -> int:
        """Return the latest release version, or 0 if there are no releases."""
        return max(
            (
                int(match[1])
                for match in folders.children(self.spark, self.root, r"release-(\d+)")
            ),
            default=0,
        )

    def store(self, version: int) -> ModelStore:
        """Return the model store for a release."""
        return ModelStore(self.spark, f"{self.root}/release-{version}")

    def publish(self, scorer: TextScorer) -> int:
        """Publish a scorer's models as a new release and return its version."""

        def write_release(staging_path: str) -> None:
            store = ModelStore(self.spark, staging_path)
            run_concurrently(
                self.spark,
                lambda: store.keep_stop_words(scorer.stop_words),
                lambda: store.save_word_vectors(scorer.vectors),
                lambda: store.save_classifiers(scorer.classifiers),
            )

        version = self.latest() + 1
        folders.publish(self.spark, self.root, f"release-{version}", write_release)
        return version
