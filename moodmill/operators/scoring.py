"""Text scoring with fitted classifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exp,
    inline,
    lit,
    struct,
    when,
)

from moodmill.models.classifiers import LOGREG, RANDFOREST, Classifier
from moodmill.models.word_vectors import WordVectors, from_matrix, to_matrix
from moodmill.operators.features import with_features, with_words
from moodmill.runtime import run_concurrently


class ModelSource(Protocol):
    """Interface for loading stop words, word vectors and classifiers."""

    def load_stop_words(self) -> list[str]:
        """Load the stop words used to train the models."""

    def load_word_vectors(self) -> WordVectors:
        """Load the saved word vectors."""

    def load_classifiers(self, model_names: Sequence[str]) -> dict[str, Classifier]:
        """Load classifiers by name."""


def with_predictions(df: DataFrame, classifiers: Mapping[str, Classifier]) -> DataFrame:
    """Replace ``features`` with one struct column per model, containing ``score`` and ``prediction``.

    All models score each batch in a single UDF call, which Spark chains with the feature extraction UDF.
    """
    models = list(classifiers.values())

    @arrow_udf("array<double>")
    def model_scores(features: pa.Array) -> pa.Array:
        feature_matrix = to_matrix(features)
        return from_matrix(
            np.stack([model.score(feature_matrix) for model in models], axis=1)
        )

    model_cols = {}
    for index, (name, model) in enumerate(classifiers.items()):
        score = col("_scores")[index]
        model_cols[name] = struct(
            score.alias("score"),
            (score > model.threshold).cast("double").alias("prediction"),
        )
    return (
        df.withColumn("_scores", model_scores("features"))
        .withColumns(model_cols)
        .drop("features", "_scores")
    )


def unpivot_by_model(df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Unpivot the per-model struct columns into rows with ``model_name``, ``score`` and ``prediction``."""
    model_outputs = array(
        *(struct(lit(name).alias("model_name"), f"{name}.*") for name in model_names)
    )
    return df.select("*", inline(model_outputs)).drop(*model_names)


def prediction_of_named_model(model_names: Sequence[str]) -> Column:
    """Select the prediction from the struct column that matches each row's ``model_name``."""
    return coalesce(
        *(
            when(col("model_name") == name, col(f"{name}.prediction"))
            for name in model_names
        )
    )


def with_probability(scored_df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` derived from ``score``. It is null for SVM margins."""
    model_name = col("model_name")
    score = col("score")
    probability = when(model_name == LOGREG, 1 / (1 + exp(-score))).when(
        model_name == RANDFOREST, score
    )
    return scored_df.withColumn("probability", probability)


@dataclass(frozen=True)
class TextScorer:
    """Inference pipeline from raw text to predictions."""

    stop_words: Sequence[str]
    vectors: WordVectors
    classifiers: Mapping[str, Classifier]

    @classmethod
    def load(cls, source: ModelSource, model_names: Sequence[str]) -> "TextScorer":
        """Load a scorer from the saved stop words, word vectors and named classifiers."""
        vectors = source.load_word_vectors()
        stop_words, classifiers, _ = run_concurrently(
            vectors.table.sparkSession,
            source.load_stop_words,
            lambda: source.load_classifiers(model_names),
            lambda: vectors.broadcast,
        )
        return cls(stop_words, vectors, classifiers)

    @property
    def names(self) -> list[str]:
        """The names of the classifiers."""
        return list(self.classifiers)

    def outcomes(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add one struct of ``score`` and ``prediction`` per model. Each text is preprocessed only once."""
        return with_predictions(
            with_features(with_words(df, text_col, self.stop_words), self.vectors),
            self.classifiers,
        )

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per input row and model, with ``model_name``, ``score`` and ``prediction``."""
        return unpivot_by_model(self.outcomes(df, text_col), self.names)
