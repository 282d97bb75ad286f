"""Jobs that train and evaluate the classifiers. Datasets have columns ``row_id, raw_text, sentiment``."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from moodmill.functions.text import clean, truncate_text
from moodmill.jobs.reports import computed, show
from moodmill.learning.classifiers import STANDARD_SETTINGS, fit_classifiers
from moodmill.learning.embeddings import SkipGram, load_or_learn_word_vectors
from moodmill.models.classifiers import MODEL_NAMES, RANDFOREST, check_model_names
from moodmill.models.word_vectors import WordVectors
from moodmill.operators.features import with_features, with_words
from moodmill.operators.inspection import PREVIEW_ROWS, PREVIEW_WIDTH, with_valid_label
from moodmill.operators.metrics import OUTCOMES, f1_at_max_prediction, outcome_counts
from moodmill.operators.partitioning import repartition_if_small
from moodmill.operators.scoring import (
    TextScorer,
    unpivot_by_model,
    with_predictions,
    with_probability,
)
from moodmill.runtime import parallel_map, materialize, persisted, run_concurrently
from moodmill.sources.labelled_sets import read_labelled_set
from moodmill.sources.model_store import WORD_VECTORS, ModelStore


@dataclass(frozen=True)
class TrainingData:
    """Cached training examples with valid labels, their row count, and the word vectors used for their features."""

    examples: DataFrame
    rows: int
    vectors: WordVectors


def prepare_texts_and_vectors(
    train_set: DataFrame,
    stop_words: Sequence[str],
    store: ModelStore,
    skip_gram: SkipGram = SkipGram(),
) -> tuple[DataFrame, WordVectors]:
    """Return the tokenised training set (``row_id, words, sentiment``) and its word vectors.

    Reuses the store's word vectors if present. Otherwise they are trained on all texts, regardless
    of label, and saved to the store with the stop words.
    """
    store.keep_stop_words(stop_words)
    texts_df = with_words(train_set, "raw_text", stop_words).select(
        "row_id", "words", "sentiment"
    )
    if store.has(WORD_VECTORS):
        print(f"Reusing the word vectors under {store.root}")
    else:
        texts_df = materialize(texts_df)
    return texts_df, load_or_learn_word_vectors(texts_df, store, skip_gram)


@contextmanager
def training_data(
    train_set: DataFrame,
    stop_words: Sequence[str],
    store: ModelStore,
    skip_gram: SkipGram = SkipGram(),
) -> Iterator[TrainingData]:
    """Yield training data cached for the ``with`` block, using word vectors from ``prepare_texts_and_vectors``."""
    texts_df, vectors = prepare_texts_and_vectors(
        train_set, stop_words, store, skip_gram
    )
    with persisted(
        with_features(with_valid_label(texts_df).drop("sentiment"), vectors)
    ) as examples_df:
        row_count = examples_df.count()
        if not row_count:
            raise ValueError("the train set has no row labelled 0 or 1")
        yield TrainingData(examples_df, row_count, vectors)


def fit_and_save(
    data: TrainingData,
    store: ModelStore,
    model_names: Sequence[str],
    stop_words: Sequence[str],
) -> TextScorer:
    """Fit the named classifiers with their default settings, save them, and return a scorer that uses them."""
    classifiers = fit_classifiers(
        data.examples,
        data.vectors.size,
        {name: STANDARD_SETTINGS[name] for name in model_names},
    )
    store.save_classifiers(classifiers)
    return TextScorer(stop_words, data.vectors, classifiers)


def train(
    train_set: DataFrame,
    stop_words: Sequence[str],
    store: ModelStore,
    model_names: Sequence[str] = MODEL_NAMES,
) -> TextScorer:
    """Train the named classifiers and save them to the store. Fails fast if any of them already exists."""
    check_model_names(model_names)
    store.require_absent(model_names)
    with training_data(train_set, stop_words, store) as data:
        return fit_and_save(data, store, model_names, stop_words)


def train_and_test(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    model_root: str,
    stop_words: Sequence[str],
    model_names: Sequence[str] = MODEL_NAMES,
    skip_gram: SkipGram = SkipGram(),
) -> DataFrame:
    """Read the training and test sets from CSV and run ``train_and_test_on``."""
    train_set, test_set = parallel_map(
        spark, partial(read_labelled_set, spark), [train_path, test_path]
    )
    return train_and_test_on(
        repartition_if_small(train_set),
        test_set,
        stop_words,
        ModelStore(spark, model_root),
        model_names,
        skip_gram,
    )


def train_and_test_on(
    train_set: DataFrame,
    raw_test_set: DataFrame,
    stop_words: Sequence[str],
    store: ModelStore,
    model_names: Sequence[str] = MODEL_NAMES,
    skip_gram: SkipGram = SkipGram(),
) -> DataFrame:
    """Fit and save classifiers, print previews of the datasets and predictions, and return the test metrics."""
    check_model_names(model_names)
    store.require_absent(model_names)
    test_set = with_valid_label(raw_test_set)
    with training_data(train_set, stop_words, store, skip_gram) as data:
        show("Train set", data.examples.select("features", "label"))
        scorer = fit_and_save(data, store, model_names, stop_words)
    _, metrics_df = run_concurrently(
        store.spark,
        lambda: _show_test_previews(test_set, scorer),
        lambda: evaluate_on_test_set(repartition_if_small(test_set), scorer, data.rows),
    )
    return metrics_df


def preview_predictions(test_set: DataFrame, scorer: TextScorer) -> DataFrame:
    """Return each model's predictions for the labelled rows with the lowest IDs, with ``features`` and cleaned text.

    ``raw_score`` is the margin for linear models and the sum of per-tree leaf probabilities for the random forest.
    """
    preview_df = computed(
        test_set.select("row_id", "raw_text", "label")
        .orderBy("row_id")
        .limit(PREVIEW_ROWS)
    )
    features_df = with_features(
        with_words(preview_df.coalesce(1), "raw_text", scorer.stop_words),
        scorer.vectors,
    )
    predictions_df = with_predictions(
        features_df.withColumn("vector", col("features")), scorer.classifiers
    )
    num_trees = (
        scorer.classifiers[RANDFOREST].nodes["tree_no"].nunique()
        if RANDFOREST in scorer.names
        else 1
    )
    return with_probability(unpivot_by_model(predictions_df, scorer.names)).select(
        "model_name",
        "row_id",
        truncate_text(clean(col("raw_text")), PREVIEW_WIDTH).alias("short_text"),
        col("vector").alias("features"),
        "label",
        (
            col("score") * when(col("model_name") == RANDFOREST, num_trees).otherwise(1)
        ).alias("raw_score"),
        "probability",
        "prediction",
    )


def evaluate_on_test_set(
    test_set: DataFrame, scorer: TextScorer, train_row_count: int
) -> DataFrame:
    """Compute each model's confusion matrix counts and F1 on labelled rows in a single scan."""
    count_structs = [
        struct(lit(name).alias("model_name"), *outcome_counts(f"{name}.prediction"))
        for name in scorer.names
    ]
    confusion_df = (
        scorer.outcomes(test_set, "raw_text")
        .agg(array(*count_structs).alias("counts"))
        .select(inline("counts"))
    )
    return computed(
        confusion_df.select(
            "model_name",
            lit(train_row_count).cast("bigint").alias("train_rows"),
            expr("tp + fp + fn + tn AS test_rows"),
            expr("tp + fn AS test_positives"),
            *OUTCOMES,
            f1_at_max_prediction()["f1"].alias("f1"),
        )
    )


def _show_test_previews(test_set: DataFrame, scorer: TextScorer) -> None:
    predictions_df = computed(preview_predictions(test_set, scorer))
    predictions_by_model = {
        name: predictions_df.filter(col("model_name") == name).drop("model_name")
        for name in scorer.names
    }
    show(
        "Test set",
        predictions_by_model[scorer.names[0]].select("short_text", "features", "label"),
    )
    for name, df in predictions_by_model.items():
        show(f"Predictions of {name}", df.drop("features"))
