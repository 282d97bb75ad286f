"""Retrain models with hand-labelled posts from the live stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from moodmill.jobs.training import train_and_test_on
from moodmill.learning.embeddings import SkipGram
from moodmill.models.classifiers import MODEL_NAMES
from moodmill.operators.hand_labels import majority_labels
from moodmill.operators.partitioning import repartition_if_small, texts_fit_broadcast
from moodmill.operators.splitting import TEST, TRAIN, with_shuffled_index
from moodmill.runtime import materialize
from moodmill.sources import folders
from moodmill.sources.labelled_sets import read_labelled_set, write_labelled_set
from moodmill.sources.model_store import WORD_VECTORS, ModelStore


def get_new_examples(hand_labels: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct labelled posts whose text is not in ``existing_df``, as ``row_id, raw_text, sentiment``.

    New IDs start after the highest existing ID. Hand-labelled data is usually small enough to broadcast,
    which avoids shuffling the existing texts. Otherwise they are deduplicated before the join to limit
    skew from viral posts.
    """
    posts_df = materialize(majority_labels(hand_labels).toDF("raw_text", "label"))
    existing_texts_df = existing_df.select("raw_text")
    if texts_fit_broadcast(posts_df, "raw_text"):
        existing_texts_df = existing_texts_df.join(
            broadcast(posts_df), "raw_text", "left_semi"
        )
    new_posts_df = materialize(
        posts_df.join(existing_texts_df.distinct(), "raw_text", "left_anti")
    )
    row_id = col("row_index") + 1 + (existing_df.agg(F.max("row_id")).first()[0] or 0)
    sentiment = col("label").cast("int").cast("string").alias("sentiment")
    return with_shuffled_index(new_posts_df, [], ["raw_text"]).select(
        row_id.alias("row_id"), "raw_text", sentiment
    )


def retrain(
    sets: DataFrame,
    hand_labels: DataFrame,
    stop_words: Sequence[str],
    train_path: str,
    store: ModelStore,
    skip_gram: SkipGram = SkipGram(),
) -> DataFrame:
    """Write the training set plus new examples to ``train_path``, then train word vectors and all classifiers on it.

    ``sets`` has columns ``row_id, set_name, raw_text, sentiment``. Returns each model's metrics on the unchanged
    test set, with counts of the added rows. Fails fast if the path or any of the models already exists.
    """
    store.require_absent([WORD_VECTORS, *MODEL_NAMES])
    folders.require_absent(store.spark, train_path)
    new_examples_df = materialize(get_new_examples(hand_labels, sets))
    train_set, test_set = (
        sets.filter(col("set_name") == name).select(new_examples_df.columns)
        for name in (TRAIN, TEST)
    )
    write_labelled_set(train_set.union(new_examples_df), train_path)
    augmented_train_set = repartition_if_small(
        read_labelled_set(store.spark, train_path)
    )
    metrics_df = train_and_test_on(
        augmented_train_set, test_set, stop_words, store, skip_gram=skip_gram
    )
    counts = new_examples_df.selectExpr(
        "count(*) AS added_rows", "count_if(sentiment = '1') AS added_positives"
    ).first()
    count_cols = (
        lit(count).cast("bigint").alias(name) for name, count in counts.asDict().items()
    )
    return metrics_df.select("model_name", *count_cols, *metrics_df.columns[1:])
