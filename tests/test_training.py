"""Tests for model training and tuning, evaluated on held-out data."""

import numpy as np
import pyarrow as pa
import pytest

from moodmill.jobs import feedback
from moodmill.jobs import training as jobs
from moodmill.operators.inspection import with_valid_label
from moodmill.operators.metrics import confusion_counts
from moodmill.plans import features_sql, shared_sql
from moodmill.sources.model_store import ModelStore
from moodmill.sources.tables import read_stop_words, read_table
from tests.comparing import bag, run_sql


@pytest.fixture(scope="module")
def stop_words(spark, small_dir):
    return read_stop_words(spark, small_dir)


@pytest.fixture(scope="module")
def train_matrix(small_dir):
    """Return the saved features and labels (-1 or 1) of the training rows that have a valid label."""
    valid_ids_sql = f"SELECT row_id FROM labelled_texts WHERE {shared_sql.binary_label('sentiment')} IS NOT NULL"
    table = run_sql(
        f"SELECT * FROM ({features_sql.TRAINING_FRAME_SQL}) WHERE row_id IN ({valid_ids_sql})",
        small_dir,
    )
    return np.array(table["features"].to_pylist()), 2 * table["label"].to_numpy() - 1


def test_training_without_valid_labels_raises_and_leaves_nothing_cached(
    spark, tmp_path
):
    df = spark.createDataFrame(
        [(1, "fine", "yes")], "row_id bigint, raw_text string, sentiment string"
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with pytest.raises(ValueError, match="no row labelled"):
        jobs.train(df, [], ModelStore(spark, str(tmp_path)))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_get_new_examples_returns_only_new_posts_with_majority_label(
    spark, monkeypatch, fits_broadcast
):
    # The posts are synthetic test data.
    monkeypatch.setattr(feedback, "texts_fit_broadcast", lambda *_: fits_broadcast)
    votes = {
        "new": ["1", "1.0", "0", "?"],
        "Old": [" 0"],
        "": ["0"],
        "old": ["1"],
        "tied": ["0", "1"],
        None: ["1"],
    }
    label_rows = [(text, label) for text, labels in votes.items() for label in labels]
    hand_labels_df = spark.createDataFrame(
        label_rows, "original_text string, hand_label string"
    )
    existing_df = spark.createDataFrame(
        [(7, "old"), (3, "old"), (5, None)], "row_id bigint, raw_text string"
    )
    new_examples_df = feedback.get_new_examples(hand_labels_df, existing_df)
    assert bag(new_examples_df.drop("row_id")) == {
        ("new", "1"): 1,
        ("Old", "0"): 1,
        ("", "0"): 1,
    }
    assert sorted(bag(new_examples_df.select("row_id"))) == [(8,), (9,), (10,)]
