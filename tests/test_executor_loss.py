"""Tests that results are unchanged after executors lose all shuffle outputs and cached blocks."""

import numpy as np
import pytest
from moodmill.models.word_vectors import WordVectors
from moodmill.operators.features import with_features
from moodmill.plans import datasets, holdout, logs
from moodmill.plans.inputs import read_prepared_set, load_vectors
from tests.comparing import bag


def simulate_executor_loss(spark):
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def run_with_executor_loss(spark, func):
    def wrapper(*args):
        simulate_executor_loss(spark)
        return func(*args)

    return wrapper


@pytest.mark.parametrize(
    "query",
    [
        datasets.shuffle_and_index,
        datasets.stratified_split,
        holdout.threshold_metrics,
        logs.sample_log_for_labelling,
    ],
)
def test_recomputation_is_deterministic(spark, tiny_dir, query):
    result_df = query(spark, tiny_dir)
    assert bag(result_df) == run_with_executor_loss(spark, bag)(result_df)


def test_rare_word_join_is_correct_after_executor_loss(spark, tiny_dir):
    texts_df = read_prepared_set(spark, tiny_dir, "train")
    vectors = load_vectors(spark, tiny_dir)
    joined_df = with_features(
        texts_df, WordVectors(vectors.table, max_broadcast_bytes=300_000)
    )
    simulate_executor_loss(spark)
    actual = sorted(joined_df.collect())
    expected = sorted(with_features(texts_df, vectors).collect())
    np.testing.assert_allclose(
        [row.features for row in actual], [row.features for row in expected], atol=1e-12
    )
