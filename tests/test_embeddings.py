"""Tests for word vector training."""

import numpy as np
import pytest

from moodmill.learning import embeddings
from moodmill.learning.embeddings import (
    SkipGram,
    learn_word_vectors,
    load_or_learn_word_vectors,
)
from moodmill.plans import features, features_sql
from moodmill.plans.inputs import read_prepared_set
from moodmill.runtime import persisted, session_settings
from moodmill.sources.model_store import ModelStore
from tests.comparing import assert_matches_sql

WORD_GROUPS = (
    ["good", "great", "happy", "awesome"],
    ["bad", "sad", "awful", "terrible"],
)
WORD_COUNTS_SQL = f"SELECT word, occurrences FROM ({features_sql.VOCABULARY_SQL})"


def normalize_vectors(vectors_df):
    vectors = {row.word: np.array(row.vec) for row in vectors_df.collect()}
    assert all(
        vector.shape == (25,) and np.isfinite(vector).all() and vector.any()
        for vector in vectors.values()
    )
    return {word: vector / np.linalg.norm(vector) for word, vector in vectors.items()}


def assert_groups_separated(vectors):
    for group, other_group in (WORD_GROUPS, WORD_GROUPS[::-1]):
        for word in group:
            in_group_similarity = np.mean(
                [
                    vectors[word] @ vectors[other_word]
                    for other_word in group
                    if other_word != word
                ]
            )
            assert in_group_similarity > np.mean(
                [vectors[word] @ vectors[other_word] for other_word in other_group]
            )


def test_vectors_cover_frequent_words_and_cluster_by_context(
    spark, large_dir, tmp_path
):
    vectors_df = features.fit_word_vectors(spark, large_dir, str(tmp_path))
    assert_matches_sql(vectors_df.drop("vec"), WORD_COUNTS_SQL, large_dir)
    assert_groups_separated(normalize_vectors(vectors_df))
    with pytest.raises(FileExistsError):
        features.fit_word_vectors(spark, large_dir, str(tmp_path))


@pytest.mark.parametrize(
    "settings",
    [SkipGram(partitions=1), SkipGram(passes=3, partitions=16)],
    ids=["one", "many"],
)
def test_vectors_cluster_by_context_with_custom_settings(spark, large_dir, settings):
    with persisted(read_prepared_set(spark, large_dir, "train")) as texts_df:
        assert_groups_separated(
            normalize_vectors(learn_word_vectors(texts_df, settings).table)
        )


def test_training_settings_are_independent_of_corpus_size(
    spark, small_dir, large_dir, monkeypatch
):
    calls = []
    original_train = embeddings._trained_copies

    def train_spy(partitioned_texts, replicas, settings, pass_index):
        calls.append((settings, pass_index))
        return original_train(partitioned_texts, replicas, settings, pass_index)

    monkeypatch.setattr(embeddings, "_trained_copies", train_spy)
    for data_dir in (small_dir, large_dir):
        features.fit_word_vectors(spark, data_dir)
    assert (
        calls
        == [(SkipGram(passes=1, partitions=spark.sparkContext.defaultParallelism), 0)]
        * 2
    )


def test_rare_word_vectors_reflect_their_contexts(spark):
    context_expr = "format_string('topic%d_%d', id % 2, pmod(xxhash64(id, place), 9))"
    words_expr = f"transform(sequence(0, 6), place -> if(place = 3, 'rare' || id % 400, {context_expr})) AS words"
    vectors = normalize_vectors(
        learn_word_vectors(spark.range(15 * 400).selectExpr("id", words_expr)).table
    )
    assert len(vectors) == 400 + 18
    for i in range(400):
        topic_vector = vectors[f"topic{i % 2}_0"]
        other_topic_vector = vectors[f"topic{1 - i % 2}_0"]
        assert (
            vectors[f"rare{i}"] @ topic_vector
            > vectors[f"rare{i}"] @ other_topic_vector
        )


def test_vectors_are_independent_of_input_partitioning(spark, small_dir):
    texts_df = read_prepared_set(spark, small_dir, "train")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        first, second = (
            normalize_vectors(
                learn_word_vectors(texts_df.repartition(num_partitions)).table
            )
            for num_partitions in (1, 5)
        )
    np.testing.assert_allclose(
        [first[word] for word in first], [second[word] for word in first], atol=1e-6
    )


def test_vectors_are_empty_when_no_word_meets_min_count(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [(["rare", "words"],), ([],)], "words array<string>"
    )
    assert load_or_learn_word_vectors(
        texts_df, ModelStore(spark, str(tmp_path))
    ).is_empty


def test_saved_vectors_are_reused_regardless_of_input(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    settings = SkipGram(size=3, min_count=2)
    for words in (["a", "b", "a", "b", "c"], ["x", "x"]):
        vectors = load_or_learn_word_vectors(
            spark.createDataFrame([(words,)], "words array<string>"), store, settings
        )
        assert ({row.word for row in vectors.table.collect()}, vectors.size) == (
            {"a", "b"},
            3,
        )


@pytest.mark.parametrize("words", [["alone"], ["same"] * 3000])
def test_trains_on_single_word_vocabulary(spark, words):
    texts_df = spark.createDataFrame([(words,)] * 15, "words array<string>")
    assert list(normalize_vectors(learn_word_vectors(texts_df).table)) == words[:1]
