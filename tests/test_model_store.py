"""Tests for saving, loading and releasing models."""

from dataclasses import replace

import pytest

from moodmill.models.classifiers import MODEL_NAMES, LinearModel
from moodmill.operators.scoring import TextScorer
from moodmill.sources import folders
from moodmill.sources.model_store import ModelReleases, ModelStore
from moodmill.sources.tables import read_table
from tests.comparing import bag

MODEL = LinearModel(0.5, (1.0, -2.0), threshold=0.4)


def test_save_load_round_trip_preserves_scores(spark, scorer, awkward_dir, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.keep_stop_words(scorer.stop_words)
    store.save_word_vectors(scorer.vectors)
    store.save_classifiers(scorer.classifiers)
    loaded_scorer = TextScorer.load(store, MODEL_NAMES)
    tweets_df = read_table(spark, awkward_dir, "tweets")
    assert bag(loaded_scorer.score(tweets_df, "sentiment_text")) == bag(
        scorer.score(tweets_df, "sentiment_text")
    )
    with pytest.raises(FileExistsError):
        store.save_word_vectors(scorer.vectors)


def test_store_loads_only_requested_models_and_rejects_overwrites(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    store.save_classifiers({"svc": MODEL})
    with pytest.raises(FileExistsError):
        store.save_classifiers({"logreg": MODEL, "svc": replace(MODEL, intercept=9.0)})
    assert store.load_classifiers(["svc"]) == {"svc": MODEL}
    with pytest.raises(FileNotFoundError, match="logreg"):
        store.load_classifiers(["logreg"])
    with pytest.raises(FileNotFoundError, match="word_vectors"):
        store.load_word_vectors()
    with pytest.raises(ValueError, match="choose models"):
        store.load_classifiers(["bayes"])


@pytest.mark.parametrize("stop_words", [[], ["so", "very"]])
def test_store_persists_stop_words_and_rejects_conflicting_list(
    spark, tmp_path, stop_words
):
    store = ModelStore(spark, str(tmp_path))
    assert "the" in store.load_stop_words()
    store.keep_stop_words(stop_words)
    store.keep_stop_words(stop_words[::-1])
    with pytest.raises(ValueError, match="another stop list"):
        store.keep_stop_words(["so"])
    assert store.load_stop_words() == stop_words


def test_releases_are_numbered_sequentially(spark, scorer, tmp_path):
    releases = ModelReleases(spark, f"{tmp_path}/releases")
    assert releases.latest() == 0
    scorers = [
        replace(scorer, classifiers={"svc": replace(MODEL, intercept=value)})
        for value in (1.0, 2.0)
    ]
    assert list(map(releases.publish, scorers)) == [1, 2]
    assert (
        releases.store(releases.latest()).load_classifiers(["svc"])["svc"].intercept
        == 2
    )


def test_failed_write_does_not_publish_directory(spark, tmp_path):
    def fail_during_write(staging_dir):
        folders.create(spark, staging_dir)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        folders.publish(spark, str(tmp_path), "model", fail_during_write)
    assert not folders.children(spark, str(tmp_path), r"[^.].*")
