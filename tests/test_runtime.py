"""Tests for scratch folders and concurrent jobs."""

from types import SimpleNamespace

import pytest

from moodmill.runtime import (
    CHECKPOINT_DIR,
    parallel_map,
    scratch_folder,
    session_settings,
)


def mock_cluster_session(settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_DIR: "hdfs:///shared/"})
    first = scratch_folder(session, "work")
    second = scratch_folder(session, "work")
    assert first != second
    assert first.startswith("hdfs:///shared/moodmill/work-")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        scratch_folder(mock_cluster_session({}), "work")


def test_parallel_map_preserves_order_and_inherits_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("test.owner", "caller")
    try:
        results = parallel_map(
            spark, lambda item: (item, context.getLocalProperty("test.owner")), range(6)
        )
    finally:
        context.setLocalProperty("test.owner", None)
    assert results == [(item, "caller") for item in range(6)]


def test_session_settings_are_temporary_and_do_not_override_user_config(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "test.setting": "on"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("test.setting"),
        ) == ("8", "on")
    assert spark.conf.get("test.setting", None) is None
