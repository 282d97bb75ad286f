"""Tests for prediction log files, compaction, the daily store and sampling. All posts are synthetic."""

import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit, nanvl

from moodmill.operators import hand_labels
from moodmill.operators.sampling import sample_for_labelling
from moodmill.plans.logs import sample_log_for_labelling
from moodmill.plans.logs_sql import LOG_EVALUATION_SQL
from moodmill.sources.tables import read_table
from tests.comparing import assert_matches_sql, bag

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture
def log(spark, awkward_dir):
    return read_table(spark, awkward_dir, "prediction_log").withColumn(
        "prediction", nanvl("prediction", lit(2.0))
    )


def test_duplicate_rows_are_sampled_proportionally(spark):
    log_df = spark.range(120_000).selectExpr(
        "string(id % 40) AS model_name",
        "timestamp_seconds(0) AS logged_at",
        "elt(int(id div 40 % 3) + 1, 'viral', 'repost ' || id div 1200, 'own ' || id) AS original_text",
        "1D AS prediction",
    )
    counts = Counter(
        row.original_text.split()[0]
        for row in sample_for_labelling(log_df, size=300).collect()
    )
    assert counts == pytest.approx(
        {"viral": 4000, "repost": 4000, "own": 4000}, abs=200
    )


def test_prefiltering_large_log_does_not_change_sample(spark):
    def sample_log(num_partitions):
        log_df = spark.range(150_000, numPartitions=num_partitions).selectExpr(
            "CASE WHEN id < 30 THEN 'few' WHEN id < 3000 THEN 'some' ELSE 'most' END AS model_name",
            "timestamp_seconds(0) AS logged_at",
            "elt(int(id % 3) + 1, 'viral', 'repost ' || id div 90, 'own ' || id) AS original_text",
            "1D AS prediction",
        )
        return bag(sample_for_labelling(log_df, size=100))

    prefiltered_sample = sample_log(spark.sparkContext.defaultParallelism + 1)
    assert prefiltered_sample.total() == 230
    assert prefiltered_sample == sample_log(1)


def test_evaluate_log_matches_sql_when_labels_exceed_broadcast_limit(spark, data_dir):
    log_df, labels_df = (
        read_table(spark, data_dir, table)
        for table in ("prediction_log", "hand_labels")
    )
    assert_matches_sql(
        hand_labels.evaluate_log(log_df, labels_df, max_broadcast_bytes=0),
        LOG_EVALUATION_SQL,
        data_dir,
    )
