"""Tests for large-group partitioning helpers, using standard window functions as the reference."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, spark_partition_id

from moodmill.operators.partitioning import (
    broadcast_if_small,
    collect_bounded,
    repartition_if_small,
    top_k,
    with_running_totals,
)
from tests.comparing import bag


@pytest.fixture
def lopsided(spark):
    skewed_key_expr = "CASE WHEN id % 9 = 0 THEN NULL WHEN id % 9 = 1 THEN 'few' ELSE 'most' END AS key"
    return spark.range(3000).selectExpr("id", skewed_key_expr)


def test_running_totals_match_window_sums(lopsided):
    totals_df = with_running_totals(
        lopsided, ["key"], expr("id div 70"), ["id"], {"amount": col("id") % 7}
    )
    amount_sum = F.sum(col("id") % 7)
    window = Window.partitionBy("key")
    expected_df = lopsided.select(
        "id", "key", amount_sum.over(window.orderBy("id")), amount_sum.over(window)
    )
    assert bag(totals_df.select("id", "key", "amount", "amount_total")) == bag(
        expected_df
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_row_number_ranking(lopsided, k):
    ranked_df = lopsided.withColumn(
        "place", row_number().over(Window.partitionBy("key").orderBy(desc("id")))
    )
    assert bag(top_k(lopsided, ["key"], [desc("id")], k, "place")) == bag(
        ranked_df.filter(col("place") <= k)
    )


def test_repartitions_only_when_partition_count_is_within_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    many_partitions_df = spark.range(10_000_000, numPartitions=parallelism + 1)
    assert repartition_if_small(many_partitions_df) is many_partitions_df
    for num_partitions in (1, parallelism):
        skewed_df = spark.range(10_000_000, numPartitions=num_partitions).filter(
            "id < 1000"
        )
        assert repartition_if_small(skewed_df).select(
            spark_partition_id()
        ).distinct().count() == min(parallelism, 64 * num_partitions)


def test_broadcast_and_collect_respect_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert bag(broadcast_if_small(df, max_rows=10)) == bag(df)
    assert collect_bounded(df, 10, "numbers").num_rows == 10
    with pytest.raises(ValueError, match="more than 9 rows"):
        collect_bounded(df, 9, "numbers")
