"""Partitioning, broadcast and window utilities that preserve parallelism on skewed data."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    floor,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from moodmill.runtime import task_slots

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_TEXT_BYTES = 64 * 2**20
BROADCAST_BYTES_PER_ROW = 64
MAX_TASKS_PER_SPLIT = 64
SKETCHES_PER_SHARD = 256
TOP_K_SHARDS = 64


def partition_count(df: DataFrame) -> int:
    """Return the partition count of a scan or cached table. On other plans, this triggers their shuffles."""
    return df.rdd.getNumPartitions()


def is_single_wave(df: DataFrame) -> bool:
    """Return whether all partitions of a scan or cached table can be processed concurrently."""
    return partition_count(df) <= task_slots(df.sparkSession)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input read in a single task wave so that expensive per-row work uses all cores.

    Small inputs may have far fewer non-empty partitions than input splits, since Parquet row groups
    and CSV files are not splittable. Larger inputs are returned unchanged to avoid a shuffle.
    """
    num_partitions = min(
        task_slots(df.sparkSession), partition_count(df) * MAX_TASKS_PER_SPLIT
    )
    return (
        df.repartition(num_partitions) if num_partitions and is_single_wave(df) else df
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a bounded-size DataFrame as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise ValueError(f"{description} must not have more than {max_rows} rows")
    return arrow_table


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly collect a narrow DataFrame and add a broadcast hint. Return it unchanged if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def texts_fit_broadcast(
    df: DataFrame, text_col: str, max_bytes: int = MAX_BROADCAST_TEXT_BYTES
) -> bool:
    """Check whether the text column, plus a fixed per-row overhead, is small enough to broadcast."""
    return (
        df.agg(F.sum(octet_length(text_col) + BROADCAST_BYTES_PER_ROW)).first()[0] or 0
    ) <= max_bytes


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    merge_ties: bool = False,
) -> DataFrame:
    """Add cumulative sums per group without sorting an entire group in one task.

    ``bucket`` range-partitions each group and must be non-decreasing in ``order_by``. Each bucket is
    summed independently, starting from an extra offset row with the total of all preceding buckets.
    For each entry in ``measures``, the result has the inclusive sum ``<name>`` and the group total
    ``<name>_total``. With ``merge_ties``, only the last of any rows tied on ``order_by`` is kept.
    ``df`` is evaluated twice and must be deterministic.
    """
    bucketed_df = df.withColumns({"_section": bucket, **measures})
    group_window = Window.partitionBy(*group_cols).orderBy("_section")
    preceding_buckets = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_section")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *group_cols,
            "_section",
            lit(True).alias("_carried"),
            *(
                F.sum(name).over(all_buckets).alias(f"{name}_total")
                for name in measures
            ),
            *(F.sum(name).over(preceding_buckets).alias(name) for name in measures),
        )
    )
    bucket_window = Window.partitionBy("_section", *group_cols).orderBy(
        desc_nulls_last("_carried"), *order_by
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    keep_row = (
        F.row_number().over(bucket_window) == count("*").over(bucket_window)
        if merge_ties
        else lit(True)
    )
    sum_cols = [*measures, *(f"{name}_total" for name in measures)]
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(running_window) for name in sum_cols}
            | {"_stays": keep_row}
        )
        .filter(col("_carried").isNull() & col("_stays"))
        .drop("_section", "_carried", "_stays")
    )


def sketch_shard() -> Column:
    """Return a grouping key that merges sketches in shards of ``SKETCHES_PER_SHARD`` partitions to limit fan-in."""
    return floor(spark_partition_id() / SKETCHES_PER_SHARD)


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in ``rank_col``.

    Avoids shuffling an entire group to one task. Up to ``windowGroupLimitThreshold``, Spark limits each
    partition to ``k`` rows per group before the shuffle. For larger ``k``, a per-shard top-k runs first.
    """

    def rank_and_limit(candidates_df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        sharded_df = df.withColumn(
            "_shard", pmod(xxhash64(*df.columns), lit(TOP_K_SHARDS))
        )
        df = rank_and_limit(sharded_df, *group_cols, "_shard").drop("_shard")
    return rank_and_limit(df, *group_cols)
