"""Deterministic uniform sampling of a prediction log that has no row IDs.

Each row is assigned a random arrival time, and the earliest rows are selected. Duplicate rows are
indistinguishable, so they are counted and assigned exponential order statistics: for ``c`` copies, the
first arrives after an exponential draw divided by ``c``, the next after a further draw divided by ``c - 1``,
and so on. This matches the distribution for ``c`` distinct rows without depending on storage order.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    xxhash64,
)

from moodmill.functions.draws import DEFAULT_SEED, random_fraction
from moodmill.operators.logs import intact
from moodmill.operators.partitioning import is_single_wave, top_k

SAMPLE_SIZE = 500
FIELDS = ("logged_at", "original_text", "prediction")
HASH_BUCKETS = 2**16


def sample_for_labelling(
    log_df: DataFrame, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Uniformly sample ``size`` valid rows per model, numbered by ``sample_no``."""
    first_draw = _exponential_draw(seed, lit(0).cast("bigint"))
    candidates_df = intact(log_df).filter(col("original_text").isNotNull())
    if not is_single_wave(log_df):
        candidates_df = _prefilter_candidates(candidates_df, size, first_draw)
    distinct_df = (
        candidates_df.groupBy("model_name", *FIELDS)
        .agg(count("*").alias("copies"))
        .withColumn("time", first_draw / col("copies"))
    )
    # Duplicates only need arrival times if their first copy is in the top k.
    top_df = top_k(distinct_df, ["model_name"], ["time", *FIELDS], size, "place")
    max_copy_index = least(col("copies") - 1, size - col("place"))
    copies_df = top_df.withColumn("copy", explode(sequence(lit(0), max_copy_index)))
    gap = _exponential_draw(seed, col("copy")) / (col("copies") - col("copy"))
    times_df = copies_df.withColumn(
        "time",
        F.sum(gap).over(Window.partitionBy("model_name", "place").orderBy("copy")),
    )
    return top_k(times_df, ["model_name"], ["time", "place"], size, "sample_no").select(
        "model_name", "sample_no", *FIELDS
    )


def _exponential_draw(seed: int, copy_index: Column) -> Column:
    return -log(random_fraction("sample", seed, "model_name", *FIELDS, copy_index))


def _prefilter_candidates(df: DataFrame, size: int, first_draw: Column) -> DataFrame:
    """Filter a large log to the few percent of rows that could be sampled, before shuffling to count duplicates.

    The cutoff is the time by which ``2 * size + 200`` arrivals are expected; the probability that the sample
    is incomplete by then is below 1e-40. A hash bucket's row count bounds the duplicate count of its rows,
    and hence the largest draw that can meet the cutoff. At most ``HASH_BUCKETS`` such limits are broadcast.
    """
    bucketed_df = df.withColumn("_cell", pmod(xxhash64(*FIELDS), lit(HASH_BUCKETS)))
    expected_fraction = (2 * size + 200) / F.sum("count").over(
        Window.partitionBy("model_name")
    )
    cutoff_time = coalesce(-log1p(-expected_fraction), lit(math.inf))
    limits_df = (
        bucketed_df.groupBy("model_name", "_cell")
        .count()
        .withColumn("_limit", cutoff_time * col("count"))
        .groupBy("_cell")
        .agg(F.max("_limit").alias("_limit"))
    )
    return bucketed_df.join(broadcast(limits_df), "_cell").filter(
        first_draw <= col("_limit")
    )
