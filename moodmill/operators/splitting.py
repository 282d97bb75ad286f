"""Deterministic train/test splits, folds and shuffles that depend only on row keys and the seed."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from moodmill.functions.draws import (
    DEFAULT_SEED,
    range_bucket,
    random_fraction,
    random_long,
)
from moodmill.operators.partitioning import broadcast_if_small, with_running_totals
from moodmill.runtime import materialize, shuffle_partition_count, run_concurrently

TRAIN = "train"
TEST = "test"
SET_NAMES = (TRAIN, TEST)

FOLDS = 5
RANGES_PER_TASK = 16

# A stratum's test cutoff falls outside the confidence band with probability exp(-BAND_CONFIDENCE).
BAND_CONFIDENCE = 100


def stratified_split(
    df: DataFrame,
    label_col: str,
    key_col: str,
    test_share: float,
    seed: int = DEFAULT_SEED,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``set_name``, assigning exactly ``test_share`` of the rows, rounded up, to the test set.

    Test rows are allocated proportionally to each label within each ``group_cols`` group. The rows
    with the lowest random values in each stratum are selected without sorting the whole stratum.
    Since the values are uniform, the cutoff lies in a known confidence band containing about
    11 * sqrt(n) of the stratum's n rows (Meng, 2013). Only that band is ranked, and all rows are then
    compared with the cutoff map-side.

    Keys may be null or duplicated. If they are not unique, rows are identified by content, which requires a shuffle.
    """
    _validate_test_share(test_share)
    (keyed_df, unique_key), quotas_df = run_concurrently(
        df.sparkSession,
        lambda: _with_unique_key(df, key_col),
        lambda: broadcast_if_small(
            _compute_test_quotas(df, label_col, group_cols, Fraction(str(test_share)))
        ),
    )
    sort_key = struct(
        random_long("split", seed, unique_key).alias("draw"), unique_key.alias("key")
    )
    stratified_df = keyed_df.withColumns(
        {"_stratum": struct(*group_cols, label_col), "_ticket": sort_key}
    )
    cutoffs_df = broadcast_if_small(
        _compute_stratum_cutoffs(stratified_df.join(quotas_df, "_stratum"))
    )
    if (
        not quotas_df.filter("_quota > 0")
        .join(cutoffs_df, "_stratum", "left_anti")
        .isEmpty()
    ):
        raise RuntimeError(
            "a label's last test row lies outside its band; the rows must not change during a split"
        )
    set_name = _set_name(col("_ticket") <= col("_last_ticket"))
    return stratified_df.join(cutoffs_df, "_stratum", "left").select(
        *df.columns, set_name
    )


def _with_unique_key(df: DataFrame, key_col: str) -> tuple[DataFrame, Column]:
    """Return the DataFrame and a unique key: ``key_col`` if unique, otherwise a content hash and duplicate index."""
    if df.groupBy(key_col).count().filter(col("count") > 1).isEmpty():
        return df, col(key_col)
    # Duplicate rows are interchangeable, so any numbering works as long as a checkpoint keeps it stable.
    hashed_df = materialize(
        df.withColumns(
            {"_content": xxhash64(*df.columns), "_part": spark_partition_id()}
        )
    )
    numbered_df = with_running_totals(
        hashed_df, ["_content"], col("_part"), [key_col], {"_copy": lit(1)}
    )
    return materialize(numbered_df), struct("_content", "_copy")


def _compute_test_quotas(
    df: DataFrame, label_col: str, group_cols: Sequence[str], test_share: Fraction
) -> DataFrame:
    """Compute each stratum's ``_size`` and its ``_quota`` of test rows using exact integer arithmetic."""
    sizes_df = df.groupBy(*group_cols, label_col).agg(count("*").alias("_size"))
    total = F.sum(col("_size").cast("decimal(19, 0)"))
    window = Window.partitionBy(*group_cols)
    totals_df = sizes_df.withColumns(
        {"_all": total.over(window), "_so_far": total.over(window.orderBy(label_col))}
    )
    test_count_sql = f"((_all * {test_share.numerator} + {test_share.denominator - 1}) div {test_share.denominator})"

    def build_quota_sql(row_count_sql: str) -> str:
        return f"((2 * {test_count_sql} * ({row_count_sql}) + _all) div (2 * _all))"

    # Round the running totals rather than individual quotas so that the quotas sum to the exact test size.
    quota = expr(
        f"{build_quota_sql('_so_far')} - {build_quota_sql('_so_far - _size')} AS _quota"
    )
    return totals_df.select(
        struct(*group_cols, label_col).alias("_stratum"), "_size", quota
    )


def _compute_stratum_cutoffs(stratified_df: DataFrame) -> DataFrame:
    """Find the sort key at rank ``_quota`` in each stratum. Rows below the confidence band are only counted."""
    expected_rank = (col("_ticket.draw") / float(2**64) + 0.5) * col("_size")
    variance = col("_quota") * (1 - col("_quota") / col("_size"))
    margin = sqrt(2 * BAND_CONFIDENCE * variance) + 3 * BAND_CONFIDENCE
    sort_key_in_band = when(expected_rank >= col("_quota") - margin, col("_ticket"))
    return (
        stratified_df.filter(expected_rank <= col("_quota") + margin)
        .groupBy("_stratum", "_quota", sort_key_in_band.alias("_last_ticket"))
        .count()
        .withColumn(
            "_place",
            F.sum("count").over(Window.partitionBy("_stratum").orderBy("_last_ticket")),
        )
        .filter("_place = _quota AND _last_ticket IS NOT NULL")
        .select("_stratum", "_last_ticket")
    )


def stable_split(
    df: DataFrame, key_col: str, test_share: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``set_name`` in one scan, assigning each row to the test set with probability ``test_share``.

    For a given seed, the assignment depends only on the row's key, so it is stable as the corpus grows.
    """
    _validate_test_share(test_share)
    return df.select(
        "*", _set_name(random_fraction("split", seed, key_col) < test_share)
    )


def with_folds(
    df: DataFrame, key_col: str, num_folds: int = FOLDS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a uniformly distributed, 0-based cross-validation ``fold``."""
    return df.withColumn(
        "fold", pmod(random_long("fold", seed, key_col), lit(num_folds)).cast("int")
    )


def with_shuffled_index(
    df: DataFrame,
    group_cols: Sequence[str],
    key_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a contiguous, 0-based ``row_index`` in shuffled order within each group."""
    sort_key = random_long("shuffle", seed, *key_cols)
    bucket = range_bucket(
        sort_key, RANGES_PER_TASK * shuffle_partition_count(df.sparkSession)
    )
    numbered_df = with_running_totals(
        df, group_cols, bucket, [sort_key, *key_cols], {"_rows": lit(1)}
    )
    return numbered_df.select(*df.columns, (col("_rows") - 1).alias("row_index"))


def _set_name(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN).alias("set_name")


def _validate_test_share(test_share: float) -> None:
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")
