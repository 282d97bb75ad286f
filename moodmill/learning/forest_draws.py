"""Random forest sampling that uses Spark's own samplers, so a given seed produces the same forest as Spark ML.

PySpark does not wrap these samplers, so they are called in the JVM.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from moodmill.models.word_vectors import to_matrix
from moodmill.operators.partitioning import collect_bounded

# Maximum number of bins per feature, and the approximate sample size used to estimate their quantiles.
MAX_BINS = 32
QUANTILE_SAMPLE_ROWS = 10_000


def compute_split_thresholds(
    examples: DataFrame, num_rows: int, seed: int
) -> list[np.ndarray]:
    """Return ascending candidate split thresholds per feature. ``num_rows`` is the row count of ``examples``."""
    spark = examples.sparkSession
    features = examples.select("features")
    fraction = min(1.0, QUANTILE_SAMPLE_ROWS / num_rows)
    if fraction < 1:
        rng = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)
        sampled_rdd = features._jdf.javaRDD().sample(False, fraction, rng.nextInt())
        features = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, features._jdf.schema()),
            spark,
        )
    sample = collect_bounded(
        features, 2 * QUANTILE_SAMPLE_ROWS, "the sample behind the bins"
    )["features"].combine_chunks()
    return [
        _bin_edges(column, fraction * num_rows)
        for column in to_matrix(sample).T.astype(float)
    ]


def _bin_edges(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Return midpoints that form roughly equal-frequency bins. The sample is zero-padded to its expected size."""
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (zero_count := expected_size - counts.sum()) > 1e-9:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= MAX_BINS:
        return midpoints
    edges, target = [], expected_size / MAX_BINS
    for midpoint, (cumulative, next_cumulative) in zip(
        midpoints.tolist(), itertools.pairwise(counts.cumsum().tolist())
    ):
        if abs(cumulative - target) < abs(next_cumulative - target):
            edges.append(midpoint)
            target += expected_size / MAX_BINS
    return np.array(edges)


def bootstrap(spark: SparkSession, sizes: Sequence[int], seed: int) -> RDD[int]:
    """Return an RDD with one partition per size, holding sorted indices sampled with replacement from ``range(size)``."""
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    max_size = max(sizes)
    indices = (
        spark.range(max_size * len(sizes), numPartitions=len(sizes))
        .filter(col("id") % max_size < lit(list(sizes))[expr(f"id div {max_size}")])
        .selectExpr("0 AS stratum", f"id % {max_size} AS value")
    )
    pairs = getattr(indices._jdf, "as")(encoders.tuple(encoders.INT(), encoders.LONG()))
    pair_rdd = spark._jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
        pairs.javaRDD()
    )
    sampled_rdd = pair_rdd.sampleByKey(True, {0: 1.0}, seed + 1).values()
    # For single-number rows, this transfers to Python twice as fast as Arrow.
    return RDD(spark._jvm.SerDeUtil.javaToPython(sampled_rdd), spark.sparkContext)


class FeatureSubsetSampler:
    """Samples the candidate features for each node. Forests with the same seed share one cached sequence of subsets."""

    def __init__(self, spark: SparkSession, features: int, seed: int):
        self._jvm, self._features = spark._jvm, features
        self._random = spark._jvm.java.util.Random(seed)
        self._sample = (
            spark._jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
        )
        self._numbers = spark._jvm.PythonUtils.toSeq(list(range(features)))
        self._int = spark._jvm.scala.reflect.ClassTag.Int()
        self._spell = spark._jvm.java.util.Arrays.toString
        self._subsets, self._turns = [], {}

    def subsets(self, num_trees: int) -> Iterator[tuple[int, ...]]:
        """Yield ``ceil(sqrt(features))`` feature indices per node, or all features for a single-tree forest."""
        subset_size = (
            self._features if num_trees == 1 else math.ceil(math.sqrt(self._features))
        )
        for index in itertools.count():
            if subset_size == self._features:
                yield tuple(range(subset_size))
                continue
            if index == len(self._subsets):
                feature_indices = self._numbers.iterator()
                seed = self._random.nextLong()
                subset = self._sample(
                    feature_indices, subset_size, seed, self._int
                )._1()
                self._subsets.append(
                    tuple(map(int, self._spell(subset).strip("[]").split(",")))
                )
            yield self._subsets[index]

    def turns(self, tree_ids: Iterable[int]) -> list[int]:
        """Return the order in which trees get feature subsets below the root level: reverse Scala map iteration order."""
        tree_ids = frozenset(tree_ids)
        if tree_ids not in self._turns:
            scala_map = self._jvm.scala.collection.mutable.HashMap()
            scala_map.addAll(
                self._jvm.PythonUtils.toScalaMap(dict.fromkeys(tree_ids, 0))
            )
            self._turns[tree_ids] = [
                int(tree_id)
                for tree_id in scala_map.toMap(None).keys().mkString(" ").split()
            ][::-1]
        return self._turns[tree_ids]
