"""Find the best splits for the frontier nodes of many trees in a single pass over the examples.

Each feature value is stored as a one-byte code: twice its bin index (the number of thresholds below it) plus the label.
Tasks build partial histograms of the codes at each node, which are shuffled by tree and merged to select the splits.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from moodmill.learning.forest_draws import MAX_BINS, bootstrap
from moodmill.models.word_vectors import to_matrix
from moodmill.runtime import materialize, task_slots

NUM_BIN_CODES = 2 * MAX_BINS
ROWS_PER_BLOCK = 32_768
BLOCKS_PER_TASK = 12
BLOCK_SCHEMA = "part bigint, name string, block bigint, rows bigint, content binary"


class TrainSet(NamedTuple):
    """A training set that excludes the held-out fold, binned with the split thresholds for one seed."""

    held_out: int
    seed: int


class BootstrapSamples(NamedTuple):
    """The bootstrap samples of a forest's trees."""

    trees: int
    seed: int


class Frontier(NamedTuple):
    """The nodes of a tree that are still to be split, with each node's candidate features in ``subsets``.

    ``levels`` describes the tree above them. Each node stores its split feature, the last bin routed
    left, and the indices of its children in the next level (-1 for leaves).
    """

    bags: BootstrapSamples
    tree: int
    train_set: TrainSet
    impurity: str
    levels: tuple[tuple[tuple[int, int, int, int], ...], ...]
    subsets: tuple[tuple[int, ...], ...]


class Split(NamedTuple):
    """A node's best split, with (negative, positive) counts per child. ``feature`` is -1 if no split has any gain."""

    feature: int
    last_bin: int
    left: tuple[int, int]
    right: tuple[int, int]


class _Block(NamedTuple):
    part: int
    name: str
    block: int
    rows: int
    content: bytes


def _gini(shares: np.ndarray) -> np.ndarray:
    return 1 - shares[..., 0] ** 2 - shares[..., 1] ** 2


def _entropy(shares: np.ndarray) -> np.ndarray:
    # Use extended precision: the last digit breaks ties between splits, and NumPy's fast log has CPU-dependent rounding.
    log2_shares = np.log(np.where(shares > 0, shares, 1).astype(np.longdouble)).astype(
        float
    ) / math.log(2)
    return -(shares * log2_shares).sum(axis=-1)


IMPURITIES = {"gini": _gini, "entropy": _entropy}


def pack_binned_examples(
    examples_df: DataFrame,
    thresholds: Mapping[TrainSet, Sequence[np.ndarray]],
    bags: Sequence[BootstrapSamples],
) -> DataFrame:
    """Bin each training set by its ``thresholds`` and pack it into blocks, co-partitioned with the bootstrap weights."""
    spark = examples_df.sparkSession
    # Materialize because rows are sampled by position, and recomputing a partition may change their order.
    binned_df = materialize(
        reduce(
            DataFrame.union,
            (_build_binned_blocks(examples_df, *item) for item in thresholds.items()),
        )
    )
    row_counts_df = binned_df.groupBy("part", "name").agg(F.sum("rows").alias("rows"))
    max_rows_by_partition = dict(
        row_counts_df.groupBy("part").agg(F.max("rows")).collect()
    )
    partition_sizes = [
        max_rows_by_partition.get(part, 0)
        for part in range(max(max_rows_by_partition) + 1)
    ]
    block_offsets = [
        0,
        *itertools.accumulate(
            math.ceil(size / ROWS_PER_BLOCK) for size in partition_sizes
        ),
    ]
    num_waves = math.ceil(block_offsets[-1] / BLOCKS_PER_TASK / task_slots(spark))
    num_tasks = min(block_offsets[-1], num_waves * task_slots(spark))
    target_partition = (
        (lit(block_offsets)[col("part")] + col("block")) % num_tasks
    ).cast("int")
    bags_by_seed = (
        [bag for bag in bags if bag.seed == seed] for seed in {bag.seed for bag in bags}
    )
    blocks_df = reduce(
        DataFrame.union,
        (
            _build_bootstrap_blocks(spark, partition_sizes, group)
            for group in bags_by_seed
        ),
        binned_df,
    )
    return materialize(
        blocks_df.repartitionById(num_tasks, target_partition).sortWithinPartitions(
            "part", "block"
        )
    )


def find_best_splits(
    packed_df: DataFrame, frontiers: Sequence[Frontier]
) -> list[list[Split]]:
    """Find the best split for every frontier node in one scan. Only the selected splits are collected to the driver."""
    spark = packed_df.sparkSession

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(int)
        builders_by_bag = defaultdict(list)
        for frontier_id, frontier in enumerate(frontiers):
            builders_by_bag[str(frontier.bags), frontier.tree].append(
                (frontier_id, str(frontier.train_set), _HistogramBuilder(frontier))
            )
        for block in _iter_blocks(batches):
            for (bags, tree), builders in builders_by_bag.items():
                if bags not in block:
                    continue
                row_indices = np.flatnonzero(block[bags][:, tree] > 0)
                weights = block[bags][row_indices, tree].astype(float)
                for frontier_id, train_set, builder in builders:
                    if train_set in block:
                        end = np.searchsorted(row_indices, len(block[train_set]))
                        histograms[frontier_id] += builder.count(
                            block[train_set], row_indices[:end], weights[:end]
                        )
        for frontier_id, histogram in histograms.items():
            yield pa.record_batch(
                {"frontier": [frontier_id], "counts": [histogram.tobytes()]}
            )

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = defaultdict(int)
        for row in _iter_rows(batches):
            histograms[row["frontier"]] += np.frombuffer(
                row["counts"], np.int32
            ).astype(np.int64)
        for frontier_id, histogram in histograms.items():
            yield pa.record_batch(
                {
                    "frontier": [frontier_id],
                    "splits": [
                        _select_best_splits(frontiers[frontier_id], histogram).tobytes()
                    ],
                }
            )

    histograms_df = packed_df.mapInArrow(
        build_histograms, "frontier bigint, counts binary"
    ).repartition(task_slots(spark), "frontier")
    splits_by_frontier = dict(
        histograms_df.mapInArrow(
            select_splits, "frontier bigint, splits binary"
        ).collect()
    )
    # On very small datasets, a tree's bootstrap sample may be empty.
    no_split = np.array([-1, 0, 0, 0, 0, 0], np.int64).tobytes()
    tables = (
        np.frombuffer(splits_by_frontier.get(i, no_split), np.int64).reshape(-1, 6)
        for i in range(len(frontiers))
    )
    return [
        [Split(*row[:2], tuple(row[2:4]), tuple(row[4:])) for row in table.tolist()]
        for table in tables
    ]


def _build_binned_blocks(
    examples_df: DataFrame, train_set: TrainSet, bin_edges: Sequence[np.ndarray]
) -> DataFrame:
    block_size = ROWS_PER_BLOCK

    def encode_partition(
        part: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_Block]:
        builder = _BlockBuilder(part, train_set, block_size, len(bin_edges))
        for batch in batches:
            columns, labels = to_matrix(batch["features"]).T.copy(), batch[
                "label"
            ].to_numpy(zero_copy_only=False)
            if not (np.isfinite(columns).all() and np.isin(labels, (0, 1)).all()):
                raise ValueError(
                    "a forest needs finite features, and labels that are 0 or 1"
                )
            bins = [
                (column > edges[:, None]).sum(axis=0, dtype=np.uint8)
                for edges, column in zip(bin_edges, columns)
            ]
            yield from builder.add(2 * np.stack(bins, axis=1) + (labels[:, None] == 1))
        yield from builder.finish()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, partition_batches in itertools.groupby(
            filter(len, batches), lambda batch: batch["part"][0].as_py()
        ):
            yield from (
                pa.RecordBatch.from_pylist([block._asdict()])
                for block in encode_partition(part, partition_batches)
            )

    train_df = examples_df.filter(col("fold") != train_set.held_out)
    with_partition_id_df = train_df.select(
        "features", col("label").cast("double"), spark_partition_id().alias("part")
    )
    return with_partition_id_df.mapInArrow(encode_batches, BLOCK_SCHEMA)


def _build_bootstrap_blocks(
    spark: SparkSession,
    partition_sizes: Sequence[int],
    bags: Sequence[BootstrapSamples],
) -> DataFrame:
    """Build blocks of bootstrap weights. Bags with the same seed share their draws, reshaped to one column per tree."""
    block_size = ROWS_PER_BLOCK
    max_trees = max(bag.trees for bag in bags)

    def count_draws(part: int, sample: Iterator[int]) -> Iterator[_Block]:
        builders = [_BlockBuilder(part, bag, block_size, bag.trees) for bag in bags]
        last_index, last_count = 0, 0
        while len(
            sampled_indices := np.fromiter(
                itertools.islice(sample, block_size), np.int64
            )
        ):
            counts = np.bincount(sampled_indices - last_index)
            counts[0] += last_count
            # Carry over the last count, since the same index may continue in the next batch.
            last_index = last_index + len(counts) - 1
            last_count = counts[-1]
            for builder in builders:
                yield from builder.add(counts[:-1])
        for builder in builders if last_count else ():
            yield from builder.add(np.array([last_count]))
            yield from builder.finish()

    samples_rdd = bootstrap(
        spark, [num_rows * max_trees for num_rows in partition_sizes], bags[0].seed
    )
    return spark.createDataFrame(
        samples_rdd.mapPartitionsWithIndex(count_draws), BLOCK_SCHEMA
    )


class _BlockBuilder:
    """Buffers a partition's stream of uint8 values into blocks of ``size`` rows, each ``width`` bytes wide."""

    def __init__(
        self, part: int, source: TrainSet | BootstrapSamples, size: int, width: int
    ):
        self._part = part
        self._name = str(source)
        self._size = size
        self._width = width
        self._waiting = bytearray()
        self._numbers = itertools.count()

    def add(self, values: np.ndarray) -> Iterator[_Block]:
        """Append values to the buffer and yield any full blocks."""
        self._waiting += values.astype(np.uint8).tobytes()
        while len(self._waiting) >= self._size * self._width:
            yield self._cut(self._size)

    def finish(self) -> Iterator[_Block]:
        """Flush the buffer as a final block, zero-padding its last row."""
        if self._waiting:
            yield self._cut(math.ceil(len(self._waiting) / self._width))

    def _cut(self, num_rows: int) -> _Block:
        content = bytes(self._waiting[: num_rows * self._width]).ljust(
            num_rows * self._width, b"\0"
        )
        del self._waiting[: len(content)]
        return _Block(self._part, self._name, next(self._numbers), num_rows, content)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Yield each block's training set and bootstrap weight matrices, keyed by name."""
    for _, rows in itertools.groupby(
        _iter_rows(batches), lambda row: (row["part"], row["block"])
    ):
        yield {
            row["name"]: np.frombuffer(row["content"], np.uint8).reshape(
                row["rows"], -1
            )
            for row in rows
        }


class _HistogramBuilder:
    """Routes rows to frontier nodes and counts their codes. Each level has an extra slot for rows already in a leaf."""

    def __init__(self, frontier: Frontier):
        self._steps = []
        for level, next_level in zip(
            frontier.levels, [*frontier.levels[1:], frontier.subsets]
        ):
            feature, last_bin, left, right = np.array([*level, (0, 0, -1, -1)]).T[
                :, :, None
            ]
            children = np.where(
                np.arange(NUM_BIN_CODES) // 2 <= last_bin, left, right
            ) % (len(next_level) + 1)
            self._steps.append((feature.ravel(), children.ravel()))
        self._subsets = np.array([*frontier.subsets, frontier.subsets[0]]).T.copy()

    def count(
        self, codes: np.ndarray, row_indices: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the row weights by candidate feature index, node and bin code."""
        row_offsets, node, num_slots = (
            row_indices * codes.shape[1],
            0,
            self._subsets.shape[1],
        )
        for features, children in self._steps:
            node = children.take(
                node * NUM_BIN_CODES + codes.take(row_offsets + features.take(node))
            )
        node_offset = node * NUM_BIN_CODES
        cells = (
            node_offset + codes.take(row_offsets + features.take(node))
            for features in self._subsets
        )
        counts = np.array(
            [np.bincount(cell, weights, num_slots * NUM_BIN_CODES) for cell in cells],
            np.int32,
        )
        return counts[:, :-NUM_BIN_CODES]


def _select_best_splits(frontier: Frontier, histogram: np.ndarray) -> np.ndarray:
    """Return each node's highest-gain split as a row of ``Split`` fields. Ties go to the first candidate."""
    subsets = np.array(frontier.subsets)
    nodes = np.arange(len(frontier.subsets))
    left = (
        histogram.reshape(-1, len(nodes), MAX_BINS, 2)
        .cumsum(axis=2)
        .swapaxes(0, 1)
        .reshape(len(nodes), -1, 2)
    )
    parent = left[:, -1:]
    right = parent - left

    def weighted_impurity(class_counts: np.ndarray) -> np.ndarray:
        num_rows = class_counts.sum(axis=2)
        return (
            num_rows
            / parent.sum(axis=2).clip(1)
            * IMPURITIES[frontier.impurity](class_counts / num_rows.clip(1)[..., None])
        )

    gains = np.where(
        left.any(axis=2) & right.any(axis=2),
        weighted_impurity(parent) - weighted_impurity(left) - weighted_impurity(right),
        0,
    )
    best = gains.argmax(axis=1)
    subset_index, last_bin = np.divmod(best, MAX_BINS)
    features = np.where(gains[nodes, best] > 0, subsets[nodes, subset_index], -1)
    return np.column_stack(
        [features, last_bin, left[nodes, best], right[nodes, best]]
    ).astype(np.int64)
