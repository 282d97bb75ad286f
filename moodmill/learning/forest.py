"""Fit multiple random forests using shared scans of the training data.

Trees grow level by level, and each scan of the examples computes a level for every forest and fold.
Spark ML's estimator produces the same trees, but repeats the binning, sampling and scans for each forest.
"""

import itertools
from collections.abc import Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from moodmill.functions.draws import DEFAULT_SEED
from moodmill.learning.forest_draws import (
    FeatureSubsetSampler,
    compute_split_thresholds,
)
from moodmill.learning.losses import NO_FOLD
from moodmill.learning.splits import (
    IMPURITIES,
    BootstrapSamples,
    Frontier,
    Split,
    TrainSet,
    find_best_splits,
    pack_binned_examples,
)
from moodmill.models.classifiers import NODE_COLUMNS, Forest
from moodmill.runtime import parallel_map

# Limits the split statistics held by each task. A level with more open nodes takes several scans.
NODES_PER_SCAN = 50_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    num_trees: int
    max_depth: int
    impurity: str = "gini"
    seed: int = DEFAULT_SEED


def fit_forest(examples: DataFrame, settings: ForestSettings) -> Forest:
    """Fit a single forest on all examples."""
    return fit_forest_folds(examples.withColumn("fold", lit(0)), [settings], [NO_FOLD])[
        0
    ][0]


def fit_forest_folds(
    examples: DataFrame, settings: Sequence[ForestSettings], folds: Sequence[int]
) -> list[list[Forest]]:
    """Fit one forest per configuration and held-out fold, training on all other folds."""
    for config in settings:
        if (
            config.num_trees < 1
            or config.max_depth < 0
            or config.impurity.lower() not in IMPURITIES
        ):
            raise ValueError(
                f"a forest needs trees, a depth from 0 and one of {', '.join(IMPURITIES)}; got {config}"
            )
    spark, examples = examples.sparkSession, examples.where(col("fold").isNotNull())
    train_set_by_fit = {
        (config, fold): TrainSet(fold, config.seed)
        for config, fold in itertools.product(settings, folds)
    }
    if not train_set_by_fit:
        return [[] for _ in settings]
    fold_sizes = dict(examples.groupBy("fold").count().collect())

    def compute_thresholds(train_set: TrainSet) -> list[np.ndarray]:
        num_rows = sum(
            size for fold, size in fold_sizes.items() if fold != train_set.held_out
        )
        if not num_rows:
            raise ValueError("a forest needs at least one example")
        return compute_split_thresholds(
            examples.where(col("fold") != train_set.held_out), num_rows, train_set.seed
        )

    train_sets = sorted(set(train_set_by_fit.values()))
    thresholds = dict(
        zip(train_sets, parallel_map(spark, compute_thresholds, train_sets))
    )
    packed = pack_binned_examples(
        examples,
        thresholds,
        sorted(
            {BootstrapSamples(config.num_trees, config.seed) for config in settings}
        ),
    )
    samplers = {
        seed: FeatureSubsetSampler(spark, len(thresholds[train_sets[0]]), seed)
        for seed in {config.seed for config in settings}
    }
    builders = {
        key: _grow_forest(
            key[0], train_set, thresholds[train_set], samplers[train_set.seed]
        )
        for key, train_set in train_set_by_fit.items()
    }
    forests = _grow_forests(packed, builders)
    return [[forests[config, fold] for fold in folds] for config in settings]


def _grow_forests(packed: DataFrame, builders: Mapping) -> dict:
    """Grow all forests in lockstep, deduplicating identical frontiers so their splits are computed once."""
    forests = {}
    pending = {key: next(builder) for key, builder in builders.items()}
    while pending:
        splits = {}
        for frontiers in _batch_frontiers(
            list(dict.fromkeys(itertools.chain(*pending.values())))
        ):
            splits.update(zip(frontiers, find_best_splits(packed, frontiers)))
        for key in list(pending):
            try:
                pending[key] = builders[key].send(
                    [splits[frontier] for frontier in pending.pop(key)]
                )
            except StopIteration as stop:
                forests[key] = stop.value
    return forests


def _batch_frontiers(frontiers: Sequence[Frontier]) -> Iterator[list[Frontier]]:
    cumulative_nodes = itertools.accumulate(
        len(frontier.subsets) for frontier in frontiers
    )
    for _, batch in itertools.groupby(
        zip(cumulative_nodes, frontiers), lambda entry: (entry[0] - 1) // NODES_PER_SCAN
    ):
        yield [frontier for _, frontier in batch]


def _grow_forest(
    settings: ForestSettings,
    train_set: TrainSet,
    thresholds: Sequence[np.ndarray],
    sampler: FeatureSubsetSampler,
) -> Generator[list[Frontier], list[list[Split]], Forest]:
    """Grow one forest, yielding the trees' frontiers at each level and receiving their best splits."""
    samples = BootstrapSamples(settings.num_trees, settings.seed)
    impurity = settings.impurity.lower()
    trees = [_Tree(settings.max_depth) for _ in range(samples.trees)]
    subsets = sampler.subsets(samples.trees)
    active_ids = list(reversed(range(samples.trees)))
    while active_ids:
        subsets_by_tree = {
            tree_id: tuple(itertools.islice(subsets, len(trees[tree_id].open)))
            for tree_id in active_ids
        }
        best_splits = yield [
            Frontier(
                samples,
                tree_id,
                train_set,
                impurity,
                trees[tree_id].levels,
                subsets_by_tree[tree_id],
            )
            for tree_id in active_ids
        ]
        for tree_id, splits in zip(active_ids, best_splits):
            trees[tree_id].deepen(splits, thresholds)
        active_ids = [
            tree_id for tree_id in sampler.turns(active_ids) if trees[tree_id].open
        ]
    rows = [
        (tree_id, *row)
        for tree_id, tree in enumerate(trees)
        for row in tree.root.rows(0)
    ]
    return Forest.from_nodes(pd.DataFrame(rows, columns=NODE_COLUMNS))


@dataclass(eq=False, slots=True)
class _Node:
    negatives: int = 0
    positives: int = 0
    feature: int = -1
    value: float = 0.0
    children: tuple["_Node", ...] = ()

    def rows(self, node_id: int) -> list[tuple]:
        """Flatten the subtree in preorder from ``node_id``, merging sibling leaves with the same majority class."""
        if self.children:
            left = self.children[0].rows(node_id + 1)
            right = self.children[1].rows(node_id + 1 + len(left))
            if (
                len(left) + len(right) > 2
                or len({child.positives > child.negatives for child in self.children})
                > 1
            ):
                node_row = (
                    node_id,
                    self.feature,
                    self.value,
                    left[0][0],
                    right[0][0],
                    self.negatives,
                    self.positives,
                )
                return [node_row, *left, *right]
        return [(node_id, -1, 0.0, -1, -1, self.negatives, self.positives)]


class _Tree:
    """A tree under construction. ``open`` holds its frontier nodes and ``levels`` the splits that lead to them."""

    def __init__(self, max_depth: int):
        self.max_depth, self.root = max_depth, _Node()
        self.open, self.levels = [self.root], ()

    def deepen(self, splits: Sequence[Split], thresholds: Sequence[np.ndarray]) -> None:
        """Split the open nodes. Impure children form the next frontier unless they reach ``max_depth``."""
        for node, split in zip(self.open, splits):
            node.negatives, node.positives = map(sum, zip(split.left, split.right))
            if split.feature >= 0 and self.max_depth:
                node.feature, node.value = (
                    split.feature,
                    thresholds[split.feature][split.last_bin],
                )
                node.children = _Node(*split.left), _Node(*split.right)
        impure_children = [
            child
            for node in self.open
            for child in node.children
            if child.negatives and child.positives
        ]
        frontier_indices = {
            child: index
            for index, child in enumerate(reversed(impure_children))
            if len(self.levels) + 1 < self.max_depth
        }
        level = (
            (
                max(node.feature, 0),
                split.last_bin,
                *(
                    frontier_indices.get(child, -1)
                    for child in node.children or (None, None)
                ),
            )
            for node, split in zip(self.open, splits)
        )
        self.open, self.levels = list(frontier_indices), (*self.levels, tuple(level))
