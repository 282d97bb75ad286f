"""Fitted classifiers. Each scores a matrix of text vectors and predicts 1 above its threshold.

Model size is determined by the hyperparameters, not by the amount of training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

LOGREG = "logreg"
RANDFOREST = "randforest"
SVC = "svc"
MODEL_NAMES = (LOGREG, RANDFOREST, SVC)

# Decision thresholds, applied to the margin for linear models and to the mean leaf probability for the forest.
THRESHOLDS = {LOGREG: 0.0, RANDFOREST: 0.5, SVC: 0.6}

NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "feature_no",
    "split_value",
    "left_no",
    "right_no",
    "negatives",
    "positives",
)
NODE_SCHEMA = (
    "tree_no int, node_no int, feature_no int, split_value double, "
    "left_no int, right_no int, negatives bigint, positives bigint"
)
MAX_FOREST_NODES = 2_000_000


def check_model_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if ``names`` is empty or contains an unknown model name."""
    if not names or not set(names) <= set(MODEL_NAMES):
        raise ValueError(
            f"choose models among {', '.join(MODEL_NAMES)}; got {list(names)}"
        )


@dataclass(frozen=True)
class LinearModel:
    """A logistic regression or a linear support vector classifier. Its score is the margin."""

    intercept: float
    weights: tuple[float, ...]
    threshold: float = 0.0

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's margin. Rows are summed independently, so batch position does not affect the result."""
        return (vectors * np.asarray(self.weights)).sum(axis=1) + self.intercept


@dataclass(frozen=True, eq=False)
class Forest:
    """A random forest stored as a table of ``NODE_COLUMNS``. Its score is the mean leaf probability across trees.

    Node 0 is a tree's root and leaves have ``feature_no`` -1. A vector takes the left branch if its value at
    ``feature_no`` is at most ``split_value``.
    """

    nodes: pd.DataFrame
    children: np.ndarray
    depths: np.ndarray
    threshold: float

    @classmethod
    def from_nodes(
        cls, nodes: pd.DataFrame, threshold: float = THRESHOLDS[RANDFOREST]
    ) -> "Forest":
        """Build a forest from a node table, resolving children to row indices. Leaves point to themselves."""
        nodes = nodes[list(NODE_COLUMNS)].sort_values(
            ["tree_no", "node_no"], ignore_index=True
        )
        index = pd.MultiIndex.from_frame(nodes[["tree_no", "node_no"]])
        is_internal = nodes["feature_no"].to_numpy() >= 0
        child_indices = [
            index.get_indexer(pd.MultiIndex.from_frame(nodes[["tree_no", side]]))
            for side in ("left_no", "right_no")
        ]
        children = np.where(is_internal, child_indices, np.arange(len(nodes))).T.copy()
        depths = np.full(len(nodes), -1)
        level = np.flatnonzero(nodes["node_no"] == 0)
        depth = 0
        if not level.size or (children < 0).any():
            raise ValueError(
                "a forest needs a root in each tree and both children of each inner node"
            )
        while level.size:
            if (depths[level] >= 0).any():
                raise ValueError("a node of the forest can be reached twice")
            depths[level] = depth
            level = children[level[is_internal[level]]].ravel()
            depth = depth + 1
        return cls(nodes, children, depths, threshold)

    @property
    def shares(self) -> np.ndarray:
        """The fraction of positive training examples at each node."""
        return (
            self.nodes["positives"]
            / (self.nodes["negatives"] + self.nodes["positives"])
        ).to_numpy()

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's mean leaf probability. Tree traversal is vectorized across rows, one level per step."""
        features = np.maximum(self.nodes["feature_no"].to_numpy(np.intp), 0)
        if features.max() >= vectors.shape[1]:
            raise ValueError(
                f"the forest needs vectors of more than {vectors.shape[1]} numbers"
            )
        splits = self.nodes["split_value"].to_numpy()
        probabilities = self.shares
        roots = np.flatnonzero(self.depths == 0)
        values = vectors.ravel()
        children = self.children.ravel()
        row_offsets = np.arange(len(vectors)) * vectors.shape[1]
        total = np.zeros(len(vectors))
        for root in roots:
            node = np.full(len(vectors), root)
            for _ in range(self.depths.max()):
                node = children[
                    2 * node + (values[row_offsets + features[node]] > splits[node])
                ]
            total += probabilities[node]
        return total / len(roots)


Classifier = LinearModel | Forest
