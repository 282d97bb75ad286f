"""Connected components, computed in memory within a task or distributed over an edge table."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from moodmill.llm.frames import materialise

EDGE_SCHEMA = "node bigint, partner bigint"
POINTER_JUMPS_PER_STEP = 4


class UnionFind:
    """Vectorised union-find over the indices of an array of node ids."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self.leaders = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of indices. Afterwards ``leaders`` maps each index to the lowest index in its component."""
        while (disjoint := self.leaders[left] != self.leaders[right]).any():
            left = self.leaders[left[disjoint]]
            right = self.leaders[right[disjoint]]
            np.minimum.at(
                self.leaders, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self.leaders[self.leaders], self.leaders
            ):
                self.leaders = grandparents

    def link_matrix(
        self, rows: np.ndarray, columns: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Union indices from a Boolean adjacency matrix without enumerating its mostly redundant edges."""
        while (
            unmerged := adjacency & (self.leaders[rows, None] != self.leaders[columns])
        ).any():
            row_mask = unmerged.any(axis=1)
            column_mask = unmerged.any(axis=0)
            self.link(rows[row_mask], columns[unmerged.argmax(axis=1)[row_mask]])
            self.link(rows[unmerged.argmax(axis=0)[column_mask]], columns[column_mask])

    def smallest_nodes(self) -> np.ndarray:
        """Return, for each index, the smallest node id in its component."""
        min_nodes = self.nodes.copy()
        np.minimum.at(min_nodes, self.leaders, self.nodes)
        return min_nodes[self.leaders]

    def spanning_links(self) -> pa.RecordBatch:
        """Return edges that preserve connectivity by linking each component's smallest node to its other nodes."""
        min_nodes = self.smallest_nodes()
        is_leaf = min_nodes != self.nodes
        return pa.record_batch(
            {"node": self.nodes[is_leaf], "partner": min_nodes[is_leaf]}
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["partner"].to_numpy()])
        for batch in batches
    ]:
        nodes, indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        components = UnionFind(nodes)
        components.link(*indices.reshape(2, -1))
        yield components.spanning_links()


def _find_shortcuts(edges: DataFrame) -> DataFrame:
    """Return ``partner, shortcut`` for nodes that break the star shape by having an out-edge plus any other edge."""
    out_edges = edges.select(
        col("node").alias("partner"), col("partner").alias("shortcut")
    )
    return (
        out_edges.unionByName(edges.select("partner"), allowMissingColumns=True)
        .groupBy("partner")
        .agg(F.min("shortcut").alias("shortcut"), count("*").alias("ends"))
        .filter(col("shortcut").isNotNull() & (col("ends") > 1))
        .drop("ends")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each node to the smallest node in its component, which has no row of its own.

    Two steps alternate until every component is a star, as in Kiveris et al., "Connected Components in
    MapReduce and Beyond". Each task contracts the edges in its partition, then a few rounds of pointer
    jumping shorten long chains by a constant factor. Edges are partitioned by their larger endpoint,
    so the centre of a large component never becomes a hot key.
    """
    edges = edges.select(
        greatest("node", "partner").alias("node"),
        least("node", "partner").alias("partner"),
    )
    while True:
        edges = materialise(
            edges.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA), "links"
        )
        shortcuts = materialise(_find_shortcuts(edges), "detours")
        if shortcuts.isEmpty():
            return edges
        next_partner = coalesce("shortcut", "partner").alias("partner")
        for _ in range(POINTER_JUMPS_PER_STEP):
            edges = edges.join(shortcuts, "partner", "left").select(
                "node", next_partner
            )


def with_component(
    df: DataFrame,
    star_edges: DataFrame,
    node_col: str = "node",
    output_col: str = "component",
) -> DataFrame:
    """Add the component id of each row's node, given the result of ``connected_components``."""
    components = star_edges.select(
        col("node").alias(node_col), col("partner").alias(output_col)
    )
    return df.join(components, node_col, "left").withColumn(
        output_col, coalesce(output_col, node_col)
    )
