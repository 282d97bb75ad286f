"""Exact search for near-duplicate edges in the dense regions of an LSH forest.

Comparing neighbours connects most near-duplicates in a dense region, but can miss a shingle set that is
similar to only a few others. This module finds those edges while avoiding comparisons of connected sets.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, struct

from moodmill.llm.components import EDGE_SCHEMA, UnionFind, with_component
from moodmill.llm.frames import materialise
from moodmill.llm.minhash import Resemblance
from moodmill.llm.tiles import compare_in_tiles

# Added to each set's shingle count so that the block weight also limits the number of sets per block.
SET_WEIGHT = 1000
BLOCK_WEIGHT = 1_000_000
SHINGLES_PER_PRODUCT = 2048


def find_remaining_edges(
    dense_nodes: DataFrame,
    shingle_sets: DataFrame,
    star_edges: DataFrame,
    resemblance: Resemblance,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return edges connecting all near-duplicates that share a dense root but are disconnected in ``star_edges``.

    ``dense_nodes`` has columns ``node, crowded_root`` and ``shingle_sets`` has ``node, shingles``. Roots with
    the same minimum component id form one comparison group (``crowd``), to avoid repeating comparisons
    in every tree. Pairs within a group's largest component are skipped.
    """
    members = with_component(dense_nodes, star_edges)
    unresolved_roots = _filter_multi_component_groups(
        members, "crowded_root"
    ).withColumnRenamed("first_component", "crowd")
    unresolved_roots = materialise(unresolved_roots, "divided-roots")
    if unresolved_roots.isEmpty():
        return star_edges.limit(0)
    members = members.join(unresolved_roots, "crowded_root").groupBy("node")
    members = members.agg(
        F.min("component").alias("component"), collect_set("crowd").alias("crowds")
    )
    members = materialise(members.join(shingle_sets, "node"), "crowded")
    candidates = _filter_candidate_sets(members, resemblance).join(
        members.select("node", "crowds", "shingles"), "node"
    )
    candidates = materialise(candidates, "contenders").withColumn(
        "crowd", explode("crowds")
    )
    group_stats = (
        candidates.groupBy("crowd", "component")
        .agg(count("*").alias("members"), F.min("size").alias("size"))
        .groupBy("crowd")
        .agg(
            F.max(struct("members", "component"))["component"].alias("largest"),
            F.min("size").alias("least_size"),
        )
    )
    to_compare = (
        candidates.join(materialise(group_stats, "crowds"), "crowd")
        .filter(resemblance.holds(col("contested"), col("size"), col("least_size")))
        .select(
            "crowd",
            "node",
            "shingles",
            (col("component") != col("largest")).alias("inner"),
        )
    )
    weight = F.size("shingles") + SET_WEIGHT
    compare = partial(_link_blocks, resemblance)
    return compare_in_tiles(
        materialise(to_compare, "compared"),
        "crowd",
        weight,
        block_weight,
        compare,
        EDGE_SCHEMA,
    )


def _filter_multi_component_groups(df: DataFrame, key: str) -> DataFrame:
    bounds = df.groupBy(key).agg(
        F.min("component").alias("first_component"), F.max("component").alias("last")
    )
    return bounds.filter(col("first_component") < col("last")).drop("last")


def _filter_candidate_sets(members: DataFrame, resemblance: Resemblance) -> DataFrame:
    """Keep sets that share enough shingles with other components (``contested``) to possibly meet the threshold.

    This prunes, in linear time, texts that fall in a dense region only because of shared boilerplate.
    """
    size = F.size("shingles").cast("bigint").alias("size")
    shingles = members.select("node", "component", size, "shingles").withColumn(
        "shingles", explode("shingles")
    )
    shared_shingles = materialise(
        _filter_multi_component_groups(shingles, "shingles").select("shingles"),
        "contested",
    )
    counts = (
        shingles.join(shared_shingles, "shingles", "left_semi")
        .groupBy("node", "component", "size")
        .agg(count("*").alias("contested"))
    )
    return counts.filter(
        resemblance.holds(col("contested"), col("size"), col("contested"))
    )


class _ShingleBlock:
    """A block of shingle sets, flattened into a sorted array with the set index of each shingle."""

    def __init__(self, members: pa.Table):
        self.sizes = (
            pc.list_value_length(members["shingles"]).to_numpy().astype(np.int64)
        )
        shingles = pc.list_flatten(members["shingles"]).to_numpy()
        order = np.argsort(shingles)
        self.shingles, self.owners = (
            shingles[order],
            np.repeat(np.arange(len(self.sizes)), self.sizes)[order],
        )

    def incidence(self, shingles: np.ndarray) -> np.ndarray:
        """Return the binary set-by-shingle incidence matrix for ``shingles``, which must be sorted."""
        span = slice(
            np.searchsorted(self.shingles, shingles[0]),
            np.searchsorted(self.shingles, shingles[-1], "right"),
        )
        columns = np.searchsorted(shingles, self.shingles[span])
        present = shingles[columns] == self.shingles[span]
        matrix = np.zeros((len(self.sizes), len(shingles)), np.float32)
        matrix[self.owners[span][present], columns[present]] = 1
        return matrix


def _link_blocks(
    resemblance: Resemblance, first: pa.Table, second: pa.Table | None
) -> pa.Table:
    left = _ShingleBlock(first)
    nodes = first["node"].to_numpy()
    if second is None:
        right = left
        shared_shingles = np.unique(
            left.shingles[1:][left.shingles[1:] == left.shingles[:-1]]
        )
    else:
        right = _ShingleBlock(second)
        nodes = np.concatenate([nodes, second["node"].to_numpy()])
        shared_shingles = np.intersect1d(left.shingles, right.shingles)
    overlaps = np.zeros((len(left.sizes), len(right.sizes)))
    for start in range(0, len(shared_shingles), SHINGLES_PER_PRODUCT):
        batch = shared_shingles[start : start + SHINGLES_PER_PRODUCT]
        overlaps += left.incidence(batch) @ right.incidence(batch).T
    components = UnionFind(nodes)
    rows = np.arange(len(left.sizes))
    columns = np.arange(len(nodes) - len(right.sizes), len(nodes))
    components.link_matrix(
        rows, columns, resemblance.holds(overlaps, left.sizes[:, None], right.sizes)
    )
    return pa.table(components.spanning_links())
