"""Test connected components and tiled pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from moodmill.llm.components import EDGE_SCHEMA, connected_components
from moodmill.llm.tiles import compare_in_tiles
from moodmill.llm.workers import BoundedCache
from moodmill.runtime import session_settings
from tests.comparing import bag
from tests.llm.corpora import find_connected_components

_rng = random.Random(1)
GRAPHS = {
    "none": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "shuffled chain": list(pairwise(_rng.sample(range(-200, 200), 400))),
    "star around the largest": [(node, 999) for node in range(300)],
    "sparse": [(_rng.randrange(600), _rng.randrange(600)) for _ in range(400)],
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_finds_components_across_partitions(spark, graph):
    edges = GRAPHS[graph]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert bag(components_df) == {
        (node, root): 1 for node, root in expected.items() if node != root
    }


def test_pairs_with_inner_member_are_compared_once_in_bounded_tiles(spark):
    members = [
        (node, node // 90, node % 3 == 0 and node < 95)
        for node in [*range(100), 200, 201]
    ]

    def generate_pairs(left, right):
        left_nodes = left["node"].to_pylist()
        right_nodes = [] if right is None else right["node"].to_pylist()
        assert len(left_nodes) + len(right_nodes) <= 40
        pairs = (
            list(combinations(left_nodes, 2))
            if right is None
            else [(a, b) for a in left_nodes for b in right_nodes]
        )
        return pa.table(
            {
                "node": pa.array(map(min, pairs), pa.int64()),
                "partner": pa.array(map(max, pairs), pa.int64()),
            }
        )

    members_df = spark.createDataFrame(members, "node bigint, team int, inner boolean")
    expected = Counter(
        (a[0], b[0])
        for a, b in combinations(members, 2)
        if a[1] == b[1] and (a[2] or b[2])
    )
    assert (
        bag(
            compare_in_tiles(
                members_df, "team", lit(1), 10, generate_pairs, EDGE_SCHEMA
            )
        )
        == expected
    )


def test_cache_respects_capacity_and_retains_oldest_entries():
    cache = BoundedCache(str.upper, capacity=10)
    assert [cache[f"w{i}"] for i in range(100)] == [f"W{i}" for i in range(100)]
    assert cache["x" * 100] == "X" * 100
    assert len(cache) <= 10 and "w0" in cache and "x" * 100 not in cache
