"""Tests for the vector range join against a brute-force reference."""

import math

import numpy as np
import pytest

from moodmill.llm import queries, queries_sql, vector_duplicates
from moodmill.llm.vector_duplicates import vector_duplicate_groups
from tests.comparing import assert_matches_sql, bag
from tests.llm.corpora import find_connected_components, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_vectors_with_duplicates(dimensions):
    """Generate random vectors, a third of which are exact, scaled or noisy copies of a single vector."""
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(600, dimensions))
    vectors[:50] = vectors[0]
    vectors[50:80] = vectors[0] * rng.uniform(0.1, 9, size=(30, 1))
    vectors[80:200] = vectors[0] + rng.normal(size=(120, dimensions)) * 0.25
    return rng.permutation(vectors)


@pytest.mark.parametrize(
    ("dimensions", "cell_rows"), [(2, 20), (3, 30), (5, 12), (64, 40), (5, 4096)]
)
def test_duplicate_groups_match_brute_force(spark, dimensions, cell_rows):
    vectors = generate_vectors_with_duplicates(dimensions)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    groups_df = vector_duplicate_groups(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), 0.95, cell_rows
    )
    assert bag(groups_df) == {
        (
            vec_id,
            adjacency[vec_id].sum(),
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        ): 1
        for vec_id in component_ids
    }


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    compared_rows = []
    original_compare = vector_duplicates.compare_in_tiles

    def compare_spy(members_df, *args):
        compared_rows.extend(members_df.filter("inner").select("node").collect())
        return original_compare(members_df, *args)

    monkeypatch.setattr(vector_duplicates, "compare_in_tiles", compare_spy)
    vectors = np.random.default_rng(1).normal(size=(900, 32))
    vectors[:300] = vectors[0] + vectors[:300] / 50
    groups_df = vector_duplicate_groups(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), cell_rows=30
    )
    assert bag(groups_df.filter("n_links > 0").select("n_links", "component_id")) == {
        (299, 0): 300
    }
    assert min(compared_rows).node == 300


def test_near_duplicate_vectors_matches_sql(spark, tmp_path):
    rows = [
        *enumerate(generate_vectors_with_duplicates(8).tolist()),
        (-1, None),
        (-2, [0.0] * 8),
        (-3, [math.nan] * 8),
        (-4, [None] * 8),
    ]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.near_duplicate_vectors(spark, str(tmp_path))
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_VECTORS_SQL, str(tmp_path))


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    same_direction = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [5e-324, 5e-324]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *same_direction,
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    expected = {
        (isolated_id, 0, isolated_id, True): 1
        for isolated_id in [*range(len(invalid_vectors)), 23, 24, None]
    }
    expected |= {(20, 3, 20, True): 2, (21, 3, 20, False): 1, (22, 3, 20, False): 1}
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    assert bag(vector_duplicate_groups(vectors_df, cell_rows=2)) == expected


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [3.0, -4.000000001])], SCHEMA
    )
    assert [
        row.component_id
        for row in sorted(vector_duplicate_groups(vectors_df, 0.6).collect())
    ] == [1, 1, 3]


def test_empty_input_returns_no_groups(spark):
    assert vector_duplicate_groups(spark.createDataFrame([], SCHEMA)).isEmpty()
