"""Test LSH forest near-duplicate detection against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodmill.llm import queries, queries_sql
from moodmill.llm.components import EDGE_SCHEMA
from moodmill.llm.crowds import SET_WEIGHT, find_remaining_edges
from moodmill.llm.minhash import (
    LshForestSettings,
    MinHasher,
    Resemblance,
    find_prefix_neighbours,
)
from moodmill.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_matches_sql, bag
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    PLAIN_TEXT,
    create_documents_df,
    replace_random_words,
    generate_words,
    find_connected_components,
)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def brute_force_near_duplicates(texts, threshold):
    shingles = {
        doc_id: shingle_set(text, threshold.shingle_words)
        for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold.percent * len(shingles[a] | shingles[b])
    ]
    return {
        doc_id: (len(shingles[doc_id]), component_id)
        for doc_id, component_id in find_connected_components(shingles, edges).items()
    }


def generate_mixed_corpus():
    """Generate a large cluster of near-threshold variants, sliding windows, pairs, boilerplate and short texts."""
    base_words = generate_words(10, 150)
    chain_words = generate_words(11, 400)
    boilerplate = " ".join(generate_words(12, 60))
    texts = [
        replace_random_words(base_words, seed, seed % 9) for seed in range(250)
    ] + [" ".join(base_words).upper()] * 100
    texts += [" ".join(chain_words[start : start + 120]) for start in range(0, 280, 7)]
    texts += [
        replace_random_words(generate_words(100 + pair, 120), pair, edits)
        for pair in range(40)
        for edits in (0, pair % 6)
    ]
    texts += [
        f"{boilerplate} {' '.join(generate_words(200 + seed, seed % 15))}"
        for seed in range(80)
    ]
    texts += ["a", "A", "a b", "a\nb", "b a", "a b c", "É", "é", "", None]
    random.Random(1).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("resemblance", [Resemblance(3, 85), Resemblance()], ids=str)
def test_groups_match_brute_force(spark, resemblance):
    texts = generate_mixed_corpus()
    groups = find_near_duplicate_groups(
        create_documents_df(spark, texts.items()), resemblance
    ).collect()
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in groups
    } == brute_force_near_duplicates(texts, resemblance)
    assert all(row.kept == (row.doc_id == row.component_id) for row in groups)


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.near_duplicate_documents(spark, small_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_DOCUMENTS_SQL, small_dir)


def test_threshold_is_exact_and_applies_to_full_text(spark):
    words = [f"w{i}" for i in range(100)]
    prefix = LONG_TEXT[: len(LONG_TEXT) // 2]
    texts = [
        words,
        words[:85],
        words[16:],
        [prefix, *generate_words(7, 9)],
        [prefix, *map(str, range(9000))],
        [prefix],
    ]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(map(" ".join, texts))), Resemblance(1, 85)
    )
    assert [row.component_id for row in sorted(groups_df.collect())] == [
        0,
        0,
        2,
        3,
        4,
        3,
    ]


def test_handles_edge_case_rows(odd_docs):
    assert bag(find_near_duplicate_groups(odd_docs).drop("text_hash")) == Counter(
        (doc_id, len(shingle_set(text, 5)), 1 if doc_id == 2 else doc_id, doc_id != 2)
        for doc_id, text, _ in EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert bag(deduplicated_df) == dict.fromkeys(
        bag(odd_docs.filter("doc_id IS DISTINCT FROM 2")), 1
    )


def test_keeps_distinct_texts_with_same_id(spark):
    assert (
        drop_near_duplicates(
            create_documents_df(spark, [(1, PLAIN_TEXT), (1, "another text")])
        ).count()
        == 2
    )


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()


def test_oversized_bucket_split_into_blocks_matches_brute_force(spark):
    threshold = Resemblance(3, 85)
    base_words = generate_words(10, 150)
    texts = {
        seed: replace_random_words(base_words, seed, 1 + seed % 5)
        for seed in range(120)
    }
    rows = [
        (node, threshold.shingles(text.encode()).tolist())
        for node, text in texts.items()
    ]
    shingles_df = spark.createDataFrame(rows, "node bigint, shingles array<bigint>")
    known_edges = [(node, 0) for node in range(5, 120, 5)]
    bucket_df = shingles_df.selectExpr("node", "7L AS crowded_root")
    components_df = spark.createDataFrame(known_edges, EDGE_SCHEMA)
    new_edges = find_remaining_edges(
        bucket_df, shingles_df, components_df, threshold, block_weight=10 * SET_WEIGHT
    ).collect()
    expected = {
        node: component_id
        for node, (_, component_id) in brute_force_near_duplicates(
            texts, threshold
        ).items()
    }
    assert find_connected_components(texts, known_edges + new_edges) == expected
    assert 1 < len(set(expected.values())) < 96


def test_root_collision_rate_matches_theoretical_probability():
    forest_settings = LshForestSettings()
    threshold = Resemblance(3, 85)
    rng = np.random.default_rng(1)
    hasher = MinHasher(forest_settings, threshold)
    unions = rng.integers(-(2**63), 2**63 - 1, size=(1500, 40))
    collisions = np.array(
        [
            hasher.labels(union[:37])[0] == hasher.labels(union[3:])[0]
            for union in unions
        ]
    )
    assert collisions.mean() == pytest.approx(
        0.85 ** forest_settings.root_levels(threshold), abs=0.01
    )
    assert collisions.any(axis=1).all()


@given(
    st.lists(
        st.tuples(
            st.integers(0, 5), st.sampled_from([-(2**60), 0, 1, 256, 2**56, 2**56 + 1])
        ),
        max_size=30,
    )
)
def test_entries_with_same_root_are_paired_or_flagged_as_oversized_bucket(labels):
    labels = sorted(labels)
    columns = {
        "root": [root for root, _ in labels],
        "path": [path for _, path in labels],
        "node": range(len(labels)),
    }
    entries = pa.record_batch(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    pairs = {
        (row["node"], row["partner"])
        for row in find_prefix_neighbours(entries, 4).to_pylist()
    }
    assert len(pairs) <= 4 * len(labels)
    for low, high in combinations(range(len(labels)), 2):
        if labels[low][0] == labels[high][0]:
            assert (high, low) in pairs or {(low, None), (high, None)} <= pairs
        else:
            assert (high, low) not in pairs
