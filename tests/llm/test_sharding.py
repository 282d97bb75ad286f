"""Test minimax sharding against a brute-force search over all shard boundaries."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, octet_length

from moodmill.functions.draws import DEFAULT_SEED, random_long
from moodmill.llm import queries, sharding
from moodmill.llm.sharding import (
    HashRange,
    assign_shards,
    find_minimax_boundaries,
    write_shards,
)
from moodmill.runtime import session_settings
from tests.comparing import bag
from tests.llm.corpora import EDGE_CASE_ROWS


def get_validated_shard_sizes(rows, group_col):
    """Return sorted shard sizes, after asserting that slots are contiguous and no group spans multiple shards."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_col]].add(row.shard)
        shard_sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    return sorted(shard_sizes.values())


def count_required_shards(sizes, capacity):
    n_shards, shard_size = 1, 0
    for size in sizes:
        n_shards, shard_size = (
            (n_shards + 1, size)
            if shard_size + size > capacity
            else (n_shards, shard_size + size)
        )
    return n_shards


@given(st.lists(st.integers(1, 60), min_size=1, max_size=9), st.integers(1, 5))
def test_boundaries_minimise_max_shard_size(sizes, n_shards):
    boundaries = find_minimax_boundaries(
        [HashRange(i, i, size, 1) for i, size in enumerate(sizes)], n_shards
    )
    candidate_splits = combinations(range(1, len(sizes)), min(n_shards, len(sizes)) - 1)
    optimum = min(
        max(sum(sizes[a:b]) for a, b in pairwise([0, *split, len(sizes)]))
        for split in candidate_splits
    )
    assert len(boundaries) <= n_shards and boundaries[-1] == sum(sizes)
    assert max(b - a for a, b in pairwise([0, *boundaries])) == optimum


@pytest.mark.parametrize(("first_bits", "finer_bits"), [(12, 8), (2, 3)])
def test_hash_range_refinement_finds_minimum_capacity(
    spark, monkeypatch, first_bits, finer_bits
):
    monkeypatch.setattr(sharding, "FIRST_BITS", first_bits)
    monkeypatch.setattr(sharding, "FINER_BITS", finer_bits)
    rng = random.Random(1)
    rows = [
        (doc_id, rng.randrange(9000), int(rng.paretovariate(2) * 100))
        for doc_id in range(12_000)
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, team bigint, size bigint")
    df = df.withColumn("place", random_long("shard", DEFAULT_SEED, "team"))
    sharded_rows = assign_shards(df, 13, col("size"), col("team")).collect()
    size_by_hash = Counter()
    for row in sorted(sharded_rows, key=lambda row: row.place):
        size_by_hash[row.place] += row["size"]
    shard_sizes = get_validated_shard_sizes(sharded_rows, "team")
    assert (
        len(shard_sizes)
        == 13
        < count_required_shards(size_by_hash.values(), shard_sizes[-1] - 1)
    )


def test_hot_key_gets_own_shard_and_other_shards_stay_balanced(spark):
    df = spark.range(9000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS team", "10 AS size"
    )
    sharded_df = assign_shards(df, 21, col("size"), col("team"))
    shard_sizes = get_validated_shard_sizes(sharded_df.collect(), "team")
    assert (
        len(shard_sizes) == 21
        and shard_sizes[-1] == 30_000
        and shard_sizes[-2] <= 60_000 / 19 + 10
    )
    assert bag(assign_shards(df.repartition(5), 21, col("size"), col("team"))) == bag(
        sharded_df
    )


def test_equal_sizes_produce_no_empty_shards(spark):
    df = spark.range(41).selectExpr("id AS doc_id", "1 AS size")
    assert get_validated_shard_sizes(
        assign_shards(df, 40, col("size"), col("doc_id")).collect(), "doc_id"
    ) == [1] * 39 + [2]


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(900).toDF("doc_id"), 3, lit(1), col("doc_id")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(sharded_df, f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(300))


def test_query_produces_forty_balanced_shards(spark, large_dir):
    shard_sizes = get_validated_shard_sizes(
        queries.balanced_shards(spark, large_dir).collect(), "text_crc32"
    )
    assert len(shard_sizes) == 40 and shard_sizes[-1] < 1.05 * sum(shard_sizes) / 40


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    sharded_df = assign_shards(odd_docs, 3, octet_length("text"), col("text"))
    assert bag(sharded_df.drop("shard", "slot")) == bag(odd_docs)
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.balanced_shards(spark, str(tmp_path))
    assert len(get_validated_shard_sizes(result_df.collect(), "text_crc32")) == len(
        {text or "" for _, text, _ in EDGE_CASE_ROWS}
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(data) + 16, zlib.crc32(data), "bytes", None)
        for doc_id, data in encoded
    )
    assert bag(result_df.drop("shard", "slot")) == expected


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, 4, lit(1), col("text")).isEmpty()
