"""Partition rows into shards of near-equal size without splitting a group.

Groups are ordered by a hash of their key. A binary search finds the smallest capacity at which
greedy packing fits into the requested number of shards, which determines the shard boundaries.

The search works on hash ranges rather than groups, and initially assumes that a range can be split
anywhere. Ranges that contain a boundary are refined by further aggregations until every boundary
falls between groups. The optimum of the relaxed problem is then feasible, and therefore optimal.
"""

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    from_json,
    get,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from moodmill.functions.draws import DEFAULT_SEED, range_bucket, random_long
from moodmill.llm.frames import materialise
from moodmill.operators.partitioning import with_running_totals
from moodmill.runtime import shuffle_partition_count

FIRST_BITS = 12
FINER_BITS = 8
# Each refinement collects at most 6 * 2**FINER_BITS hash ranges per shard to the driver.
MAX_SHARDS = 2048


class HashRange(NamedTuple):
    """Totals for the rows with a group hash in ``[low, high]``. Equal bounds mean a single group."""

    low: int
    high: int
    size: int
    rows: int

    @property
    def finer_shift(self) -> int:
        """The right shift that maps a hash to its subrange. Ranges with few rows are split into single groups."""
        if self.rows <= 2**FINER_BITS:
            return 0
        bits = min(FINER_BITS, (self.rows >> (FINER_BITS - 1)).bit_length())
        return max(0, (self.high - self.low).bit_length() - bits)


def assign_shards(
    df: DataFrame, shards: int, size: Column, group: Column, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive ``slot`` within it, replacing any columns with those names.

    Rows with the same ``group`` share a shard, and the largest shard is minimised given the hash order.
    A group that exceeds the capacity gets its own shard, so the others stay balanced. Slots are
    ordered by a hash of ``doc_id`` and the group, which spreads duplicates throughout their shard.

    Null group keys form one group, and a null or non-positive size counts as 1. Duplicate rows and null
    ids are assigned slots as usual. With fewer groups than shards, the trailing shards are empty. The
    input is materialised once, so pass only the columns needed in the output.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    hashed = df.select(
        struct("*").alias("row"),
        greatest(size.cast("bigint"), lit(1)).alias("size"),
        random_long("shard", seed, group).alias("place"),
        random_long("slot", seed, "doc_id", group).alias("draw"),
    )
    hashed = materialise(hashed, "line")
    sharded = hashed.withColumn(
        "shard", _count_at_most(_find_shard_start_hashes(hashed, shards), col("place"))
    )
    bucket = range_bucket(col("draw"), shuffle_partition_count(df.sparkSession))
    numbered = with_running_totals(
        sharded, ["shard"], bucket, ["draw"], {"slots": lit(1)}
    )
    output_row = (
        col("row").withField("shard", col("shard")).withField("slot", col("slots") - 1)
    )
    return numbered.select(output_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitions ``path/shard=<n>``, sorted by slot.

    A large shard is written by multiple tasks. Empty input produces no partition directories.
    """
    sort_cols = "shard", "slot"
    sharded.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(ranges: Sequence[HashRange], shards: int) -> list[int]:
    """Return the cumulative size at the end of each shard, using the smallest feasible capacity."""
    ends = list(accumulate(hash_range.size for hash_range in ranges))

    def pack(capacity: int) -> list[int]:
        boundaries = [0]
        while boundaries[-1] < ends[-1] and len(boundaries) <= shards:
            boundary = min(boundaries[-1] + capacity, ends[-1])
            index = bisect_left(ends, boundary)
            if boundary < ends[index] and ranges[index].low == ranges[index].high:
                start = ends[index] - ranges[index].size
                boundary = start if start > boundaries[-1] else ends[index]
            boundaries.append(boundary)
        return boundaries[1:]

    return pack(
        bisect_left(
            range(ends[-1] + 1),
            True,
            lo=1,
            key=lambda capacity: pack(capacity)[-1] == ends[-1],
        )
    )


def _find_shard_start_hashes(hashed: DataFrame, shards: int) -> list[int]:
    """Return the starting hash of every shard except the first."""
    ranges = _aggregate_hash_ranges(hashed, shiftright("place", 64 - FIRST_BITS))
    while ranges:
        ends = list(accumulate(hash_range.size for hash_range in ranges))
        boundaries = find_minimax_boundaries(ranges, shards)
        # Refining one boundary shifts the later ones slightly, so refine the neighbouring ranges too.
        split_indices = [
            index
            for boundary in boundaries
            if ends[index := bisect_left(ends, boundary)] != boundary
        ]
        to_refine = {
            hash_range
            for index in split_indices
            for hash_range in ranges[max(0, index - 1) : index + 2]
        }
        to_refine |= set(ranges) if len(ranges) < shards else set()
        to_refine = sorted(
            hash_range for hash_range in to_refine if hash_range.low < hash_range.high
        )
        if not to_refine:
            return [
                ranges[bisect_right(ends, b)].low
                for b in _split_largest_shards(boundaries, ends, shards)[:-1]
            ]
        ranges = sorted(
            [
                *set(ranges).difference(to_refine),
                *_refine_hash_ranges(hashed, to_refine),
            ]
        )
    return []


def _split_largest_shards(
    boundaries: list[int], ends: list[int], shards: int
) -> list[int]:
    """Halve the largest splittable shards to fill any shards that greedy packing left unused."""
    boundaries = list(boundaries)
    while len(boundaries) < min(shards, len(ends)):
        splittable = [
            (low, high)
            for low, high in pairwise([0, *boundaries])
            if ends[bisect_right(ends, low)] < high
        ]
        low, high = max(splittable, key=lambda shard: shard[1] - shard[0])
        split_points = ends[bisect_right(ends, low) : bisect_left(ends, high)]
        insort(boundaries, min(split_points, key=lambda end: abs(2 * end - low - high)))
    return boundaries


def _aggregate_hash_ranges(hashed: DataFrame, *group_cols: Column) -> list[HashRange]:
    totals = hashed.groupBy(*group_cols).agg(
        F.min("place"), F.max("place"), F.sum("size"), F.count("*")
    )
    return sorted(HashRange(*row[len(group_cols) :]) for row in totals.collect())


def _refine_hash_ranges(
    hashed: DataFrame, ranges: Sequence[HashRange]
) -> list[HashRange]:
    index, group_hash = col("index"), col("place")
    indexed = hashed.select(
        "place",
        "size",
        (_count_at_most([r.low for r in ranges], group_hash) - 1).alias("index"),
    )
    in_range = indexed.filter(
        group_hash <= get(_int_array_literal([r.high for r in ranges]), index)
    )
    shift = get(_int_array_literal([r.finer_shift for r in ranges]), index).cast("int")
    return _aggregate_hash_ranges(
        in_range, index, call_function("shiftright", group_hash, shift)
    )


def _int_array_literal(values: Sequence[int]) -> Column:
    """Build a constant array from a single literal rather than one literal per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def _count_at_most(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted ``bounds`` that are at most ``value``, using binary search."""
    lookup = _int_array_literal(bounds)
    steps = lit([2**bit for bit in range(len(bounds).bit_length(), -1, -1)])
    return aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(lookup, count + step - 1) <= value, count + step
        ).otherwise(count),
    )
