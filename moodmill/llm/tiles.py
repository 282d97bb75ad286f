"""Pairwise comparison within arbitrarily large groups, tiled to bound the size of each task."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from moodmill.llm.frames import broadcast_if_small, materialise

TileComparator = Callable[[pa.Table, pa.Table | None], pa.Table]


def compare_in_tiles(
    members: DataFrame,
    group: str,
    weight: Column,
    block_weight: int,
    compare: TileComparator,
    schema: str,
) -> DataFrame:
    """Run ``compare`` on blocks of each group's members, covering every pair with an inner member exactly once.

    ``members`` has an id ``node`` and a Boolean ``inner``; two outer members are never compared. Members
    are hash-partitioned into blocks of about ``block_weight``, and a task holds two blocks at a time.
    ``compare`` receives an inner block and either a later block or ``None`` for within-block pairs.
    It should return a summary per member rather than pairs.
    """
    is_inner = col("inner")
    inner_blocks = col("inner_blocks")
    outer_blocks = col("outer_blocks")
    block_counts = members.groupBy(group).agg(
        ceil(F.sum(when(is_inner, weight).otherwise(0)) / block_weight).alias(
            "inner_blocks"
        ),
        ceil(F.sum(when(is_inner, 0).otherwise(weight)) / block_weight).alias(
            "outer_blocks"
        ),
    )
    node_hash = xxhash64("node")
    block = when(is_inner, pmod(node_hash, inner_blocks)).otherwise(
        inner_blocks + pmod(node_hash, outer_blocks)
    )
    paired_blocks = sequence(
        lit(0), inner_blocks + when(is_inner, outer_blocks).otherwise(0) - 1
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        if tile["first"][0] == tile["second"][0]:
            return compare(tile, None)
        in_first_block = pc.equal(tile["block"], tile["first"])
        return compare(
            tile.filter(in_first_block), tile.filter(pc.invert(in_first_block))
        )

    return (
        members.join(
            broadcast_if_small(
                materialise(block_counts.filter(inner_blocks > 0), "blocks")
            ),
            group,
        )
        .select(
            *members.columns, block.alias("block"), explode(paired_blocks).alias("met")
        )
        .withColumns(
            {"first": least("block", "met"), "second": greatest("block", "met")}
        )
        .drop("met")
        .groupBy(group, "first", "second")
        .applyInArrow(compare_tile, schema)
    )
