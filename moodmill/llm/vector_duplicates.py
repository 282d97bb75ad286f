"""Group near-duplicate embeddings with an exact range join.

On the unit sphere, a cosine similarity of at least ``c`` means a distance of at most ``sqrt(2 - 2c)``,
the radius. Each vector is assigned to the cell of its nearest pivot, its home cell. The segment between
two vectors in different cells crosses the hyperplane bisecting their pivots, so by the triangle inequality
one vector of a linked pair lies within half a radius of that hyperplane. Vectors that close to a
hyperplane are replicated to the cell across it, so each cell can be joined independently. The choice
of pivots affects performance but never the result.

The vectors within half a radius of a pivot form its core and, by the same inequality, are all linked.
A large cluster of near-duplicates is likely to have a pivot sampled from it and become a core, whose
links are counted without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from moodmill.functions.draws import DEFAULT_SEED, random_fraction
from moodmill.llm.components import UnionFind, connected_components, with_component
from moodmill.llm.frames import broadcast_if_small, materialise
from moodmill.llm.tiles import compare_in_tiles

CELL_ROWS = 4096
MIN_PIVOTS = 8
MAX_PIVOT_ELEMENTS = 2**23
ELEMENTS_PER_MATMUL = 2**21
# Quantized coordinates have exact dot products, so all tasks compute the same cell assignments.
QUANTIZATION_STEP = 2.0**-24

CELL_ASSIGNMENT_SCHEMA = "home int, core boolean, cells array<int>"
LINK_COUNT_SCHEMA = "node bigint, partner bigint, n_links bigint"


def vector_duplicate_groups(
    vectors: DataFrame, min_cosine: float = 0.95, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each ``vec_id, embedding`` row.

    Rows are linked if their double-precision cosine similarity is at least ``min_cosine``. ``n_links``
    counts the other directly linked rows, ``component_id`` is the smallest id in the connected component,
    and ``kept`` flags the row with that id. Identical vectors are deduplicated for the join but count
    once per row, including duplicate rows. Vectors of different dimensions never link. Null, empty and
    zero vectors, vectors with a null or non-finite element, and rows with a null id have no links and are
    kept. If several vectors share an id, their links may be attributed to each other. Other columns are
    ignored, and empty input gives empty output.

    About one pivot is sampled per ``cell_rows`` distinct vectors, up to ``MAX_PIVOT_ELEMENTS`` elements in total.
    Oversized cells are joined in blocks, which return counts and a spanning forest instead of pairs.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    vec_id = col("vec_id").cast("bigint")
    vector = col("embedding")
    fingerprint = struct(
        xxhash64(vector).alias("high"), xxhash64(size(vector), vector).alias("low")
    )
    fingerprinted = vectors.select(
        vec_id.alias("vec_id"),
        vector.alias("vector"),
        when(vec_id.isNotNull() & _is_finite_nonzero(vector), fingerprint).alias(
            "fingerprint"
        ),
    )
    distinct = fingerprinted.filter(col("fingerprint").isNotNull()).groupBy(
        "fingerprint", "vector"
    )
    distinct = materialise(
        distinct.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "vectors",
    )
    link_counts = materialise(
        _join_cells(distinct.drop("fingerprint"), min_cosine, cell_rows), "tallies"
    )
    components = connected_components(link_counts.filter(col("node") != col("partner")))

    nodes = distinct.join(
        link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links")),
        "node",
        "left",
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    groups = with_component(nodes, components).select(
        "fingerprint", "component", n_links.alias("n_links")
    )
    component = coalesce("component", "vec_id")
    return fingerprinted.join(
        materialise(groups.filter(col("n_links") > 0), "groups"), "fingerprint", "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists(vector, lambda x: x != 0)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two so squaring cannot overflow."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_and_quantize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize and quantize each row. Summing squares sequentially gives the same norm on every machine."""
    return (
        np.rint(
            matrix / np.sqrt(np.cumsum(matrix**2, axis=1)[:, -1:]) / QUANTIZATION_STEP
        )
        * QUANTIZATION_STEP
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    dims = pc.list_value_length(vectors).to_numpy()
    return ((int(dim), np.flatnonzero(dims == dim)) for dim in np.unique(dims))


def _cosine_to_distance(min_cosine: float) -> float:
    return math.sqrt(2 - 2 * min_cosine)


def _quantization_tolerance(points: np.ndarray) -> float:
    """Return a strict upper bound on the distance error introduced by quantization."""
    return 2 * QUANTIZATION_STEP * math.sqrt(points.shape[1])


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(
        (points**2).sum(axis=1)[:, None]
        + (others**2).sum(axis=1)
        - 2 * points @ others.T
    )


def _cell_overlap_mask(
    points: np.ndarray,
    home_pivots: np.ndarray,
    pivots: np.ndarray,
    margin: float | np.ndarray,
) -> np.ndarray:
    """Check whether each point is within ``margin`` of the hyperplane between its home pivot and each other pivot."""
    similarity_gaps = (points * home_pivots).sum(axis=1)[:, None] - points @ pivots.T
    return similarity_gaps <= (
        margin + _quantization_tolerance(points)
    ) * _pairwise_distances(home_pivots, pivots)


def _filter_by_min_distance(points: np.ndarray, min_distance: float) -> np.ndarray:
    """Drop points that are within ``min_distance`` of any earlier point."""
    step = max(1, ELEMENTS_PER_MATMUL // len(points))
    keep_masks = []
    for start in range(0, len(points), step):
        too_close = _pairwise_distances(
            points[start : start + step], points[: start + step]
        ) <= min_distance + _quantization_tolerance(points)
        keep_masks.append(~np.tril(too_close, start - 1).any(axis=1))
    return points[np.concatenate(keep_masks)]


def _sample_pivots(
    distinct: DataFrame, radius: float, cell_rows: int
) -> dict[int, np.ndarray]:
    """Sample pivots per dimension, spaced so no two cores link. A dimension with no samples gets a single cell."""
    count, max_dim = distinct.agg(F.count("*"), F.max(size("vector"))).first()
    max_pivots = MAX_PIVOT_ELEMENTS // (max_dim or 1)
    is_sampled = random_fraction("pivot", DEFAULT_SEED, "node") * count < min(
        max_pivots, max(MIN_PIVOTS, count / cell_rows)
    )
    sample = (
        distinct.filter(is_sampled)
        .limit(max_pivots)
        .toArrow()
        .sort_by("node")["vector"]
    )
    return {
        dim: _filter_by_min_distance(
            _normalize_and_quantize(_to_scaled_matrix(sample.take(rows))), 2 * radius
        )
        for dim, rows in _group_by_dimension(sample)
    }


def _place(pivots: dict[int, np.ndarray], radius: float, vectors: pa.Array) -> pa.Array:
    """Assign each vector to cells, returning ``CELL_ASSIGNMENT_SCHEMA`` structs.

    Core vectors are not compared with replicas in their home cell, so their replication margin is a full radius.
    """
    home_cells = np.zeros(len(vectors), np.int32)
    in_core = np.zeros(len(vectors), bool)
    cells = [[0]] * len(vectors)
    for dim, rows in _group_by_dimension(vectors):
        if (dim_pivots := pivots.get(dim)) is not None:
            for batch in np.array_split(
                rows,
                min(len(rows), 1 + len(rows) * len(dim_pivots) // ELEMENTS_PER_MATMUL),
            ):
                points = _normalize_and_quantize(_to_scaled_matrix(vectors.take(batch)))
                home_cells[batch] = (points @ dim_pivots.T).argmax(axis=1)
                in_core[batch] = np.linalg.norm(
                    points - dim_pivots[home_cells[batch]], axis=1
                ) < radius / 2 - _quantization_tolerance(points)
                margin = np.where(in_core[batch], radius, radius / 2)[:, None]
                for row, overlaps in zip(
                    batch,
                    _cell_overlap_mask(
                        points, dim_pivots[home_cells[batch]], dim_pivots, margin
                    ),
                ):
                    cells[row] = np.flatnonzero(overlaps).tolist()
    assignments = {
        "home": home_cells,
        "core": in_core,
        "cells": pa.array(cells, pa.list_(pa.int32())),
    }
    return pa.record_batch(assignments).to_struct_array()


def _join_cells(distinct: DataFrame, min_cosine: float, cell_rows: int) -> DataFrame:
    radius = _cosine_to_distance(min_cosine)
    pivots = distinct.sparkSession.sparkContext.broadcast(
        _sample_pivots(distinct, radius, cell_rows)
    )

    @arrow_udf(CELL_ASSIGNMENT_SCHEMA)
    def assign_cells(vectors: pa.Array) -> pa.Array:
        return _place(pivots.value, radius, vectors)

    assigned = distinct.withColumns(
        {"length": size("vector"), "place": assign_cells("vector")}
    )
    assigned = materialise(
        assigned.select(*distinct.columns, "length", "place.*"), "placed"
    )
    cell_cols = {
        "cell": struct("length", "pivot"),
        "inner": (col("pivot") == col("home")) & ~col("core"),
    }
    members = (
        assigned.withColumn("pivot", explode("cells"))
        .withColumns(cell_cols)
        .drop("cells", "length", "pivot")
    )
    compare = partial(_count_block_links, pivots, min_cosine)
    link_counts = compare_in_tiles(
        members, "cell", lit(1), 2 * cell_rows, compare, LINK_COUNT_SCHEMA
    )
    return link_counts.union(_count_core_links(assigned.filter("core")))


def _count_core_links(members: DataFrame) -> DataFrame:
    cores = members.groupBy("length", "home").agg(
        F.min("node").alias("partner"), F.sum("copies").alias("total")
    )
    joined = members.join(
        broadcast_if_small(materialise(cores, "cores")), ["length", "home"]
    )
    return joined.select(
        "node", "partner", (col("total") - col("copies")).alias("n_links")
    )


def _count_block_links(
    pivots: Broadcast, min_cosine: float, first: pa.Table, second: pa.Table | None
) -> pa.Table:
    """Compare two blocks, or one with itself. Return each linked node's link count and component representative."""
    members = first if second is None else pa.concat_tables([first, second])
    nodes, copies, home_cells, in_core = (
        members[name].to_numpy() for name in ("node", "copies", "home", "core")
    )
    cell = members["cell"][0].as_py()
    matrix = _to_scaled_matrix(members["vector"])
    counts = np.zeros(len(nodes), np.int64)
    components = UnionFind(nodes)
    for rows, columns, link_mask in _iter_link_masks(
        matrix, len(first), second is None, min_cosine
    ):
        # Avoid double counting: a pair present in both home cells counts only in the lower-numbered one.
        if (
            from_lower_cell := (home_cells[columns] < cell["pivot"]) & ~in_core[columns]
        ).any():
            dim_pivots = pivots.value[cell["length"]]
            lower_pivots = dim_pivots[home_cells[columns[from_lower_cell]]]
            link_mask[:, from_lower_cell] &= ~_cell_overlap_mask(
                _normalize_and_quantize(matrix[rows]),
                dim_pivots[home_cells[rows]],
                lower_pivots,
                _cosine_to_distance(min_cosine) / 2,
            )
        counts[rows] += link_mask @ copies[columns]
        counts[columns] += copies[rows] @ link_mask
        components.link_matrix(rows, columns, link_mask)
    return pa.table(
        {"node": nodes, "partner": components.smallest_nodes(), "n_links": counts}
    ).filter(counts > 0)


def _iter_link_masks(
    matrix: np.ndarray, split: int, self_join: bool, min_cosine: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield small ``(rows, columns, mask)`` batches that cover each link in a tile exactly once.

    Rows before ``split`` are compared with each other if ``self_join``, otherwise with the remaining rows.
    A float32 prefilter, with a tolerance for rounding, prunes distant pairs before the float64 cosine check.
    """
    norms = np.linalg.norm(matrix, axis=1)
    offset = 0 if self_join else split
    normalized_f32 = (matrix / norms[:, None]).astype(np.float32)
    prefilter_threshold = min_cosine - (matrix.shape[1] + 2) * float(
        np.finfo(np.float32).eps
    )
    step = max(1, ELEMENTS_PER_MATMUL // len(matrix))
    for start in range(0, split, step):
        stop = min(start + step, split)
        first_column = max(offset, start)
        candidates = (
            normalized_f32[start:stop] @ normalized_f32[first_column:].T
            >= prefilter_threshold
        )
        if self_join:
            candidates[:, : stop - start] = np.triu(candidates[:, : stop - start], 1)
        row_mask = candidates.any(axis=1)
        column_mask = candidates.any(axis=0)
        rows = start + np.flatnonzero(row_mask)
        columns = first_column + np.flatnonzero(column_mask)
        if len(rows):
            cosines = (
                matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
            )
            yield rows, columns, candidates[row_mask][:, column_mask] & (
                cosines >= min_cosine
            )
