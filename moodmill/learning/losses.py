"""Aggregate the losses, gradients and Hessians of multiple linear models in one pass over the examples.

Both losses are ``softness * softplus((offset - y * margin) / softness)``. Offset 0 and softness 1
give the logistic loss; offset 1 gives a smooth upper bound that tends to the hinge loss as the
smoothing parameter ``softness`` tends to 0.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from moodmill.models.word_vectors import to_matrix

NO_FOLD = -1
# Below this many partial sums per task, an extra aggregation level costs more than it saves.
MIN_FAN_IN = 16
ROWS_PER_BLOCK = 4096


class LossQuery(NamedTuple):
    """A request to evaluate a loss at ``point``, excluding the held-out fold. The last coefficient is the intercept."""

    held_out: int
    offset: float
    softness: float
    point: tuple[float, ...]


class LossResult(NamedTuple):
    """The result of a loss query, averaged over ``rows`` examples.

    At the minimum of the smoothed loss, the hinge objective is within ``duality_gap`` of its own minimum.
    """

    rows: int
    loss: float
    hinge: float
    duality_gap: float
    gradient: np.ndarray
    hessian: np.ndarray


def pack_examples(examples: DataFrame) -> DataFrame:
    """Pack examples into binary blocks of ``folds`` and ``signed``, which is ``y * [features, 1]`` with y -1 or 1.

    Each block reaches Python as one row and can be read directly as a matrix, which makes repeated scans cheap.
    """

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_PER_BLOCK):
                block = batch.slice(start, ROWS_PER_BLOCK)
                signs = 2 * block["label"].to_numpy() - 1
                folds = block["fold"].to_numpy().astype(np.int32)
                signed = np.column_stack(
                    [to_matrix(block["features"]) * signs[:, None], signs]
                )
                yield pa.record_batch(
                    {"folds": [folds.tobytes()], "signed": [signed.tobytes()]}
                )

    fold = col("fold") if "fold" in examples.columns else lit(0)
    typed_examples = examples.select(
        fold.alias("fold"), "features", col("label").cast("double")
    )
    return typed_examples.mapInArrow(pack_blocks, "folds binary, signed binary")


def plan_aggregation_levels(partitions: int, depth: int) -> tuple[int, ...]:
    """Return the task count for each intermediate level of a tree aggregation at most ``depth`` levels deep."""
    fan_in = max(MIN_FAN_IN, math.ceil(partitions ** (1 / depth)))
    levels = []
    while partitions > fan_in:
        partitions = math.ceil(partitions / fan_in)
        levels.append(partitions)
    return tuple(levels)


def measure(
    packed: DataFrame, levels: Sequence[int], queries: Sequence[LossQuery]
) -> list[LossResult]:
    """Evaluate all loss queries in one scan, tree-aggregating the partial sums through ``levels`` to limit fan-in."""
    num_coefficients = len(queries[0].point)
    shape = (len(queries), 4 + num_coefficients + num_coefficients * num_coefficients)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for index in range(batch.num_rows):
                signed = _numbers(batch["signed"].slice(index, 1)).reshape(
                    -1, num_coefficients
                )
                folds = np.frombuffer(batch["folds"][index].as_buffer(), np.int32)
                train_rows = {
                    fold: signed[folds != fold]
                    for fold in {query.held_out for query in queries}
                }
                sums += [
                    _block_sums(train_rows[query.held_out], query) for query in queries
                ]
        yield pa.record_batch({"sums": [sums.tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [_sum_batches(batches, shape).tobytes()]})

    partial_sums = packed.mapInArrow(aggregate_partition, "sums binary")
    for num_tasks in levels:
        partial_sums = partial_sums.repartition(num_tasks).mapInArrow(
            merge_partial_sums, "sums binary"
        )
    return [
        _build_loss_result(sums, num_coefficients)
        for sums in _sum_batches(partial_sums.toArrow().to_batches(), shape)
    ]


def _block_sums(signed: np.ndarray, query: LossQuery) -> np.ndarray:
    margin_violation = query.offset - signed @ np.asarray(query.point)
    hinge = np.maximum(margin_violation, 0).sum()
    exp_term = np.exp(-np.abs(margin_violation) / query.softness)
    sigmoid_tail = exp_term / (1 + exp_term)
    slope = np.where(margin_violation > 0, 1 - sigmoid_tail, sigmoid_tail)
    scaled = (
        signed * np.sqrt(sigmoid_tail * (1 - sigmoid_tail) / query.softness)[:, None]
    )
    totals = [
        len(signed),
        hinge + query.softness * np.log1p(exp_term).sum(),
        hinge,
        np.abs(margin_violation) @ sigmoid_tail,
    ]
    return np.concatenate([totals, -slope @ signed, (scaled.T @ scaled).ravel()])


def _build_loss_result(sums: np.ndarray, num_coefficients: int) -> LossResult:
    means = sums / max(sums[0], 1)
    return LossResult(
        int(sums[0]),
        *means[1:4].tolist(),
        means[4 : 4 + num_coefficients],
        means[4 + num_coefficients :].reshape(num_coefficients, num_coefficients)
    )


def _sum_batches(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    return sum(
        (_numbers(batch["sums"]).reshape(-1, *shape).sum(axis=0) for batch in batches),
        np.zeros(shape),
    )


def _numbers(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of a binary column as a flat array of doubles."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [values.offset, values.offset + len(values)]
    ]
    return np.frombuffer(data.slice(start, end - start))
