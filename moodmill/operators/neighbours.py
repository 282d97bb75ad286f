"""Nearest-neighbour search over word vectors."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, lit, named_struct, nanvl

from moodmill.operators.partitioning import collect_bounded, top_k

COMPARED_DECIMALS = 9
NEIGHBOUR_SCHEMA = "word string, place int, neighbour string, cosine double"


def nearest_words(vectors: DataFrame, query_words: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most similar other words in a ``word, vec`` table for each query word.

    ``place`` is the 1-based rank by cosine similarity, compared at nine decimals with ties broken by code point
    order. Zero vectors and unknown query words are skipped. Query vectors are inlined as literals in a single
    table scan, and each task keeps and emits only its local top ``k``, so the table can be of any size.
    """
    queries = collect_bounded(
        vectors.filter(col("word").isin(list(query_words))),
        len(query_words),
        "the sought words",
    )
    targets = [
        named_struct(
            *map(
                lit,
                (
                    "word",
                    row["word"],
                    "target",
                    row["vec"],
                    "length",
                    math.hypot(*row["vec"]),
                ),
            )
        )
        for row in queries.to_pylist()
        if any(row["vec"])
    ]
    if not targets:
        return vectors.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA)
    indices = range(len(queries["vec"][0]))
    squared_norm = " + ".join(f"double(vec[{i}]) * vec[{i}]" for i in indices)
    dot_product = " + ".join(f"target[{i}] * vec[{i}]" for i in indices)
    cosines = (
        vectors.selectExpr("word AS neighbour", "vec", f"sqrt({squared_norm}) AS norm")
        .select("*", inline(array(*targets)))
        .filter("norm > 0 AND neighbour != word")
        .selectExpr("word", "neighbour", f"({dot_product}) / (length * norm) AS cosine")
    )
    # Spark ranks NaN above all numbers and Arrow below them, so map it to infinity for a consistent order.
    similarity = nanvl(F.round("cosine", COMPARED_DECIMALS), lit(math.inf))
    candidates = _top_k_per_partition(cosines.withColumn("closeness", similarity), k)
    ranked = top_k(candidates, ["word"], [desc("closeness"), "neighbour"], k, "place")
    return ranked.select("word", "place", "neighbour", "cosine")


def _top_k_per_partition(pairs: DataFrame, k: int) -> DataFrame:
    """Keep a running top ``k`` per word across each partition's batches, avoiding the full sort a window needs."""

    def keep_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_keys = [
            ("word", "ascending"),
            ("closeness", "descending"),
            ("neighbour", "ascending"),
        ]
        top_batches = []
        for batch in batches:
            ranked = (
                pa.Table.from_batches([*top_batches, batch])
                .combine_chunks()
                .sort_by(sort_keys)
            )
            word_ids = (
                ranked["word"].combine_chunks().dictionary_encode().indices.to_numpy()
            )
            top_batches = ranked.filter(
                np.arange(len(word_ids)) - np.searchsorted(word_ids, word_ids) < k
            ).to_batches()
        yield from top_batches

    return pairs.mapInArrow(keep_top_k, pairs.schema)
