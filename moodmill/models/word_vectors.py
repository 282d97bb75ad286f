"""A word vector table and its in-memory lookup for use on executors."""

import itertools
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

# Vector dimension, and the minimum number of training occurrences for a word to enter the vocabulary.
VECTOR_SIZE = 25
MIN_COUNT = 15

MAX_BROADCAST_BYTES = 256 * 2**20
INDEX_BYTES_PER_WORD = 80

# A word index, and a matrix with one row per word plus a final zero row for out-of-vocabulary words.
Lookup = tuple[pd.Index, np.ndarray]


def frequency_band(vocabulary: DataFrame) -> Column:
    """Bucket each ``word`` into one of fewer than 512 frequency bands. Higher bands are more frequent.

    Uses ``occurrences`` if the column exists. Otherwise shorter words are assumed to be more frequent.
    """
    if "occurrences" in vocabulary.columns:
        return expr("floor(8 * log2(greatest(occurrences, 1)))")
    return expr("-least(length(word), 500)")


def summarise_bands(vocabulary: DataFrame, *agg_exprs: str) -> list[Row]:
    """Aggregate a vocabulary by frequency ``band`` and collect the results, most frequent band first."""
    bands = vocabulary.groupBy(frequency_band(vocabulary).alias("band")).agg(
        *map(expr, agg_exprs)
    )
    return sorted(bands.collect(), reverse=True)


def bands_within_budget(
    bands: Sequence[Row], cost_col: str, budget: int
) -> Sequence[Row]:
    """Return the leading bands whose cumulative cost does not exceed ``budget``."""
    return bands[
        : sum(
            total <= budget
            for total in itertools.accumulate(band[cost_col] for band in bands)
        )
    ]


class WordVectors:
    """Word vectors as a table of ``word string, vec array<float>`` and, optionally, ``occurrences``.

    A vocabulary grows with its corpus, so it is measured first. As many of its most frequent words as
    fit the limit are ``broadcast``, and the ``remainder`` stays a table.
    """

    def __init__(
        self, table: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.table = table
        self.max_broadcast_bytes = max_broadcast_bytes

    @cached_property
    def _bands(self) -> list[Row]:
        return summarise_bands(
            self.table,
            "min(size(vec)) AS shortest",
            "max(size(vec)) AS longest",
            f"sum(octet_length(word) + 4 * size(vec) + {INDEX_BYTES_PER_WORD}) AS bytes",
        )

    @cached_property
    def _first_band_left_out(self) -> int | None:
        broadcast_bands = bands_within_budget(
            self._bands, "bytes", self.max_broadcast_bytes
        )
        return (
            self._bands[len(broadcast_bands)].band
            if len(broadcast_bands) < len(self._bands)
            else None
        )

    @property
    def is_empty(self) -> bool:
        """Whether the vocabulary is empty."""
        return not self._bands

    @property
    def size(self) -> int:
        """The vector dimension."""
        sizes = {
            size for band in self._bands for size in (band.shortest, band.longest)
        } or {VECTOR_SIZE}
        if len(sizes) > 1:
            raise ValueError(
                f"word vectors have from {min(sizes)} to {max(sizes)} numbers"
            )
        return sizes.pop()

    @property
    def remainder(self) -> DataFrame | None:
        """The ``word, vec`` rows that do not fit in the broadcast, or ``None`` if all fit."""
        if self._first_band_left_out is None:
            return None
        return self.table.where(
            frequency_band(self.table) <= self._first_band_left_out
        ).select("word", "vec")

    @cached_property
    def broadcast(self) -> Broadcast[Lookup]:
        """A broadcast ``Lookup`` of the most frequent words, usually the entire vocabulary."""
        broadcast_df = self.table
        if self._first_band_left_out is not None:
            broadcast_df = broadcast_df.where(
                frequency_band(broadcast_df) > self._first_band_left_out
            )
        collected = broadcast_df.select("word", "vec").toArrow()
        values = collected["vec"].combine_chunks().flatten().to_numpy()
        matrix = np.concatenate([values, np.zeros(self.size, values.dtype)]).reshape(
            -1, self.size
        )
        index = pd.Index(collected["word"].to_pylist(), dtype=object)
        return self.table.sparkSession.sparkContext.broadcast((index, matrix))


def _lookup_words(
    index: pd.Index, texts: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode a batch so that each distinct word is looked up once.

    Returns the matrix row of each distinct word (-1 if unknown), the dictionary index of each token,
    and the number of tokens per text.
    """
    encoded = texts.flatten().dictionary_encode()
    matrix_rows = index.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))
    return (
        matrix_rows,
        encoded.indices.to_numpy().astype(np.intp),
        texts.value_lengths().fill_null(0).to_numpy(),
    )


def mean_vectors(lookup: Lookup, texts: pa.ListArray) -> np.ndarray:
    """Average the word vectors of each text, counting unknown words as zero vectors."""
    index, matrix = lookup
    matrix_rows, token_indices, lengths = _lookup_words(index, texts)
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    columns = np.ascontiguousarray(matrix[matrix_rows].T, dtype=np.float64)
    sums = np.stack(
        [
            np.bincount(text_indices, column[token_indices], len(texts))
            for column in columns
        ],
        axis=1,
    )
    return sums / np.maximum(lengths, 1)[:, None]


def unknown_words(lookup: Lookup, texts: pa.ListArray) -> pa.ListArray:
    """Return the words of each text that are missing from ``lookup``."""
    matrix_rows, token_indices, lengths = _lookup_words(lookup[0], texts)
    is_unknown = matrix_rows[token_indices] < 0
    offsets = np.r_[0, np.cumsum(is_unknown)][np.r_[0, np.cumsum(lengths)]]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), texts.flatten().filter(is_unknown)
    )


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """View an Arrow column of equal-length vectors as a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """View the rows of a matrix as an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
