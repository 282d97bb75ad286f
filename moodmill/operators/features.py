"""Build text features from word vectors.

Frequent words use a broadcast lookup over Arrow batches, which needs no shuffle. A join would have to
explode every text and shuffle to regroup it, so it is used only for the rare words of a vocabulary
that exceeds the broadcast limit, and only for the texts that contain them.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
    zip_with,
)

from moodmill.functions.text import words
from moodmill.models.word_vectors import (
    WordVectors,
    from_matrix,
    mean_vectors,
    unknown_words,
)
from moodmill.runtime import materialize, shuffle_partition_count


def with_words(df: DataFrame, text_col: str, stop_words: Iterable[str]) -> DataFrame:
    """Add ``words``: the text's tokens after cleaning and stop word removal."""
    return df.withColumn("words", words(col(text_col), stop_words))


def with_features(df: DataFrame, vectors: WordVectors) -> DataFrame:
    """Replace ``words`` with ``features``: the mean word vector, counting unknown words as zero vectors.

    A text without words gets a zero vector.
    """
    lookup = vectors.broadcast

    @arrow_udf("array<double>")
    def text_vector(texts: pa.Array) -> pa.Array:
        return from_matrix(mean_vectors(lookup.value, texts))

    pooled = df.withColumn("features", text_vector("words"))
    if vectors.remainder is None:
        return pooled.drop("words")
    partial_df = pooled.withColumns(
        {"_length": size("words"), "_rare": _words_not_in_broadcast(vectors)}
    ).drop("words")
    sums = array(
        *(coalesce(F.sum(col("vec")[i]), lit(0.0)) for i in range(vectors.size))
    )
    full_mean = zip_with(
        "features", "_found", lambda mean, rare_sum: mean + rare_sum / col("_length")
    )
    return (
        _join_rare_words(partial_df, vectors.remainder, sums)
        .withColumn("features", coalesce(full_mean, "features"))
        .drop("_length", "_found")
    )


def with_unknown_words(df: DataFrame, vectors: WordVectors) -> DataFrame:
    """Add ``unknown``: the out-of-vocabulary ``words``, including duplicates, in no guaranteed order."""
    if vectors.remainder is None:
        return df.withColumn("unknown", _words_not_in_broadcast(vectors))
    missing_words = collect_list(when(col("vec").isNull(), col("word")))
    return (
        _join_rare_words(
            df.withColumn("_rare", _words_not_in_broadcast(vectors)),
            vectors.remainder,
            missing_words,
        )
        .withColumn("unknown", coalesce("_found", array()))
        .drop("_found")
    )


def _words_not_in_broadcast(vectors: WordVectors) -> Column:
    lookup = vectors.broadcast

    @arrow_udf("array<string>")
    def find_missing_words(texts: pa.Array) -> pa.Array:
        return unknown_words(lookup.value, texts)

    return find_missing_words("words")


def _join_rare_words(
    df: DataFrame, rare_vectors: DataFrame, agg_expr: Column
) -> DataFrame:
    """Replace ``_rare`` with ``_found``: ``agg_expr`` over the joined ``word`` and ``vec``, or null if no rare words.

    A word that was rare in training may be a hot key here, so the join is salted by row id. Each vector
    is replicated only to the salts its word occurs with. Row ids are checkpointed because they may
    change when a partition is recomputed.
    """
    indexed = materialize(df.withColumn("_row", monotonically_increasing_id()))
    passthrough_df = indexed.filter(size("_rare") == 0)
    rare_df = indexed.filter(size("_rare") > 0)
    salt = pmod(xxhash64("_row"), lit(shuffle_partition_count(df.sparkSession)))
    occurrences = rare_df.select(
        "_row", salt.alias("_salt"), explode("_rare").alias("word")
    )
    salted_vectors = (
        occurrences.select("word", "_salt")
        .distinct()
        .join(rare_vectors.hint("merge"), "word")
    )
    aggregated = (
        occurrences.join(salted_vectors.hint("merge"), ["word", "_salt"], "left")
        .groupBy("_row")
        .agg(agg_expr.alias("_found"))
    )
    joined = rare_df.join(aggregated.hint("merge"), "_row")
    return joined.unionByName(passthrough_df, allowMissingColumns=True).drop(
        "_row", "_rare"
    )
