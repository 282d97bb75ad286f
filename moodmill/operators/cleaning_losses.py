"""Measure how much each text preprocessing step removes."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode_outer,
    expr,
    forall,
    inline_outer,
    lit,
    posexplode_outer,
    struct,
    when,
)

from moodmill.functions.text import CLEANING_STEPS, is_stop_word, tokenize

TEXT_STAGES = ("raw", *CLEANING_STEPS)
FINAL_STAGE = TEXT_STAGES[-1]
STAGES = (*TEXT_STAGES, "stop_words")


def cleaning_losses(
    df: DataFrame, group_col: str, text_col: str, stop_words: Sequence[str]
) -> DataFrame:
    """Count ``tokens``, ``distinct_tokens`` and ``empty_texts`` per group and ``stage`` in a single scan."""
    totals = [
        struct(
            lit(stage).alias("stage"),
            expr(f"sum(if(token IS NULL, 0, {stage})) AS tokens"),
            expr(f"count_if(token IS NOT NULL AND {stage} > 0) AS distinct_tokens"),
            expr(
                f"sum(if(token IS NULL, {stage}, {0 if stage in TEXT_STAGES else 'emptied'})) AS empty_texts"
            ),
        )
        for stage in STAGES
    ]
    counts = _token_counts(
        _distinct_text_versions(df, group_col, text_col), group_col, stop_words
    )
    return (
        counts.groupBy(group_col)
        .agg(array(*totals).alias("totals"))
        .select(group_col, inline_outer("totals"))
    )


def _distinct_text_versions(df: DataFrame, group_col: str, text_col: str) -> DataFrame:
    """Return one row per distinct ``version`` of each text, flagging the stages whose output matches it.

    Most steps leave most texts unchanged, so there are far fewer versions to tokenize than stages.
    """
    staged = df.select(group_col, coalesce(text_col, lit("")).alias("raw"))
    for previous, stage in pairwise(TEXT_STAGES):
        staged = staged.withColumn(stage, CLEANING_STEPS[stage](col(previous)))
    versions = staged.withColumn(
        "version", explode_outer(array_distinct(array(*TEXT_STAGES)))
    )
    return versions.withColumns(
        {stage: col(stage) == col("version") for stage in TEXT_STAGES}
    )


def _token_counts(
    versions: DataFrame, group_col: str, stop_words: Sequence[str]
) -> DataFrame:
    """Count the occurrences of each ``token`` at every stage. A text without tokens counts as one null token.

    ``emptied`` counts the texts that start with the token and contain only stop words after cleaning.
    """
    only_stop_words = col(FINAL_STAGE) & forall(
        "tokens", lambda token: is_stop_word(token, stop_words)
    )
    return (
        versions.withColumn("tokens", tokenize(col("version")))
        .withColumn("only_stop_words", only_stop_words)
        .select(
            group_col,
            *TEXT_STAGES,
            "only_stop_words",
            posexplode_outer("tokens").alias("position", "token"),
        )
        .groupBy(group_col, "token")
        .agg(
            *(count_if(stage).alias(stage) for stage in TEXT_STAGES),
            expr("count_if(only_stop_words AND position = 0) AS emptied"),
        )
        .withColumn(
            "stop_words",
            when(is_stop_word(col("token"), stop_words), 0).otherwise(col(FINAL_STAGE)),
        )
    )
