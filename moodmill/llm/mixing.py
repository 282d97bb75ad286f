"""Mix sources to target weights using hash-based sampling, without sorting or shuffling documents.

Each source is repeated for as many full epochs as fit in its target word count. The remainder comes
from documents whose hash is below a threshold. A histogram of word counts by hash bucket locates
the bucket containing that threshold, and only that bucket is refined further.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    struct,
    try_divide,
    when,
)

from moodmill.functions.draws import DEFAULT_SEED, random_long
from moodmill.llm.frames import materialise, unique_column_name, words
from moodmill.operators.partitioning import texts_fit_broadcast

# Right shifts that map a sampling hash to its histogram bucket, from coarsest to finest.
BUCKET_SHIFTS = (54, 44, 34, 24, 14, 4, 0)
MAX_BROADCAST_BYTES = 16 * 2**20


@dataclass(frozen=True)
class SourceMix:
    """Sampling thresholds for a corpus at one or more budgets. A smaller budget's mix is a subset of a larger one's."""

    measured: DataFrame
    quotas: DataFrame
    budgets: tuple[float, ...]
    seed: int
    as_lookup: Callable[[DataFrame], DataFrame]

    def report(self, budget: float) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, copies`` for each input row."""
        quota = col("quota")
        return self._with_quota(self.measured, budget, "quota").select(
            "doc_id",
            "source",
            "size",
            coalesce(quota["source_size"], lit(0)).alias("source_size"),
            coalesce(quota["target"], lit(0.0)).alias("target"),
            _num_copies(quota, col("size"), col("draw")).alias("copies"),
        )

    def take(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the sampled documents with all their columns, one row per planned copy."""
        quota_col = unique_column_name(docs, "quota")
        copy_col = unique_column_name(docs, "copy")
        copies = _num_copies(col(quota_col), _size(), _sampling_hash(self.seed))
        repeated = self._with_quota(docs, budget, quota_col).withColumn(
            copy_col, explode(array_repeat(lit(0), copies))
        )
        return repeated.drop(quota_col, copy_col)

    def _with_quota(self, df: DataFrame, budget: float, quota_col: str) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        quotas = self.quotas.filter(col("budget") == budget).select(
            struct("*").alias(quota_col)
        )
        return df.join(
            self.as_lookup(quotas),
            col("source").eqNullSafe(col(quota_col)["source"]),
            "left",
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 1,
    seed: int = DEFAULT_SEED,
) -> SourceMix:
    """Allocate each budget, a multiple of the total word count of ``docs``, across the values of ``source``.

    ``weight`` is evaluated on a table with one ``source, source_size`` row per source. Each source is
    capped at ``max_epochs`` times its word count, and any excess is redistributed by weight. Each source's
    sample is within half a document of its target, and the result is deterministic.

    Null is treated as a separate source, and null or negative weights count as 0. Documents with no words,
    including null texts, are never sampled. The hash covers both id and text, so null ids are evenly
    distributed and rows with the same id and text are kept or dropped together. Empty input gives empty output.
    """
    if max_epochs < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            "a mix needs at least one epoch and one budget, none of them negative"
        )
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    doc_stats = materialise(
        docs.select(
            "doc_id",
            "source",
            _size().alias("size"),
            _sampling_hash(seed).alias("draw"),
        ),
        "sizes",
    )
    sources = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    quotas = materialise(
        _compute_quotas(
            sources.withColumn("weight", weight.cast("double")), budgets, max_epochs
        ),
        "quotas",
    )
    maybe_broadcast = (
        broadcast
        if texts_fit_broadcast(quotas, "source", MAX_BROADCAST_BYTES)
        else lambda df: df
    )
    for shift in BUCKET_SHIFTS:
        quotas = materialise(
            _refine_quotas(doc_stats, maybe_broadcast(quotas), shift), "quotas"
        )
        if quotas.filter(col("low") < col("high")).isEmpty():
            break
    return SourceMix(doc_stats, quotas, budgets, seed, maybe_broadcast)


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _size() -> Column:
    return F.size(words(col("text"))).cast("bigint")


def _sampling_hash(seed: int) -> Column:
    return random_long("mix", seed, "doc_id", "text")


def _compute_quotas(
    sources: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's target per budget as full ``epochs`` plus ``wanted`` words from hashes in ``[low, high]``.

    Uses water-filling: sources reach their cap in order of size per unit weight. Assuming that all earlier
    sources are capped gives a lower bound on words per unit weight for the rest, and the largest bound is exact.
    Each window partition holds only one row per source.
    """
    size = col("source_size")
    weight = col("weight")
    by_budget = Window.partitionBy("budget")
    size_per_weight = try_divide(size, weight)
    capped_words = (
        F.sum(size).over(by_budget.orderBy(size_per_weight.asc_nulls_last(), "source"))
        - size
    ) * max_epochs
    remaining_weight = F.sum(weight).over(
        by_budget.orderBy(size_per_weight.desc_nulls_first(), desc("source"))
    )
    lower_bound = try_divide(
        col("budget") * F.sum(size).over(by_budget) - capped_words, remaining_weight
    )
    words_per_weight = coalesce(F.max("bound").over(by_budget), lit(0.0))
    target_words = F.round("target").cast("bigint")
    return (
        sources.filter(size > 0)
        .withColumn("weight", greatest(weight, lit(0.0)))
        .withColumn("budget", explode(lit(list(budgets))))
        .withColumn("bound", lower_bound)
        .withColumn("target", least(size * max_epochs, weight * words_per_weight))
        .select(
            "source",
            "budget",
            "source_size",
            "target",
            ((target_words - target_words % size) / size).cast("int").alias("epochs"),
            (target_words % size).alias("wanted"),
            lit(-(2**63)).alias("low"),
            lit(2**63 - 1).alias("high"),
        )
    )


def _refine_quotas(doc_stats: DataFrame, quotas: DataFrame, shift: int) -> DataFrame:
    """Narrow each quota's hash range to the bucket containing its threshold; ``held`` is that bucket's word count."""
    doc_hashes = doc_stats.select(col("source").alias("drawn_source"), "size", "draw")
    in_range = col("drawn_source").eqNullSafe(col("source")) & col("draw").between(
        col("low"), col("high")
    )
    fixed_cols = ("source", "budget", "source_size", "target", "epochs")
    preceding_words = F.sum("held").over(
        Window.partitionBy("source", "budget").orderBy("low")
    ) - col("held")
    return (
        doc_hashes.join(quotas, in_range)
        .groupBy(*fixed_cols, "wanted", shiftright("draw", shift))
        .agg(
            F.sum("size").alias("held"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        .select(
            *fixed_cols,
            (col("wanted") - preceding_words).alias("wanted"),
            "low",
            "high",
            "held",
        )
        .filter((col("wanted") >= 0) & (col("wanted") < col("held")))
    )


def _num_copies(quota: Column, size: Column, doc_hash: Column) -> Column:
    """Return a document's copy count. One at the threshold gets an extra copy if that is closer to the target."""
    extra_copy = (doc_hash < quota["low"]) | (
        (doc_hash == quota["low"]) & (2 * quota["wanted"] >= quota["held"])
    )
    return when(
        quota.isNotNull() & (size > 0), quota["epochs"] + extra_copy.cast("int")
    ).otherwise(0)
