"""Train skip-gram word vectors on preprocessed texts, i.e. rows with a ``words`` column.

The model is a DataFrame, so the vocabulary need not fit on one machine. In each epoch, every text
partition is joined with the vectors of the words it contains and trains local replicas of them. The
replicas of each word are then averaged, weighted by the word's frequency in each partition.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from moodmill.functions.draws import DEFAULT_SEED, random_fraction, random_long
from moodmill.learning.skip_gram import SkipGramTrainer
from moodmill.models.word_vectors import (
    MIN_COUNT,
    VECTOR_SIZE,
    WordVectors,
    from_matrix,
    to_matrix,
)
from moodmill.operators.vocabulary import word_occurrences
from moodmill.runtime import materialize, task_slots
from moodmill.sources.model_store import WORD_VECTORS, ModelStore

INITIAL_LEARNING_RATE = 0.25
REPLICA_SCHEMA = "word string, uses bigint, state array<float>"


@dataclass(frozen=True)
class SkipGram:
    """Settings for training word vectors. None of them depends on the corpus size.

    ``partitions`` is the number of parallel training tasks and defaults to one per cluster core. A task
    only holds vectors for the words in its own partition, so more partitions reduce memory per task.
    """

    size: int = VECTOR_SIZE
    min_count: int = MIN_COUNT
    window: int = 5
    passes: int = 1
    partitions: int | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            min(
                self.size,
                self.window,
                self.passes,
                1 if self.partitions is None else self.partitions,
            )
            < 1
        ):
            raise ValueError("size, window, passes and partitions must be at least 1")


def learn_word_vectors(
    texts: DataFrame, settings: SkipGram = SkipGram()
) -> WordVectors:
    """Train a vector for each word occurring at least ``min_count`` times, returning ``word, occurrences, vec``.

    Texts are partitioned and sorted by a hash of all their columns. Including an id column therefore
    avoids skew from duplicate texts, and the result is unaffected by input partitioning or executor loss.
    ``texts`` is scanned ``passes + 1`` times and should be cached or materialized.
    """
    settings = replace(
        settings, partitions=settings.partitions or task_slots(texts.sparkSession)
    )
    row_hash = random_long("skip-gram", settings.seed, *texts.columns)
    partition_id = pmod(row_hash, lit(settings.partitions)).cast("int")
    keyed_texts = texts.select(
        partition_id.alias("part"), row_hash.alias("draw"), "words"
    )
    partition_counts = (
        word_occurrences(keyed_texts, col("words"), "part")
        .groupBy("word", "part")
        .agg(count("*").alias("uses"))
    )
    partition_counts = materialize(partition_counts)
    word_counts = partition_counts.groupBy("word").agg(
        F.sum("uses").alias("occurrences")
    )
    model = word_counts.filter(col("occurrences") >= settings.min_count).withColumn(
        "state", _initial_state(settings)
    )
    for epoch in range(settings.passes):
        replicas = _trained_copies(
            keyed_texts,
            partition_counts.join(model.drop("occurrences"), "word"),
            settings,
            epoch,
        )
        model = materialize(_average_replicas(replicas, 2 * settings.size))
    return WordVectors(
        model.select(
            "word", "occurrences", F.slice("state", 1, settings.size).alias("vec")
        )
    )


def load_or_learn_word_vectors(
    texts: DataFrame, store: ModelStore, settings: SkipGram = SkipGram()
) -> WordVectors:
    """Load word vectors from the store, first training them on ``texts`` and saving them if they are missing."""
    if not store.has(WORD_VECTORS):
        store.save_word_vectors(learn_word_vectors(texts, settings))
    return store.load_word_vectors()


def _initial_state(settings: SkipGram) -> Column:
    """Build a word's initial state: a small random word vector followed by an all-zero context vector."""

    def initial_value(index: Column) -> Column:
        random_value = (
            random_fraction("vector", settings.seed, "word", index) - 0.5
        ) / settings.size
        return when(index < settings.size, random_value).otherwise(0).cast("float")

    return transform(sequence(lit(0), lit(2 * settings.size - 1)), initial_value)


def _trained_copies(
    dealt: DataFrame, copies: DataFrame, settings: SkipGram, number: int
) -> DataFrame:
    """Train the replicas for one epoch. Replicas sort before texts so that each task can stream its texts."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch)
            if batch["word"].null_count:
                break
        if not buffered or not buffered[0]["word"][0].is_valid:
            return
        replicas = pa.Table.from_batches(buffered).filter(pc.field("word").is_valid())
        states = to_matrix(replicas["state"].combine_chunks())
        seed = [settings.seed, number, TaskContext.get().partitionId()]
        trainer = SkipGramTrainer(
            replicas["word"].to_pylist(),
            replicas["uses"].to_numpy(),
            states,
            settings.window,
            seed,
        )
        for batch in itertools.chain(buffered[-1:], batches):
            trainer.learn(batch["words"], INITIAL_LEARNING_RATE / (1 + number))
        yield from replicas.select(["word", "uses"]).append_column(
            "state", from_matrix(trainer.states)
        ).to_batches()

    return (
        copies.unionByName(dealt, allowMissingColumns=True)
        .repartitionById(settings.partitions, col("part"))
        .sortWithinPartitions(asc_nulls_first("draw"), "word")
        .mapInArrow(train_partition, REPLICA_SCHEMA)
    )


def _average_replicas(copies: DataFrame, state_size: int) -> DataFrame:
    mean_exprs = ", ".join(
        f"float(sum(uses * double(state[{index}])) / sum(uses))"
        for index in range(state_size)
    )
    return copies.groupBy("word").agg(
        F.sum("uses").alias("occurrences"), expr(f"array({mean_exprs}) AS state")
    )
