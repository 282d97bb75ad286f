"""DataFrame and column expression helpers shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    transform,
)

from moodmill.functions.draws import DEFAULT_SEED, random_fraction
from moodmill.operators.partitioning import MAX_BROADCAST_ROWS
from moodmill.runtime import scratch_folder

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

LABEL_OVERSAMPLING_FACTOR = 4


def words(text: Column) -> Column:
    """Split text into words, returning an empty array for null input."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns. Unlike ``struct.*``, this keeps downstream filters from recomputing it."""
    return inline(array(struct))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    The result survives executor loss and gives the planner size statistics. A join with it reshuffles
    both sides, which lets adaptive query execution split skewed keys on the other side.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Intended for narrow, materialised tables."""
    return broadcast(df) if df.count() <= max_rows else df


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents labelled 0 or 1 by id hash, returning ``doc_id, label, text``.

    Null ids and ids with conflicting labels are dropped, and duplicate ids yield one example.
    Labels hashing well above the sampling cutoff are filtered before the shuffle. Only the sampled ids
    are broadcast, so the corpus is scanned once and is not shuffled.
    """
    valid_labels = labels.filter(col(label).isin(0, 1))
    sample_key = random_fraction("example", DEFAULT_SEED, "doc_id")
    sampled_labels = (
        valid_labels.filter(
            sample_key * valid_labels.count() < LABEL_OVERSAMPLING_FACTOR * max_examples
        )
        .groupBy("doc_id")
        .agg(avg(label).alias("label"))
        .filter(col("label").isin(0, 1))
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", col("label").cast("int").alias("label")).agg(
        F.max("text").alias("text")
    )
