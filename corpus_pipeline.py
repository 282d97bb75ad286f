"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage consumes the previous stage's output. All stages except the last preserve the input
columns, whatever their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moodmill.llm.frames import materialise
from moodmill.llm.near_duplicates import drop_near_duplicates
from moodmill.llm.quality import drop_low_quality, learn_quality_rules
from moodmill.llm.queries import (
    MIX_BUDGET,
    encode_with_digests,
    plan_standard_mix,
    train_starter_secret_model,
)
from moodmill.llm.secret_scan import redact_secrets
from moodmill.llm.tables import read_documents, read_labels
from moodmill.sources import folders


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or the rules learned from labels, including null and empty texts."""
    return drop_low_quality(docs, learn_quality_rules(docs, read_labels(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% overlap of five-word shingles), keeping the first document.

    Rows with no ID or no words never match other rows and are retained.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. No rows are dropped, and null texts remain null."""
    return redact_secrets(
        docs, train_starter_secret_model(spark), col("source"), length="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the standard source mix, so each appears zero, one or two times.

    A null source is treated as a separate source. Documents with no words are dropped.
    """
    return plan_standard_mix(docs).take(docs, MIX_BUDGET)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, including duplicates, as ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids``.

    A null text has no token IDs.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages like ``run``, atomically checkpointing each result to ``output/<stage>``.

    A rerun after a crash resumes from the last completed stage, so use a new ``output`` for different input.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not folders.exists(spark, f"{output}/{name}"):
            folders.publish(
                spark, output, name, stage(spark, docs, sf_dir).write.parquet
            )
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
