"""Queries that run each operator on the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    xxhash64,
)

from moodmill.llm.bpe import BytePairCodec
from moodmill.llm.minhash import Resemblance
from moodmill.llm.mixing import SourceMix, plan_mix, round_robin_weights
from moodmill.llm.near_duplicates import find_near_duplicate_groups
from moodmill.llm.pseudonyms import pseudonymise
from moodmill.llm.quality import evaluate_document_quality, learn_quality_rules
from moodmill.llm.secret_examples import generate_starter_findings
from moodmill.llm.secret_scan import (
    SecretModel,
    learn_secret_model,
    scan_secrets,
    vocabulary_words,
)
from moodmill.llm.sharding import assign_shards
from moodmill.llm.tables import (
    BYTE_LEVEL_VOCABULARY,
    WORD_END_VOCABULARY,
    read_documents,
    read_embeddings,
    read_labels,
    read_vocabulary,
)
from moodmill.llm.token_files import read_token_files, write_token_files
from moodmill.llm.toxicity import learn_toxicity, score_toxicity
from moodmill.llm.vector_duplicates import vector_duplicate_groups
from moodmill.runtime import scratch_folder

NEAR_DUPLICATE_THRESHOLD = Resemblance(shingle_words=3, percent=85)
MIN_COSINE = 0.95
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOXICITY_THRESHOLD = 0.3
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
END_OF_DOCUMENT_ID = 2

PSEUDONYM_KEY_SETTING = "spark.moodmill.pseudonyms.secret"
PUBLIC_TRIAL_KEY = "public key for trial runs"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have Jaccard similarity >= 85%, marking one per group as kept."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    ).drop("text_hash")


def plan_standard_mix(docs: DataFrame) -> SourceMix:
    """Plan a mix with round-robin source weights 5, 2 and 1, a 150% word budget and at most two epochs per source."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    report = plan_standard_mix(read_documents(spark, data_dir)).report(MIX_BUDGET)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding a quarter of the documents out of training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    scores = score_toxicity(
        docs, learn_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity >= 0.95, marking one per group as kept."""
    return vector_duplicate_groups(read_embeddings(spark, data_dir), MIN_COSINE)


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Encode each text with the end-of-word vocabulary, adding SHA-256 digests of the token ids and decoded text."""
    encoded = BytePairCodec(
        docs.sparkSession, read_vocabulary(WORD_END_VOCABULARY)
    ).round_trip(docs)
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests, "ids")


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text, for comparison with another tokenizer."""
    return encode_with_digests(read_documents(spark, data_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs = read_documents(spark, data_dir)
    results = evaluate_document_quality(
        docs, learn_quality_rules(docs, read_labels(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def train_starter_secret_model(spark: SparkSession) -> SecretModel:
    """Train the random forest on the starter findings, using a public vocabulary as its dictionary."""
    dictionary = vocabulary_words(read_vocabulary(WORD_END_VOCABULARY))
    return learn_secret_model(generate_starter_findings(spark, dictionary), dictionary)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential locations and redacted text, using ``source`` as the file path."""
    return scan_secrets(
        read_documents(spark, data_dir),
        train_starter_secret_model(spark),
        col("source"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms.

    The key is read from the session's ``spark.moodmill.pseudonyms.secret``. If unset, a publicly known
    key is used and anyone can restore the originals; ``public_key`` flags this on every row.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_TRIAL_KEY)
    audit_cols = {
        "n_replaced": size("replacements"),
        "public_key": lit(key == PUBLIC_TRIAL_KEY),
    }
    return pseudonymise(read_documents(spark, data_dir), key).withColumns(audit_cols)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    text = coalesce("text", lit(""))
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_hash"),
    )
    assignments = assign_shards(records, SHARDS, col("size"), col("text_hash"))
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    path = scratch_folder(spark, "tokens")
    vocabulary = read_vocabulary(BYTE_LEVEL_VOCABULARY)
    write_token_files(
        read_documents(spark, data_dir), path, vocabulary, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
