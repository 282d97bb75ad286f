"""Corpus command handlers. Each takes the ``--input`` DataFrame and writes to a new ``--output`` directory."""

from argparse import Namespace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, when, xxhash64

from moodmill.llm.bpe import BytePairCodec
from moodmill.llm.decision_lists import DecisionList
from moodmill.llm.minhash import Resemblance
from moodmill.llm.mixing import plan_mix
from moodmill.llm.near_duplicates import drop_near_duplicates
from moodmill.llm.pseudonyms import pseudonymise_text, restored
from moodmill.llm.quality import drop_low_quality, learn_quality_rules
from moodmill.llm.queries import train_starter_secret_model
from moodmill.llm.saved_models import load_model, save_model
from moodmill.llm.secret_scan import (
    SecretModel,
    learn_secret_model,
    redact_secrets,
    extract_unlabelled_findings,
    vocabulary_words,
)
from moodmill.llm.sharding import assign_shards, write_shards
from moodmill.llm.tables import WORD_END_VOCABULARY, read_vocabulary
from moodmill.llm.token_files import write_token_files
from moodmill.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from moodmill.llm.vector_duplicates import vector_duplicate_groups


def fit_quality(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Learn quality rules from labelled documents, then save and print them."""
    model = learn_quality_rules(
        docs, spark.read.parquet(args.labels), max_examples=args.max_examples
    )
    save_model(spark, model, args.output)
    for rule in model.rules:
        print("reject if", " and ".join(map(str, rule)))


def fit_toxicity(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Train a toxicity model on labelled documents and save it."""
    model = learn_toxicity(
        docs, spark.read.parquet(args.labels), max_examples=args.max_examples
    )
    save_model(spark, model, args.output)


def list_candidates(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Export candidate credentials, unredacted and with context, for manual ``is_secret`` labelling."""
    extract_unlabelled_findings(docs, _path(args)).write.parquet(args.output)


def fit_secrets(spark: SparkSession, findings: DataFrame, args: Namespace) -> None:
    """Train a secret detection model on labelled findings and save it."""
    dictionary = vocabulary_words(read_vocabulary(WORD_END_VOCABULARY))
    save_model(
        spark, learn_secret_model(findings, dictionary, args.max_examples), args.output
    )


def filter_quality(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Keep the documents that pass the built-in quality rules and any learned rules."""
    rules = (
        load_model(spark, DecisionList, args.model) if args.model else DecisionList()
    )
    drop_low_quality(docs, rules).write.parquet(args.output)


def toxicity(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Score each document for toxicity."""
    model = (
        load_model(spark, ToxicityModel, args.model) if args.model else ToxicityModel()
    )
    score_toxicity(docs, model).write.parquet(args.output)


def redact(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Redact credentials from the text and update the ``n_chars`` column if present."""
    model = (
        load_model(spark, SecretModel, args.model)
        if args.model
        else train_starter_secret_model(spark)
    )
    length_column = "n_chars" if "n_chars" in docs.columns else None
    redact_secrets(docs, model, _path(args), length_column).write.parquet(args.output)


def pseudonymise(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Replace PII with format-preserving pseudonyms, or restore the original values."""
    text = col("text")
    key = Path(args.key_file).read_text(encoding="utf-8").strip()
    output_text = (
        restored(text, key) if args.restore else pseudonymise_text(text, key)["text"]
    )
    docs.withColumn("text", output_text).write.parquet(args.output)


def deduplicate(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    drop_near_duplicates(
        docs, Resemblance(args.shingle_words, args.percent)
    ).write.parquet(args.output)


def group_vectors(spark: SparkSession, vectors: DataFrame, args: Namespace) -> None:
    """Group near-duplicate vectors, given ``vec_id`` and ``embedding`` columns."""
    vector_duplicate_groups(vectors, args.min_cosine).write.parquet(args.output)


def mix(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Sample documents so that each source's share of words matches its weight."""
    weight = lit(args.default_weight)
    for source, source_weight in args.weight:
        weight = when(col("source") == source, source_weight).otherwise(weight)
    plan_mix(docs, weight, [args.budget], args.max_epochs, args.seed).take(
        docs, args.budget
    ).write.parquet(args.output)


def shard(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Split documents into shards of similar byte size, keeping identical texts in the same shard."""
    write_shards(
        assign_shards(
            docs, args.shards, octet_length("text"), xxhash64("text"), args.seed
        ),
        args.output,
    )


def encode(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Tokenise documents into a table of ``doc_id`` and packed 32-bit token ids."""
    codec = BytePairCodec(spark, _read_vocabulary(args))
    docs.select("doc_id", codec.encode(col("text")).alias("ids")).write.parquet(
        args.output
    )


def decode(spark: SparkSession, coded: DataFrame, args: Namespace) -> None:
    """Decode the output of ``encode`` back into text."""
    codec = BytePairCodec(spark, _read_vocabulary(args))
    coded.select("doc_id", codec.decode(col("ids")).alias("text")).write.parquet(
        args.output
    )


def write_tokens(spark: SparkSession, docs: DataFrame, args: Namespace) -> None:
    """Write the documents' token ids to binary files for training."""
    write_token_files(docs, args.output, _read_vocabulary(args), args.end_id)


def _path(args: Namespace) -> Column | None:
    return col(args.path_column) if args.path_column else None


def _read_vocabulary(args: Namespace) -> str:
    return Path(args.vocabulary).read_text(encoding="utf-8")
