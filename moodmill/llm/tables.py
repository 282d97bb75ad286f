"""Readers for the corpus tables in a data directory and for public tokenizer vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from moodmill.runtime import task_slots
from moodmill.sources import folders

MIN_SPLIT_BYTES = 4 * 2**20

WORD_END_VOCABULARY = "word_bpe_49k.json"
BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, text, lang, source, n_chars``, repartitioning if too small for one input split per core."""
    path = f"{data_dir}/documents.parquet"
    n_slots = task_slots(spark)
    docs = spark.read.parquet(path)
    return (
        docs.repartition(n_slots)
        if folders.size_in_bytes(spark, path) < n_slots * MIN_SPLIT_BYTES
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, quality, toxic`` for the labelled subset of documents. Each label is 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id, embedding, label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file from ``folder``, which defaults to ``TOKENIZER_DIR``.

    The file is only needed on the driver; executors receive it by broadcast.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
