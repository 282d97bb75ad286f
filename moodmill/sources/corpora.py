"""Readers that load the three raw corpus formats into their table schemas."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, split, struct

from moodmill.operators.corpora import LABEL_FOLDERS
from moodmill.operators.partitioning import with_running_totals
from moodmill.operators.splitting import SET_NAMES
from moodmill.runtime import materialize, scratch_folder, shuffle_partition_count
from moodmill.sources import folders
from moodmill.sources.csv_files import read_csv
from moodmill.sources.tables import SCHEMAS

# Schema and encoding of the tweet corpus.
TWEET_FILE_SCHEMA = "ItemID bigint, Sentiment int, SentimentText string"
TWEET_ENCODING = "ISO-8859-1"

LISTING_SCHEMA = "file_path string"
NAMES_PER_PAGE = 100_000
FILES_PER_BATCH = 500


def read_tweet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read Latin-1 CSV files of labelled tweets as ``item_id, sentiment, sentiment_text``."""
    tweets_df = read_csv(
        spark, path, TWEET_FILE_SCHEMA, header=True, encoding=TWEET_ENCODING
    )
    return tweets_df.toDF("item_id", "sentiment", "sentiment_text")


def open_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path, for use on executors."""
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def read_review_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read the files in ``root/{train,test}/{neg,pos}`` as ``file_path, file_text``, with paths relative to ``root``.

    Spark's built-in file sources would skip empty files and hold the entire file index in driver
    memory. Instead, the listing is paginated and the paths are repartitioned across all cores for reading.
    """
    uri = folders.qualify_path(spark, root)
    label_folders = [
        f"{set_name}/{label}" for set_name in SET_NAMES for label in LABEL_FOLDERS
    ]
    if not folders.exists(spark, root):
        raise FileNotFoundError(f"there is no folder of reviews at {root}")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = open_file_system(uri)

        def read_text(path: str) -> str:
            with fs.open_input_stream(f"{base_path}/{path}", compression=None) as file:
                return file.read().decode("utf-8", errors="replace")

        for batch in batches:
            for offset in range(0, batch.num_rows, FILES_PER_BATCH):
                chunk = batch.slice(offset, FILES_PER_BATCH)
                yield chunk.append_column(
                    "file_text",
                    pa.array(
                        map(read_text, chunk["file_path"].to_pylist()), pa.string()
                    ),
                )

    paths_df = (_list_mounted if uri.startswith("file:") else _list_remote)(
        spark, root, label_folders
    )
    return paths_df.repartition(shuffle_partition_count(spark), "file_path").mapInArrow(
        read_files, SCHEMAS["movie_reviews"]
    )


def _batch_file_paths(folder: str, names: Iterable[str]) -> Iterator[pa.RecordBatch]:
    for page in batched(names, NAMES_PER_PAGE):
        yield pa.record_batch({"file_path": [f"{folder}/{name}" for name in page]})


def _list_mounted(
    spark: SparkSession, root: str, subfolders: Sequence[str]
) -> DataFrame:
    """List files in directories mounted on every node, streaming the entries with one task per directory."""
    uri = folders.qualify_path(spark, root)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, base_path = open_file_system(uri)
        for folder in (
            subfolders[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            if os.path.isdir(f"{base_path}/{folder}"):
                with os.scandir(f"{base_path}/{folder}") as entries:
                    yield from _batch_file_paths(
                        folder, (entry.name for entry in entries if entry.is_file())
                    )

    return spark.range(len(subfolders), numPartitions=len(subfolders)).mapInArrow(
        list_files, LISTING_SCHEMA
    )


def _list_remote(
    spark: SparkSession, root: str, subfolders: Sequence[str]
) -> DataFrame:
    """List files in remote storage, staging each page in a scratch table. Only Hadoop's client supports pagination."""
    path = scratch_folder(spark, "listing")
    folders.create(spark, path)
    for folder in subfolders:
        for page in _batch_file_paths(
            folder, folders.file_names(spark, f"{root}/{folder}")
        ):
            spark.createDataFrame(pa.table(page)).write.mode("append").parquet(path)
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


def read_sentence_files(
    spark: SparkSession,
    paths_by_site: Mapping[str, str],
    numbered: bool = False,
    line_end: str | None = None,
) -> DataFrame:
    """Read one text file, or directory of part files, per site as ``line_id, site, line_text``.

    If ``numbered`` is true, each line starts with its ID and a tab. Otherwise IDs are assigned sequentially from 0
    across all files, ordered by site and file name. The default line separators are LF, CR and CRLF.
    """
    if not paths_by_site:
        return spark.createDataFrame([], SCHEMAS["review_lines"])
    site_dfs = (
        spark.read.text(path, lineSep=line_end).select(
            lit(site).alias("site"),
            "_metadata.file_path",
            "_metadata.file_block_start",
            "value",
        )
        for site, path in paths_by_site.items()
    )
    lines_df = reduce(DataFrame.unionByName, site_dfs)
    if numbered:
        fields = split("value", "\t", 2)
        return lines_df.select(
            fields[0].cast("bigint").alias("line_id"),
            "site",
            fields[1].alias("line_text"),
        )
    # The generated positions depend on the input splits, so checkpoint them before numbering the lines.
    checkpointed_df = materialize(
        lines_df.withColumn("position", monotonically_increasing_id())
    )
    block_key = struct("site", "file_path", "file_block_start")
    numbered_df = with_running_totals(
        checkpointed_df, [], block_key, ["position"], {"lines": lit(1)}
    )
    return numbered_df.select(
        (col("lines") - 1).alias("line_id"), "site", col("value").alias("line_text")
    )
