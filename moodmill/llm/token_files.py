"""Read and write a tokenised corpus as binary files that can be memory-mapped for training.

``<name>.bin`` holds the concatenated token ids of its documents, as little-endian unsigned integers.
``<name>.idx`` holds a header and two Elias-Fano sequences: the document boundaries, and the document
ids relative to the first. A boundary takes about 12 bits, compared with 64 in a plain offset table.
The Parquet table ``manifest`` lists the files in order, each with its global token offset.

Every task attempt writes to unique file names, and only files in the manifest are read. Spark commits
the manifest last, so failed or retried tasks can leave orphaned files but never corrupt the corpus.
"""

import struct
import uuid
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from moodmill.llm.chunks import require_chunkable
from moodmill.llm.elias_fano import EliasFano
from moodmill.llm.frames import materialise
from moodmill.llm.library_encoder import LibraryEncoder
from moodmill.llm.workers import (
    WorkerSingleton,
    batch_by_weight,
    set_default_batch_size,
)
from moodmill.operators.partitioning import with_running_totals
from moodmill.runtime import shuffle_partition_count
from moodmill.sources import folders
from moodmill.sources.corpora import open_file_system

# Header fields: magic bytes, bytes per token id, and the first document id.
INDEX_HEADER = "<8sBq"
MAGIC_BYTES = b"EFTOKENS"

TOKENS_PER_FILE = 2**28
DOCUMENTS_PER_FILE = 2**20
TOKENS_PER_READ = 2**20

FILE_SCHEMA = (
    "part bigint, piece bigint, name string, n_documents bigint, n_tokens bigint"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

Document = tuple[int | None, bytes]


class TokenFile:
    """Reader for a ``.bin``/``.idx`` pair, given its URI without the extension. Only the index is held in memory."""

    def __init__(self, uri: str):
        self._file_system, self._path = open_file_system(uri)
        with self._file_system.open_input_stream(f"{self._path}.idx") as index:
            magic, id_bytes, self._first_id = struct.unpack(
                INDEX_HEADER, index.read(struct.calcsize(INDEX_HEADER))
            )
            if magic != MAGIC_BYTES:
                raise ValueError(f"{uri}.idx is not an index of token ids")
            self._boundaries = EliasFano.read(index)
            self._doc_ids = EliasFano.read(index)
        self.id_type = np.dtype(f"<u{id_bytes}")

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the token offsets of the documents at positions ``[start, stop)``, plus the final end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> list[int | None]:
        """Return the ids of the documents at positions ``[start, stop)``. Null ids come last."""
        relative_ids = self._doc_ids.select(
            min(start, self._doc_ids.count), min(stop, self._doc_ids.count)
        ).tolist()
        return [self._first_id + offset for offset in relative_ids] + [None] * (
            stop - start - len(relative_ids)
        )

    def tokens(self, start: int, stop: int) -> list[np.ndarray]:
        """Return the token ids of the documents at positions ``[start, stop)``, fetched in a single read."""
        offsets = self.offsets(start, stop)
        id_bytes = self.id_type.itemsize
        with self._file_system.open_input_file(f"{self._path}.bin") as file:
            count = int(offsets[-1] - offsets[0])
            ids = np.frombuffer(
                file.read_at(count * id_bytes, int(offsets[0]) * id_bytes),
                self.id_type,
                count,
            )
        return [ids[begin:end] for begin, end in pairwise(offsets - offsets[0])]


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary_json: str,
    eos_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Encode every text, append ``eos_id``, and write the token ids to a new directory in ascending ``doc_id`` order.

    Texts are range-partitioned by id in one shuffle and encoded by the writing task. Files roll over only
    at document boundaries, so a document is never split. A null or empty text yields only the EOS
    token. Rows with duplicate ids are all written, ordered by text hash, and rows with null ids
    come last. Empty input produces an empty manifest. ``path`` must be on a file system Arrow can access.
    """
    spark = docs.sparkSession
    require_chunkable(vocabulary_json)
    folders.require_absent(spark, path)
    folders.create(spark, path)
    set_default_batch_size(spark)
    uri = folders.qualify_path(spark, path)
    shared_encoder = WorkerSingleton(spark, LibraryEncoder, vocabulary_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder.get()
        partition_id = TaskContext.get().partitionId()
        documents = _encode_documents(batches, encoder, eos_id)
        for file_index, first_doc in enumerate(documents):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}"
            counts = _write_file(
                f"{uri}/{name}",
                chain([first_doc], documents),
                encoder.id_type,
                tokens_per_file,
            )
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "piece": file_index, "name": name, **counts}]
            )

    order = asc_nulls_last("doc_id"), col("tie")
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    ordered = (
        texts.withColumn("tie", xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    files = materialise(ordered.mapInArrow(write_partition, FILE_SCHEMA), "token-files")
    with_offsets = with_running_totals(
        files, [], col("part"), ["piece"], {"end": col("n_tokens")}
    )
    manifest = with_offsets.select(
        *files.columns, (col("end") - col("n_tokens")).alias("start")
    )
    manifest.write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document, with token ids as little-endian unsigned 32-bit integers.

    ``start`` is the document's global token offset across all files.
    """
    uri = folders.qualify_path(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_document_batches(
                TokenFile(f"{uri}/{entry['name']}"), entry["start"]
            )

    manifest = spark.read.parquet(f"{path}/manifest").select("name", "start")
    return manifest.repartitionByRange(
        shuffle_partition_count(spark), "start"
    ).mapInArrow(read_files, DOCUMENT_SCHEMA)


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: LibraryEncoder, eos_id: int
) -> Iterator[Document]:
    eos_bytes = np.array(eos_id, encoder.id_type).tobytes()
    for batch in batches:
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"]).to_pylist()
        ):
            yield doc_id, ids + eos_bytes


def _write_file(
    uri: str, documents: Iterator[Document], id_type: np.dtype, tokens_per_file: int
) -> dict[str, int]:
    """Write documents until the file is full, leaving the rest in the iterator."""
    file_system, path = open_file_system(uri)
    boundaries, doc_ids = array("Q", [0]), array("q")
    with file_system.open_output_stream(f"{path}.bin", buffer_size=2**20) as file:
        for doc_id, ids in documents:
            file.write(ids)
            boundaries.append(boundaries[-1] + len(ids) // id_type.itemsize)
            if doc_id is not None:
                doc_ids.append(doc_id)
            if (
                boundaries[-1] >= tokens_per_file
                or len(boundaries) > DOCUMENTS_PER_FILE
            ):
                break
    unsigned_ids = np.array(doc_ids, np.int64).view(np.uint64)
    with file_system.open_output_stream(f"{path}.idx") as index:
        index.write(
            struct.pack(
                INDEX_HEADER,
                MAGIC_BYTES,
                id_type.itemsize,
                doc_ids[0] if doc_ids else 0,
            )
        )
        index.write(EliasFano.encode(np.array(boundaries)).to_bytes())
        index.write(EliasFano.encode(unsigned_ids - unsigned_ids[:1]).to_bytes())
    return {"n_documents": len(boundaries) - 1, "n_tokens": boundaries[-1]}


def _read_document_batches(
    file: TokenFile, file_offset: int
) -> Iterator[pa.RecordBatch]:
    offsets = file.offsets(0, len(file))
    token_counts = np.diff(offsets)
    for indices in batch_by_weight(
        range(len(file)), token_counts.item, TOKENS_PER_READ
    ):
        start, stop = indices[0], indices[-1] + 1
        yield pa.record_batch(
            {
                "doc_id": pa.array(file.doc_ids(start, stop), pa.int64()),
                "start": file_offset + offsets[start:stop],
                "n_tokens": token_counts[start:stop],
                "ids": pa.array(
                    [ids.astype("<u4").tobytes() for ids in file.tokens(start, stop)],
                    pa.binary(),
                ),
            }
        )
