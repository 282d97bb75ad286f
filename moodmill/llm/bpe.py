"""Byte-pair encoding and decoding of a text column, matching the output of the ``tokenizers`` library.

Token ids are packed into binary values as little-endian unsigned 32-bit integers, so a trainer can read
them zero-copy. No shuffle is needed, and each worker caches the encodings of repeated words.
"""

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length

from moodmill.llm.backtracking import BacktrackingEncoder
from moodmill.llm.chunks import ChunkedEncoder, WordSplitter, require_chunkable
from moodmill.llm.workers import WorkerSingleton, set_default_batch_size

ID_TYPE = np.dtype("<u4")
CHUNK_CACHE_SIZE = 300_000

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class TextEncoder(ChunkedEncoder):
    """Applies the tokenizer's normaliser and pre-tokenizer, then encodes by backtracking instead of with its BPE model."""

    def __init__(self, vocabulary_json: str):
        super().__init__(vocabulary_json, ID_TYPE, CHUNK_CACHE_SIZE)
        model = json.loads(vocabulary_json)["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("continuing_subword_prefix", "ignore_merges", "dropout"))
        ):
            raise ValueError("only plain byte-pair encodings are supported")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._words = BacktrackingEncoder(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self._splitter = WordSplitter(vocabulary_json)

    def encode_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        """Yield the packed token ids for each chunk."""
        for chunk in chunks:
            ids = []
            for word in self._splitter.words(chunk):
                ids += self._words.encode(word)
            yield struct.pack(f"<{len(ids)}I", *ids)


class OffsetDecoder:
    """Decodes token ids using an offset table into a single buffer of all token bytes."""

    def __init__(self, vocabulary_json: str):
        config = json.loads(vocabulary_json)
        if config["decoder"] is None:
            self._separator, to_bytes = b" ", str.encode
        elif config["decoder"]["type"] == "ByteLevel":
            code_point_to_byte = dict(
                enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)), start=256)
            )
            self._separator, to_bytes = b"", lambda token: token.translate(
                code_point_to_byte
            ).encode("latin-1")
        else:
            raise ValueError(
                f"the decoder {config['decoder']['type']} is not supported"
            )
        tokens_by_id = {
            token_id: to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        tokens_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        token_bytes = [
            tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 1)
        ]
        offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int64)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(token_bytes))]
        self._table = pa.Array.from_buffers(
            pa.large_binary(), len(token_bytes), buffers
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        packed_ids = ids.fill_null(b"").to_pylist()
        offsets = (
            np.cumsum([0, *map(len, packed_ids)], dtype=np.int64) // ID_TYPE.itemsize
        )
        tokens = pa.LargeListArray.from_arrays(
            offsets, self._table.take(np.frombuffer(b"".join(packed_ids), ID_TYPE))
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator, pa.large_binary()))
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )


class BytePairCodec:
    """Column functions for a byte-level vocabulary in the ``tokenizers`` JSON format.

    Special tokens are never inserted, but those already in the text are encoded and decoded like any other token.
    There is no truncation or padding. Null text and null ids are treated as empty. If the vocabulary has
    no decoder, decoded tokens are joined with spaces. Out-of-vocabulary ids fail the job.
    """

    def __init__(self, spark: SparkSession, vocabulary_json: str):
        require_chunkable(vocabulary_json)
        set_default_batch_size(spark)
        self._tools = WorkerSingleton(
            spark,
            lambda config_json: (TextEncoder(config_json), OffsetDecoder(config_json)),
            vocabulary_json,
        )

    def encode(self, text: Column) -> Column:
        """Encode a text column as packed token ids."""
        worker_codec = self._tools

        @arrow_udf("binary")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            encoder, _ = worker_codec.get()
            return encoder.encode(texts)

        return bpe_encode(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode a column of packed token ids to text."""
        worker_codec = self._tools

        @arrow_udf("string")
        def bpe_decode(packed_ids: pa.Array) -> pa.Array:
            _, decoder = worker_codec.get()
            return decoder.decode(packed_ids)

        return bpe_decode(ids)

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, ids, decoded`` per row, using a single UDF. Document ids are only passed through."""
        worker_codec = self._tools

        @arrow_udf("ids binary, decoded string")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            encoder, decoder = worker_codec.get()
            ids = encoder.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

        round_trip_df = docs_df.select(
            "doc_id", bpe_round_trip(col("text").cast("string")).alias("coded")
        )
        n_tokens = (octet_length("coded.ids") / ID_TYPE.itemsize).cast("bigint")
        return round_trip_df.select("doc_id", n_tokens.alias("n_tokens"), "coded.*")
