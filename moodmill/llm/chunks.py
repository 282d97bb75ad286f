"""Split texts at boundaries that no token can span, so each distinct chunk is encoded only once.

Texts are split before ASCII whitespace followed by a visible character, and between a Latin letter and
clause-ending punctuation. Splitting, deduplicating the chunks and reassembling their token ids
are vectorised over the whole batch.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from moodmill.llm.workers import BoundedCache, evict_newest, utf8_texts

# Bit flags for byte classes. VISIBLE excludes 0xC2 and 0xE1 to 0xE3, which can start whitespace in UTF-8.
SPACE, VISIBLE, LETTER, STOP = 1, 2, 4, 8
BYTE_PATTERNS = {
    SPACE: rb"[ \t\r\n]",
    VISIBLE: rb"[^\x00-\x20\xc2\xe1-\xe3]",
    LETTER: rb"[A-Za-z]",
    STOP: rb"[.,;:!?]",
}
BYTE_KINDS = bytes(
    sum(
        kind
        for kind, pattern in BYTE_PATTERNS.items()
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)

# Synthetic text covering the cases where a token could depend on the text before a chunk boundary.
PROBE_TEXT = "It's  a\n\n b \t c,d.\ne?! 12\n\nf\r\n345 e\u0301. \u0301 \u00a0 ΟΔΟΣ 語 of the \U0001f642 \n"


class ChunkedEncoder(ABC):
    """Encodes batches of texts to token ids packed as ``id_type``, caching up to ``cache_size`` chunks."""

    def __init__(self, vocabulary_json: str, id_type: np.dtype, cache_size: int):
        added_tokens = json.loads(vocabulary_json)["added_tokens"]
        self.id_type = id_type
        self.known_chunks = cache_size
        self._added = {
            token["content"].encode(): np.array(token["id"], id_type).tobytes()
            for token in added_tokens
        }
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._added, reverse=True))) or b"(?!)"
        )
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def encode_chunks(self, chunks: list[bytes]) -> Iterable[bytes]:
        """Encode uncached chunks as packed token ids. Chunks never contain added tokens, such as end-of-text."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Null texts are treated as empty."""
        chunks, text_offsets = split_into_chunks(texts, self._added_pattern)
        chunks = chunks.dictionary_encode()
        cache = self._known
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache.update(self._added)
        packed_ids = list(map(cache.get, distinct_chunks))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self.encode_chunks([distinct_chunks[i] for i in cache_misses])
        ):
            packed_ids[i] = ids
            if len(distinct_chunks[i]) <= BoundedCache.LONGEST_KEY:
                cache[distinct_chunks[i]] = ids
        evict_newest(cache, self.known_chunks)
        ids_by_text = pa.LargeListArray.from_arrays(
            text_offsets, pa.array(packed_ids, pa.large_binary()).take(chunks.indices)
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )


def split_into_chunks(
    texts: pa.Array, added_token_pattern: re.Pattern[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of chunks and each text's offsets into it. Each added token becomes its own chunk."""
    text_bytes = utf8_texts(texts)
    data = b"".join(text_bytes)
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    kinds = np.frombuffer(data.translate(BYTE_KINDS), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (kinds[:-1] & SPACE > 0) & (kinds[1:] & VISIBLE > 0)
    is_boundary[1:-1] |= (kinds[:-1] & LETTER > 0) & (kinds[1:] & STOP > 0)
    segment_ends = text_offsets.tolist()
    for text_start, text_end in pairwise(
        text_offsets.tolist() if added_token_pattern.search(data) else ()
    ):
        for match in added_token_pattern.finditer(data, text_start, text_end):
            is_boundary[match.start() : match.end()] = False
            segment_ends += match.span()
    # Bytes past the end of a text or segment must not cause a split in its trailing whitespace.
    is_boundary[np.array(segment_ends) - 1] = False
    is_boundary[segment_ends] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )
    return chunks, np.searchsorted(offsets, text_offsets)


class WordSplitter:
    """Splits text into words for encoding, using the vocabulary's own normaliser and pre-tokenizer."""

    def __init__(self, vocabulary_json: str):
        config = json.loads(vocabulary_json)
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalise = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def words(self, text: bytes) -> list[str]:
        """Split UTF-8 text into words, represented with one character per byte."""
        return [
            word
            for word, _ in self._split(self._normalise(text.decode(errors="replace")))
        ]


def require_chunkable(vocabulary_json: str) -> None:
    """Validate that the vocabulary is byte-level and that chunking does not change how the probe text is pre-tokenized."""
    config = json.loads(vocabulary_json)
    if "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("only byte-level vocabularies are supported")
    unsupported_flags = [
        "lstrip",
        "rstrip",
        "single_word",
        *["normalized"] * bool(config["normalizer"]),
    ]
    if any(
        token[flag] for token in config["added_tokens"] for flag in unsupported_flags
    ):
        raise ValueError(
            "added tokens that depend on their surroundings are not supported"
        )
    splitter, (chunks, _) = WordSplitter(vocabulary_json), split_into_chunks(
        pa.array([PROBE_TEXT]), re.compile(b"(?!)")
    )
    if [
        word for chunk in chunks.to_pylist() for word in splitter.words(chunk)
    ] != splitter.words(PROBE_TEXT.encode()):
        raise ValueError(
            "vocabularies whose tokens reach across spaces or into punctuation are not supported"
        )
