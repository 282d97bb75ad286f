"""An encoder backed by the ``tokenizers`` library, with caching to avoid re-encoding repeated text chunks."""

from collections.abc import Iterator
from itertools import batched, pairwise

import numpy as np
from tokenizers import Tokenizer

from moodmill.llm.chunks import ChunkedEncoder

CHUNK_CACHE_SIZE = 600_000
CHUNKS_PER_CALL = 128


class LibraryEncoder(ChunkedEncoder):
    """Encodes text without special tokens, packing ids as uint16 if the vocabulary fits and uint32 otherwise."""

    def __init__(self, vocabulary_json: str):
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        fits_uint16 = max(self._tokenizer.get_vocab().values()) < 2**16
        super().__init__(
            vocabulary_json, np.dtype("<u2" if fits_uint16 else "<u4"), CHUNK_CACHE_SIZE
        )

    def encode_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        """Encode chunks in batches, using ``word_ids`` to map each token back to its chunk."""
        for batch in batched(
            (chunk.decode(errors="replace") for chunk in chunks), CHUNKS_PER_CALL
        ):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(encoding.ids, self.id_type).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * self.id_type.itemsize
            )
            yield from (packed[start:end] for start, end in pairwise(offsets.tolist()))
