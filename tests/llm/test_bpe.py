"""Test both BPE encoders against the ``tokenizers`` library. The garbled texts are synthetic test data."""

import hashlib
import json
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from moodmill.llm import chunks, queries
from moodmill.llm.backtracking import BacktrackingEncoder
from moodmill.llm.bpe import BytePairCodec, OffsetDecoder, TextEncoder
from moodmill.llm.library_encoder import LibraryEncoder
from moodmill.llm.tables import (
    BYTE_LEVEL_VOCABULARY,
    WORD_END_VOCABULARY,
    read_documents,
    read_vocabulary,
)
from tests.comparing import bag
from tests.llm.corpora import EDGE_CASE_ROWS


def generate_edge_case_texts():
    rng = random.Random(1)
    fragments = [
        *"aaabet   \n\t\r'.!0129",
        *(
            "'s",
            "'LL",
            "the",
            "ing",
            "</w>",
            "<|endoftext|>",
            "<|startoftext|>",
            "<|ENDOFTEXT|>",
            "e\u0301",
            "\u0301",
        ),
        *"İΣßǅ\x00\x1c\x85\xa0\u1680\u180e\u2003\u200b\u2028\u3000語한가½٣\U0001f600\U0001fae8",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(8)) for _ in range(1000)
    ]
    texts += [
        unit * count
        for unit in ("a", "ha", "!", " ", ".", "0", "\U0001f602")
        for count in (*range(1, 40), 5000)
    ]
    return [*texts, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))]


@pytest.fixture(scope="module", params=[WORD_END_VOCABULARY, BYTE_LEVEL_VOCABULARY])
def vocabulary(request):
    return read_vocabulary(request.param)


def encode_with_reference_tokenizer(vocabulary, texts):
    return [
        encoding.ids
        for encoding in Tokenizer.from_str(vocabulary).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def count_row_digests(rows):
    vocabulary = read_vocabulary(WORD_END_VOCABULARY)
    encoded = encode_with_reference_tokenizer(
        vocabulary, [text or "" for _, text, *_ in rows]
    )
    decoded = Tokenizer.from_str(vocabulary).decode_batch(
        encoded, skip_special_tokens=False
    )
    return Counter(
        (
            row[0],
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for row, ids, text in zip(rows, encoded, decoded)
    )


@pytest.mark.parametrize("kind", [TextEncoder, LibraryEncoder])
def test_encode_matches_reference_tokenizer(vocabulary, kind):
    encoder = kind(vocabulary)
    texts = generate_edge_case_texts()
    encoder.known_chunks = 5000
    for batch in (texts, texts[100:2000], [""], [" "], []):
        encoded = encoder.encode(pa.array(batch, pa.string())).to_pylist()
        for text, ids, expected in zip(
            batch,
            encoded,
            encode_with_reference_tokenizer(vocabulary, batch),
            strict=True,
        ):
            assert np.frombuffer(ids, encoder.id_type).tolist() == expected, repr(
                text[:80]
            )


def test_decode_matches_reference_tokenizer(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    rng = random.Random(1)
    max_id = tokenizer.get_vocab_size() - 1
    id_pool = [*range(256), *rng.sample(range(max_id), 256), *[max_id] * 20]
    sequences = [rng.choices(id_pool, k=i % 9) for i in range(900)]
    decoded = OffsetDecoder(vocabulary).decode(
        pa.array([np.array(ids, "<u4").tobytes() for ids in sequences])
    )
    assert decoded.to_pylist() == tokenizer.decode_batch(
        sequences, skip_special_tokens=False
    )


def test_encoder_backtracks_when_longest_match_violates_merge_order():
    token_to_id = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    assert BacktrackingEncoder(
        token_to_id, [("a", "b"), ("b", "c"), ("a", "bc")]
    ).encode("abcbc") == [3, 2, 4]
    with pytest.raises(ValueError, match="comes before"):
        BacktrackingEncoder(token_to_id, [("a", "bc"), ("b", "c")])


def test_rejects_vocabulary_that_merges_across_spaces():
    config = json.loads(read_vocabulary(BYTE_LEVEL_VOCABULARY))
    config["pre_tokenizer"]["use_regex"] = False
    with pytest.raises(ValueError, match="across spaces"):
        chunks.require_chunkable(json.dumps(config))


def test_byte_level_round_trip_is_lossless(spark, odd_docs):
    codec = BytePairCodec(spark, read_vocabulary(BYTE_LEVEL_VOCABULARY))
    decoded_df = odd_docs.select(codec.decode(codec.encode(col("text"))))
    assert bag(decoded_df) == Counter((text or "",) for _, text, _ in EDGE_CASE_ROWS)


def test_query_digests_match_reference_tokenizer(spark, tiny_dir):
    assert bag(queries.byte_pair_digests(spark, tiny_dir)) == count_row_digests(
        read_documents(spark, tiny_dir).collect()
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert bag(queries.encode_with_digests(odd_docs).drop("ids")) == count_row_digests(
        EDGE_CASE_ROWS
    )
    assert queries.encode_with_digests(no_docs).isEmpty()
