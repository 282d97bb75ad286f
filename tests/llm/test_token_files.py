"""Test that Elias-Fano encoding and token files round-trip exactly."""

import io
import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodmill.llm import queries
from moodmill.llm.elias_fano import EliasFano
from moodmill.llm.tables import BYTE_LEVEL_VOCABULARY, read_documents, read_vocabulary
from moodmill.llm.token_files import TokenFile, read_token_files, write_token_files
from moodmill.runtime import session_settings
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, generate_words


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(BYTE_LEVEL_VOCABULARY)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def round_trip_elias_fano(values):
    return EliasFano.read(
        io.BytesIO(EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    )


def sort_and_validate_offsets(df):
    """Return the rows sorted by ``start``, after asserting that their token ranges are contiguous."""
    df = sorted(df.collect(), key=lambda row: row.start)
    assert [row.start for row in df] == np.cumsum([0, *(row.n_tokens for row in df)])[
        :-1
    ].tolist()
    return df


@settings(deadline=None)
@given(st.lists(st.one_of(st.integers(0, 9), st.integers(0, 2**64 - 1)), max_size=40))
def test_elias_fano_round_trips_sorted_values(values):
    assert round_trip_elias_fano(sorted(values)).select(
        0, len(values)
    ).tolist() == sorted(values)


def test_elias_fano_selects_ranges_and_uses_near_optimal_space():
    rng = np.random.default_rng(1)
    values = np.cumsum(rng.pareto(1.5, 5000) * 700).astype(np.uint64)
    encoded = round_trip_elias_fano(values)
    for start, stop in [
        (0, 0),
        (255, 257),
        (256, 512),
        (4999, 5000),
        *np.sort(rng.integers(5001, size=(200, 2))),
    ]:
        assert encoded.select(start, stop).tolist() == values[start:stop].tolist()
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.2 + math.log2(
        values[-1] / len(values)
    )
    with pytest.raises(IndexError):
        encoded.select(0, 5001)
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(values[::-1])


def test_documents_are_sorted_by_id_across_files(spark, vocabulary, encode, tmp_path):
    texts = {7 * i - 50: " ".join(generate_words(i, i % 40)) for i in range(400)}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            create_documents_df(spark, texts.items()),
            f"{tmp_path}/out",
            vocabulary,
            2,
            tokens_per_file=900,
        )
    files = sorted((tmp_path / "out").glob("*.bin"))
    expected = [encode(text) for text in texts.values()]
    assert len(files) > 16
    assert np.array_equal(
        np.concatenate([np.fromfile(file, "<u2") for file in files]),
        np.concatenate(expected),
    )
    first_file = TokenFile(files[0].with_suffix("").as_uri())
    assert (first_file.doc_ids(3, 4), first_file.tokens(3, 4)[0].tolist()) == (
        [-29],
        expected[3].tolist(),
    )

    (tmp_path / "out/tokens-000000-0000-of-a-lost-task.bin").write_bytes(b"torn")
    rows = sort_and_validate_offsets(read_token_files(spark, f"{tmp_path}/out"))
    assert [(row.doc_id, row.ids) for row in rows] == [
        (doc_id, ids.tobytes()) for doc_id, ids in zip(texts, expected)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, []), f"{tmp_path}/out", vocabulary, 2
        )


def test_query_checksums_match_reference_tokenizer(spark, tiny_dir, encode):
    expected = sorted(
        (row.doc_id, zlib.crc32(encode(row.text)))
        for row in read_documents(spark, tiny_dir).collect()
    )
    rows = sort_and_validate_offsets(queries.token_file_checksums(spark, tiny_dir))
    assert [(row.doc_id, row.ids_crc32) for row in rows] == expected


def test_handles_edge_case_rows(spark, odd_docs, vocabulary, encode, tmp_path):
    write_token_files(odd_docs, f"{tmp_path}/odd folder", vocabulary, 2)
    rows = sort_and_validate_offsets(read_token_files(spark, f"{tmp_path}/odd folder"))
    assert [row.doc_id for row in rows] == sorted(
        row[0] for row in EDGE_CASE_ROWS if row[0] is not None
    ) + [None, None]
    assert {(row.doc_id, row.ids) for row in rows} == {
        (doc_id, encode(text).tobytes()) for doc_id, text, _ in EDGE_CASE_ROWS
    }


def test_handles_empty_input(spark, no_docs, vocabulary, tmp_path):
    write_token_files(no_docs, f"{tmp_path}/out", vocabulary, 2)
    assert read_token_files(spark, f"{tmp_path}/out").isEmpty()
