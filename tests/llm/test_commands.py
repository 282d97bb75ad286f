"""Test the corpus CLI commands and model persistence. All texts, credentials and keys are synthetic test data."""

import os
import shlex

import pytest

from moodmill.llm.cli import main
from moodmill.llm.decision_lists import Condition, DecisionList
from moodmill.llm.saved_models import load_model, save_model
from moodmill.llm.tables import BYTE_LEVEL_VOCABULARY
from moodmill.llm.token_files import read_token_files
from moodmill.llm.toxicity import ToxicityModel
from tests.comparing import bag
from tests.llm.corpora import PLAIN_TEXT, create_documents_df

ROWS = [
    (1, PLAIN_TEXT, "books"),
    (2, PLAIN_TEXT, "books"),
    (3, "You idiot, write to kim@mail.invalid", "forum"),
    (4, "password=c1f6c02f845bf3028d", "forum"),
    (5, "password=changeme", None),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that reads and writes directories under ``tmp_path`` and returns the output path."""
    create_documents_df(spark, ROWS).write.parquet(f"{tmp_path}/docs")

    def run_command(command, source="docs", output="out"):
        main(
            shlex.split(
                f"{command} --input {tmp_path}/{source} --output {tmp_path}/{output}"
            )
        )
        return f"{tmp_path}/{output}"

    return run_command


def ids(spark, path, condition="true"):
    return sorted(
        row.doc_id for row in spark.read.parquet(path).filter(condition).collect()
    )


def test_saved_models_round_trip_and_reject_wrong_type(spark, tmp_path):
    rules = DecisionList(
        ((Condition("digit_share", True, 0.1), Condition("n_words", False, 30.5)),)
    )
    for model in (
        rules,
        ToxicityModel({"zörb": 0.7}, {"gru": 0.5}, calibration=(-1.5, 2.0, 0.1)),
    ):
        save_model(spark, model, f"{tmp_path}/{type(model).__name__}")
        assert (
            load_model(spark, type(model), f"{tmp_path}/{type(model).__name__}")
            == model
        )
    with pytest.raises(ValueError, match="holds a DecisionList"):
        load_model(spark, ToxicityModel, f"{tmp_path}/DecisionList")
    with pytest.raises(FileNotFoundError):
        load_model(spark, ToxicityModel, f"{tmp_path}/missing")


def test_fitted_models_filter_quality_and_score_toxicity(spark, run, tmp_path):
    spark.sql("VALUES (1, 1, 0) AS labels(doc_id, quality, toxic)").write.parquet(
        f"{tmp_path}/labels"
    )
    rules_path = run(f"fit-quality --labels {tmp_path}/labels", output="rules")
    assert ids(spark, run(f"filter-quality --model {rules_path}")) == [1, 2]
    model_path = run(f"fit-toxicity --labels {tmp_path}/labels", output="model")
    assert ids(
        spark, run(f"toxicity --model {model_path}", output="scores"), "score > 0.5"
    ) == [3]
    with pytest.raises(SystemExit, match="refusing to write over"):
        run("filter-quality")


def test_model_trained_on_labelled_candidates_redacts_secrets(spark, run, tmp_path):
    candidates_df = spark.read.parquet(
        run("list-candidates --path-column source", output="candidates")
    )
    labelled_df = candidates_df.selectExpr(
        "*", "doc_id = 4 AS is_secret", "explode(sequence(1, 20))"
    )
    labelled_df.write.parquet(f"{tmp_path}/judged")
    model_path = run("fit-secrets", "judged", "model")
    assert ids(
        spark,
        run(f"redact --model {model_path}"),
        "text = 'password=[REDACTED]' AND n_chars = length(text)",
    ) == [4]


def test_pseudonymise_round_trips_with_key_file(spark, run, tmp_path):
    (tmp_path / "key").write_text("made-up key\n")
    assert (
        ids(spark, run(f"pseudonymise --key-file {tmp_path}/key"), "text LIKE '%kim@%'")
        == []
    )
    restored_path = run(
        f"pseudonymise --restore --key-file {tmp_path}/key", "out", "again"
    )
    assert bag(spark.read.parquet(restored_path)) == bag(
        create_documents_df(spark, ROWS)
    )


def test_deduplicates_texts_and_groups_similar_vectors(spark, run, tmp_path):
    assert ids(spark, run("deduplicate")) == [1, 3, 4, 5]
    vectors = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0])]
    spark.createDataFrame(
        vectors, "vec_id bigint, embedding array<float>"
    ).write.parquet(f"{tmp_path}/vectors")
    groups_df = spark.read.parquet(run("group-vectors", "vectors", "groups"))
    assert dict(groups_df.select("vec_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }


def test_mixing_and_sharding(spark, run):
    assert ids(
        spark, run("mix --weight books=1 --default-weight 0 --budget 3 --max-epochs 2")
    ) == [1, 1, 2, 2]
    shards = dict(
        spark.read.parquet(run("shard --shards 2", output="shards"))
        .select("doc_id", "shard")
        .collect()
    )
    assert (
        len(shards) == len(ROWS)
        and set(shards.values()) == {0, 1}
        and shards[1] == shards[2]
    )


def test_encode_decode_and_write_tokens(spark, run):
    vocabulary_arg = (
        f"--vocabulary {os.environ['TOKENIZER_DIR']}/{BYTE_LEVEL_VOCABULARY}"
    )
    encoded_df = spark.read.parquet(run(f"encode {vocabulary_arg}"))
    decoded_df = spark.read.parquet(run(f"decode {vocabulary_arg}", "out", "texts"))
    assert sorted(decoded_df.collect()) == [row[:2] for row in ROWS]
    tokens_df = read_token_files(
        spark, run(f"write-tokens {vocabulary_arg} --end-id 0", output="tokens")
    )
    ids_with_eos = {row.doc_id: row.ids + bytes(4) for row in encoded_df.collect()}
    assert dict(tokens_df.select("doc_id", "ids").collect()) == ids_with_eos
