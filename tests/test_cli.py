"""End-to-end CLI tests, from raw files to log evaluation. All texts are synthetic."""

import csv
import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Word2Vec

from moodmill.cli import build_parser, main
from moodmill.cli.commands import LOG_REPORTS
from moodmill.operators.features import with_words
from moodmill.plans.catalog import discover_queries
from moodmill.sources.model_store import ModelStore
from moodmill.sources.tables import english_stop_words
from tests.comparing import bag

SENTIMENT_WORDS = (
    ["awful", "sad", "broken", "dull"],
    ["great", "happy", "solid", "fun"],
)


def labelled_texts(count):
    rng = random.Random(count)
    return [
        (i % 2, "It was " + " and ".join(rng.choices(SENTIMENT_WORDS[i % 2], k=4)))
        for i in range(count)
    ]


def run(command_line):
    main(command_line.split())


def read_records(directory):
    return [
        record
        for path in directory.rglob("*.csv")
        for record in csv.reader(path.read_text().splitlines())
    ]


@pytest.mark.parametrize("name", [[], ["bayes"]], ids=["missing", "unknown"])
def test_tune_without_valid_model_prints_usage_and_exits_with_1(name):
    command = [
        sys.executable,
        "-m",
        "moodmill",
        "tune",
        *name,
        "--train",
        "train",
        "--models",
        "models",
    ]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert result.returncode == 1
    assert "usage:" in result.stderr
    assert "{logreg,randforest,svc}" in result.stderr


def test_stream_defaults_and_model_choice():
    required_args = "--socket host:8080 --models m --logs l --final f".split()
    args = build_parser().parse_args(["stream", *required_args])
    assert (args.duration, args.batch_interval, args.socket) == (
        120,
        60,
        ("host", 8080),
    )
    assert args.names == ["logreg", "randforest", "svc"]
    args = build_parser().parse_args(
        ["stream", "svc", "logreg", "svc", "--duration", "5 minutes", *required_args]
    )
    assert (args.duration, args.names) == (300, ["svc", "logreg"])
    with pytest.raises(SystemExit, match="1"):
        build_parser().parse_args(["stream", "bayes", *required_args])


def test_file_size_is_limited_by_default_for_stream_but_not_compact():
    parse_args = build_parser().parse_args
    dir_args = "--logs l --final f".split()
    stream_args = ["stream", "--source", "text", "--models", "m", *dir_args]
    assert parse_args(stream_args).file_bytes == 64 * 2**20
    assert parse_args([*stream_args, "--file-bytes", "100"]).file_bytes == 100
    assert parse_args(["compact", *dir_args]).file_bytes is None


def test_pipeline_runs_end_to_end(spark, tmp_path, capsys):
    tweets = "".join(
        f"{i},{label},{text}\n" for i, (label, text) in enumerate(labelled_texts(200))
    )
    (tmp_path / "tweets.csv").write_text("ItemID,Sentiment,SentimentText\n" + tweets)
    (tmp_path / "phones.txt").write_text(
        "".join(f"{text}\t{label}\n" for label, text in labelled_texts(50))
    )
    for i, (label, text) in enumerate(labelled_texts(12)):
        review_dir = (
            tmp_path
            / "reviews"
            / ("train" if i < 8 else "test")
            / ("neg", "pos")[label]
        )
        review_dir.mkdir(parents=True, exist_ok=True)
        (review_dir / f"{i}.txt").write_text(text)
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/posts").write_text(
        "@shop GREAT, solid and fun\nsad and broken http://example.org\n"
    )
    root = tmp_path

    run(
        f"merge --tweets {root}/tweets.csv --reviews {root}/reviews --sentences phones={root}/phones.txt --output {root}/sets"
    )
    assert (
        len([record for record in read_records(root / "sets/test") if record[0]])
        == 40 + 4 + 5
    )
    (root / "stop.txt").write_text("it\nwas\nand\n")
    dataset_args = f"--train {root}/sets/train --test {root}/sets/test"
    run(
        f"train logreg svc {dataset_args} --stop-words {root}/stop.txt --models {root}/models"
    )
    with pytest.raises(SystemExit, match="refusing to write over .*svc"):
        run(f"train svc {dataset_args} --models {root}/models")
    run(f"release logreg svc --models {root}/models --releases {root}/releases")
    assert ModelStore(spark, f"{root}/releases/release-1").load_stop_words() == [
        "it",
        "was",
        "and",
    ]
    source_args = f"--source text --option path={root}/inbox --catch-up"
    run(
        f"stream logreg svc --releases {root}/releases {source_args} --logs {root}/logs --final {root}/final"
    )
    run(f"compact svc --logs {root}/logs --final {root}/again --file-bytes 100")
    assert sorted(read_records(root / "again")) == sorted(
        read_records(root / "final/svc")
    )

    run(f"sample svc --logs {root}/final --output {root}/sample")
    with open(root / "labelled.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [*record, int("GREAT" in record[1])]
            for record in read_records(root / "sample")
        )
    capsys.readouterr()
    run(f"evaluate svc={root}/labelled.csv")
    assert "|svc|0|1|0|0|1|1.0|1.0|1.0|" in capsys.readouterr().out.replace(" ", "")

    training_args = "--passes 2 --partitions 2"
    run(
        f"retrain svc={root}/labelled.csv --sets {root}/sets --output {root}/larger --models {root}/retrained {training_args}"
    )
    run(
        f"select logreg --train {root}/larger --test {root}/sets/test --models {root}/selected"
    )
    run(f"export --models {root}/retrained --output {root}/exported")
    assert (
        RandomForestClassificationModel.load(
            f"{root}/exported/randomForestModel"
        ).getNumTrees
        == 40
    )
    capsys.readouterr()
    run(f"findings logreg --models {root}/selected")
    run(f"nearest great --count 2 --models {root}/selected")
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines())
        == 25 + 3
    )


def test_monitor_output_matches_catalog_query(spark, tiny_dir, logreg_scorer, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/models")
    root = tmp_path
    store.save_word_vectors(logreg_scorer.vectors)
    store.save_classifiers(logreg_scorer.classifiers)
    store.keep_stop_words(logreg_scorer.stop_words)
    run(
        f"monitor unknown-words --data {tiny_dir} --models {root}/models --catch-up --output {root}/running"
    )
    run(f"query stream_unknown_word_rate --data {tiny_dir} --output {root}/result")
    assert (
        bag(spark.read.parquet(f"{root}/running/batches-0-0"))
        == bag(spark.read.parquet(f"{root}/result"))
        != {}
    )


def test_help_describes_each_catalog_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query --help")
    help_text = "".join(capsys.readouterr().out.split())
    for name, query in discover_queries().items():
        assert name + "".join(query.__doc__.splitlines()[0].split()) in help_text


def test_imported_models_match_spark_ml_predictions(spark, tmp_path):
    noisy_rows = [
        (i, float(label if i % 7 else 1 - label), text)
        for i, (label, text) in enumerate(
            [*labelled_texts(150), (0, ""), (1, "fun unheard")]
        )
    ]
    texts_df = spark.createDataFrame(noisy_rows, "id int, label double, text string")
    texts_df.write.parquet(f"{tmp_path}/texts")
    tokenized_df = with_words(texts_df.coalesce(1), "text", english_stop_words())
    models = {
        "word_vectors": Word2Vec(
            inputCol="words", outputCol="features", vectorSize=4, seed=1
        ).fit(tokenized_df)
    }
    examples_df = models["word_vectors"].transform(tokenized_df)
    estimators = {
        "logreg": LogisticRegression(maxIter=5, threshold=0.85),
        "randforest": RandomForestClassifier(numTrees=3),
        "svc": LinearSVC(maxIter=5, threshold=0.6),
    }
    models |= {
        name: estimator.fit(examples_df) for name, estimator in estimators.items()
    }
    for name, model in models.items():
        # A saved CrossValidatorModel stores its best model in a bestModel subdirectory.
        model.save(
            f"{tmp_path}/{name}/bestModel" if name == "svc" else f"{tmp_path}/{name}"
        )

    run(
        f"adopt {' '.join(f'{name}={tmp_path}/{name}' for name in models)} --models {tmp_path}/models"
    )
    run(
        f"score --models {tmp_path}/models --input {tmp_path}/texts --output {tmp_path}/scored"
    )
    scores_by_model = (
        spark.read.parquet(f"{tmp_path}/scored")
        .toPandas()
        .sort_values("id")
        .groupby("model_name")
    )
    for name in estimators:
        expected_rows = sorted(models[name].transform(examples_df).collect())
        expected_scores = [
            row.probability[1] if name == "randforest" else row.rawPrediction[1]
            for row in expected_rows
        ]
        np.testing.assert_allclose(
            scores_by_model.get_group(name)["score"], expected_scores, atol=1e-9
        )
        assert scores_by_model.get_group(name)["prediction"].tolist() == [
            row.prediction for row in expected_rows
        ]
