"""Test abusive clause matching and toxicity model training. The insults and threats are synthetic test data."""

import zlib

import pytest
from pyspark.sql.functions import expr

from moodmill.llm import queries
from moodmill.llm.clause_reader import ClauseMatcher
from moodmill.llm.tables import read_documents, read_labels
from moodmill.llm.toxicity import ToxicityModel, learn_toxicity, score_toxicity
from tests.comparing import bag, brute_force_roc_auc
from tests.llm.corpora import (
    LONG_TEXT,
    create_documents_df,
    replace_random_words,
    generate_words,
)

TOXICITY_CASES = {
    "What an IDIOT!": [("insult",)],
    "You are such an idiot": [("insult", "aimed")],
    "You are late, the idiot box is on": [("insult",)],
    "idiot idiot. Idiot": [("insult",), ("insult",), ("insult", "piled_on")],
    "You aren’t an idiot": [("insult", "aimed", "negated")],
    "Not now\nidiot": [("insult",)],
    'Kim said, "you idiot" and the idiot left': [
        ("insult", "aimed", "reported"),
        ("insult", "piled_on"),
    ],
    "I will hurt you": [("harm", "intended")],
    "I will never hurt you": [("harm", "intended", "negated")],
    "Kim wrote: I'll kill them": [("harm", "intended", "reported")],
    "We will kill the process. You may restart it": [],
    "I said you are an idiot": [("insult", "aimed")],
    "Kim said hello but you are an idiot": [("insult", "aimed")],
    'Kim said "Go away. You are an idiot." What an idiot': [
        ("insult", "aimed", "reported"),
        ("insult",),
    ],
    'Kim said "Go away. You are an idiot': [("insult", "aimed")],
    '"You are an idiot," Kim said.': [("insult", "aimed", "reported")],
    '"You are an idiot," I said.': [("insult", "aimed")],
    '"You are an idiot"': [("insult", "aimed")],
    "You idiooooot": [("insult", "aimed")],
    "I will killllll youuu": [("harm", "intended")],
    "You ｉｄｉｏｔ. Id\u200biot": [("insult", "aimed"), ("insult",)],
    "Quel zorbling": [("insult",)],
    "": [],
}


@pytest.fixture(scope="module")
def reader():
    return ClauseMatcher({"idiot": 1.0}, {"zorb": 1.0})


@pytest.mark.parametrize("text", TOXICITY_CASES)
def test_classifies_clauses_by_context(reader, text):
    _, totals = reader.read(text.encode())
    matches = [
        category
        for category, total in zip(reader.grammar.readings, totals)
        for _ in range(round(total))
    ]
    assert sorted(matches) == sorted(TOXICITY_CASES[text])


def test_default_model_flags_abuse_unless_negated_or_reported(spark):
    abusive_texts = [
        "You are an idiot.",
        "I will hurt you.",
        f"{LONG_TEXT}. You idiot, I will hurt you.",
    ]
    benign_texts = [
        "You are not an idiot.",
        "I will never hurt you.",
        "In the last scene of the play Kim said you idiot.",
    ]
    scores_df = score_toxicity(
        create_documents_df(spark, enumerate(abusive_texts + benign_texts)),
        ToxicityModel(),
    )
    assert [row.score >= 0.3 for row in sorted(scores_df.collect())] == [True] * 3 + [
        False
    ] * 3


def test_learns_insults_and_stems_without_overfitting_to_near_duplicates(spark):
    suffixes = [first + second for first in "abcdefgh" for second in "lmnop"]
    toxic_texts = [
        f"{' '.join(generate_words(seed, 40))} grumpf zorb{suffix}"
        for seed, suffix in enumerate(suffixes)
    ]
    toxic_texts += [
        replace_random_words([*generate_words(99, 60), "harmless", "grumpf"], seed, 1)
        for seed in range(30)
    ]
    texts = toxic_texts + [
        " ".join(generate_words(seed, 40)) for seed in range(100, 500)
    ]
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"int(id < {len(toxic_texts)}) AS toxic"
    )
    model = learn_toxicity(create_documents_df(spark, enumerate(texts)), labels_df)
    assert model.words.keys() - ToxicityModel().words.keys() == {"grumpf"}
    assert "zorb" in model.stems


def test_holdout_metrics_meet_thresholds(spark, large_dir):
    scores_pdf = (
        queries.toxicity_scores(spark, large_dir)
        .join(read_labels(spark, large_dir), "doc_id", "left")
        .toPandas()
    )
    assert scores_pdf["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf["doc_id"]
    ]
    assert (scores_pdf["predicted"] == (scores_pdf["score"] >= 0.3)).all()
    holdout_pdf = scores_pdf[scores_pdf["held_out"]].dropna()
    assert brute_force_roc_auc(holdout_pdf["score"], holdout_pdf["toxic"]) > 0.95
    assert holdout_pdf[holdout_pdf["toxic"] == 1]["predicted"].mean() > 0.9
    assert holdout_pdf[holdout_pdf["toxic"] == 0]["predicted"].mean() < 0.01


def test_holdout_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    read_documents(spark, small_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label = expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    read_labels(spark, small_dir).withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert bag(queries.toxicity_scores(spark, str(tmp_path))) == bag(
        queries.toxicity_scores(spark, small_dir)
    )


def test_edge_case_rows_get_baseline_score(odd_docs, odd_labels):
    scores_df = score_toxicity(odd_docs, learn_toxicity(odd_docs, odd_labels))
    assert bag(scores_df.select("doc_id")) == bag(odd_docs.select("doc_id"))
    ((score,),) = bag(scores_df.select("score"))
    assert 0 < score < 1


def test_handles_empty_input(no_docs, odd_labels):
    assert score_toxicity(no_docs, learn_toxicity(no_docs, odd_labels)).isEmpty()
