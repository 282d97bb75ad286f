"""Evaluate how well a model trained on one corpus generalises to the others."""

import itertools
from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit

from moodmill.jobs.reports import summary_table
from moodmill.learning.classifiers import STANDARD_SETTINGS, fit_classifiers
from moodmill.learning.embeddings import learn_word_vectors
from moodmill.models.classifiers import LOGREG
from moodmill.operators.corpora import CORPUS_NAMES, Corpora
from moodmill.operators.curves import roc_area
from moodmill.operators.features import with_features, with_words
from moodmill.operators.partitioning import repartition_if_small
from moodmill.operators.scoring import with_predictions
from moodmill.operators.splitting import TEST, TRAIN
from moodmill.runtime import parallel_map, materialize, persisted, run_concurrently


def compute_cross_corpus_auc(corpora: Corpora, stop_words: Sequence[str]) -> DataFrame:
    """Train word vectors and logistic regression on each corpus, and compute ROC AUC on every test set.

    ``auc`` is null if the training or test set is missing a class, or no training word meets the minimum count.
    """
    spark = corpora.tweets.sparkSession
    examples_df = corpora.split().withColumn("label", col("sentiment").cast("double"))

    def prepare_split(set_name: str, *corpus_names: str) -> DataFrame:
        split_df = examples_df.filter(
            (col("set_name") == set_name) & col("corpus").isin(*corpus_names)
        )
        texts_df = with_words(repartition_if_small(split_df), "raw_text", stop_words)
        return materialize(texts_df.select("corpus", "source_key", "words", "label"))

    stats_df = examples_df.groupBy("corpus", "set_name").agg(
        count("*").alias("rows"), avg("label").alias("mix")
    )
    split_stats, test_df = run_concurrently(
        spark, stats_df.collect, lambda: prepare_split(TEST, *CORPUS_NAMES)
    )

    def train_and_score_corpus(corpus: str) -> DataFrame | None:
        return _train_and_score(prepare_split(TRAIN, corpus), test_df)

    trainable_corpora = [
        stats.corpus
        for stats in split_stats
        if stats.set_name == TRAIN and 0 < stats.mix < 1
    ]
    score_dfs = [
        scores_df.withColumn("trained_on", lit(corpus))
        for corpus, scores_df in zip(
            trainable_corpora,
            parallel_map(spark, train_and_score_corpus, trainable_corpora),
        )
        if scores_df is not None
    ]
    auc_scores = (
        _collect_auc_scores(reduce(DataFrame.unionByName, score_dfs))
        if score_dfs
        else {}
    )
    row_counts = Counter(
        {(stats.corpus, stats.set_name): stats.rows for stats in split_stats}
    )
    return summary_table(
        spark,
        [
            (
                source,
                target,
                row_counts[source, TRAIN],
                row_counts[target, TEST],
                auc_scores.get((source, target)),
            )
            for source, target in itertools.product(CORPUS_NAMES, repeat=2)
        ],
        "train_corpus string, test_corpus string, train_rows bigint, test_rows bigint, auc double",
    )


def _train_and_score(train_df: DataFrame, test_df: DataFrame) -> DataFrame | None:
    vectors = learn_word_vectors(train_df)
    if vectors.is_empty:
        return None
    classifiers = fit_classifiers(
        with_features(train_df, vectors),
        vectors.size,
        {LOGREG: STANDARD_SETTINGS[LOGREG]},
    )
    return with_predictions(with_features(test_df, vectors), classifiers).select(
        "corpus", "label", f"{LOGREG}.score"
    )


def _collect_auc_scores(scores_df: DataFrame) -> dict[tuple[str, str], float | None]:
    with persisted(scores_df):
        return {
            (row.trained_on, row.corpus): row.auc
            for row in roc_area(scores_df, ["trained_on", "corpus"]).collect()
        }
