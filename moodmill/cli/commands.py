"""CLI command handlers. Each handler's docstring is used as its command's help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from moodmill.jobs import datasets, feedback, live, selection, training
from moodmill.jobs.reports import MAX_REPORT_ROWS
from moodmill.learning.embeddings import SkipGram
from moodmill.operators import hand_labels, logs, neighbours
from moodmill.operators.corpora import Corpora
from moodmill.operators.partitioning import repartition_if_small
from moodmill.operators.scoring import TextScorer, with_probability
from moodmill.plans.catalog import discover_queries
from moodmill.sources import folders, spark_ml, spark_ml_export
from moodmill.sources.corpora import (
    read_review_tree,
    read_sentence_files,
    read_tweet_files,
)
from moodmill.sources.daily_logs import DailyLogStore
from moodmill.sources.labelled_sets import read_labelled_set, read_labelled_sets
from moodmill.sources.model_store import WORD_VECTORS, ModelReleases, ModelStore
from moodmill.sources.prediction_logs import (
    PredictionLogs,
    read_hand_labels,
    read_spark_default_log,
)
from moodmill.sources.tables import english_stop_words, collect_stop_words
from moodmill.streaming import monitors
from moodmill.streaming.feeds import table_feed, text_feed
from moodmill.streaming.runner import CATCH_UP, Schedule
from moodmill.streaming.scoring import RefreshingScorer

LOG_REPORTS = {
    "hours": lambda log, names: logs.sentiment_by_hour(log),
    "mentions": lambda log, names: logs.sentiment_by_handle(log),
    "outages": lambda log, names: logs.outages(log),
    "agreement": lambda log, names: logs.agreement(log),
    "completeness": logs.incomplete_minutes,
}
MONITORS = {
    "minutes": monitors.track_minute_sentiment,
    "hashtags": monitors.track_hashtag_sentiment,
    "texts": monitors.track_text_predictions,
    "unknown-words": lambda stream_df, scorer, output, schedule: monitors.track_unknown_words(
        stream_df, scorer.stop_words, scorer.vectors, output, schedule
    ),
}


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge the raw corpora into shuffled, indexed train and test CSV sets."""
    datasets.require_unmerged(spark, args.output)
    corpora = Corpora(
        read_tweet_files(spark, args.tweets),
        read_review_tree(spark, args.reviews),
        read_sentence_files(spark, dict(args.sentences)),
    )
    datasets.merge_raw_corpora(corpora, args.output, args.seed)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train and save word vectors and classifiers, and report their F1 on the test set."""
    stop_words = _load_stop_words(spark, args)
    skip_gram = _build_skip_gram_settings(args)
    _write_or_show(
        training.train_and_test(
            spark, args.train, args.test, args.models, stop_words, args.names, skip_gram
        )
    )


def tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate one classifier's grid and save the best model."""
    search = selection.Search(
        folds=args.folds, metric=args.metric, holdout_path=args.holdout_scores
    )
    stop_words = _load_stop_words(spark, args)
    skip_gram = _build_skip_gram_settings(args)
    _write_or_show(
        selection.tune(
            spark, args.name, args.train, args.models, stop_words, search, skip_gram
        )
    )


def select(spark: SparkSession, args: Namespace) -> None:
    """Tune the chosen classifiers on the same folds, save each winner, and compare the winners on the test set."""
    train_set, test_set = (
        repartition_if_small(read_labelled_set(spark, path))
        for path in (args.train, args.test)
    )
    stop_words = _load_stop_words(spark, args)
    store = ModelStore(spark, args.models)
    _write_or_show(
        selection.tune_and_compare(
            train_set,
            test_set,
            stop_words,
            store,
            args.names,
            _build_skip_gram_settings(args),
        )
    )


def findings(spark: SparkSession, args: Namespace) -> None:
    """Show the grid, the mean metrics and the best parameters that tuning saved beside a model."""
    _write_or_show(ModelStore(spark, args.models).load_findings(args.name))


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Write a train set enlarged by hand-labelled posts, and train new word vectors and classifiers on it."""
    sets_df = read_labelled_sets(spark, args.sets)
    hand_labels_df = read_hand_labels(spark, dict(args.labelled))
    stop_words = _load_stop_words(spark, args)
    store = ModelStore(spark, args.models)
    _write_or_show(
        feedback.retrain(
            sets_df,
            hand_labels_df,
            stop_words,
            args.output,
            store,
            _build_skip_gram_settings(args),
        )
    )


def nearest(spark: SparkSession, args: Namespace) -> None:
    """Show the words whose saved vectors lie closest to those of the given words."""
    vectors = ModelStore(spark, args.models).load_word_vectors()
    _write_or_show(neighbours.nearest_words(vectors.table, args.words, args.count))


def export(spark: SparkSession, args: Namespace) -> None:
    """Write saved models as Spark ML folders, which any Spark application can load without this library."""
    store = ModelStore(spark, args.models)
    spark_ml_export.export_models(
        store.load_word_vectors(), store.load_classifiers(args.names), args.output
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of texts with saved models."""
    scorer = TextScorer.load(ModelStore(spark, args.models), args.names)
    with_probability(
        scorer.score(
            repartition_if_small(spark.read.parquet(args.input)), args.text_column
        )
    ).write.parquet(args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Score a live feed into one log per model for a set time, then compact the logs."""
    if args.releases:
        scorer = RefreshingScorer(ModelReleases(spark, args.releases), args.names)
    else:
        scorer = TextScorer.load(ModelStore(spark, args.models), args.names)
    if args.socket:
        live.score_socket(
            spark,
            *args.socket,
            scorer,
            args.logs,
            args.final,
            _build_schedule(args),
            args.file_bytes,
        )
    else:
        stream_df = text_feed(spark, args.source, dict(args.option))
        live.score_and_compact(
            stream_df,
            scorer,
            args.logs,
            args.final,
            _build_schedule(args),
            file_bytes=args.file_bytes,
        )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of running totals current while files of posts arrive, and print its first rows at the end."""
    scorer = TextScorer.load(ModelStore(spark, args.models), [args.model])
    _write_or_show(
        MONITORS[args.kind](
            table_feed(spark, args.data, "stream_lines"),
            scorer,
            args.output,
            _build_schedule(args),
        )
    )


def release(spark: SparkSession, args: Namespace) -> None:
    """Publish saved models as the next release, which running streams take up with their next batch."""
    version = ModelReleases(spark, args.releases).publish(
        TextScorer.load(ModelStore(spark, args.models), args.names)
    )
    print(f"Published release {version}")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Unite the many small files of each chosen model's log."""
    PredictionLogs(spark, args.logs).compact(args.names, args.final, args.file_bytes)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Merge days of the logs into a Parquet store. A day that is there already is replaced for the chosen models."""
    prediction_logs = PredictionLogs(spark, args.logs)
    log_df = (
        prediction_logs.read_days(args.names, args.day)
        if args.day
        else prediction_logs.read(args.names)
    )
    DailyLogStore(spark, args.store).merge(log_df, args.names)


def report(spark: SparkSession, args: Namespace) -> None:
    """Report on the logs: sentiment by hour or account, outages, agreement of the models, incomplete minutes."""
    _write_or_show(
        LOG_REPORTS[args.kind](
            PredictionLogs(spark, args.logs).read(args.names), args.names
        ),
        args.output,
    )


def sample(spark: SparkSession, args: Namespace) -> None:
    """Draw a fair sample of each chosen model's log for people to label."""
    live.write_labelling_samples(
        PredictionLogs(spark, args.logs).read(args.names),
        args.output,
        args.size,
        args.seed,
    )


def evaluate(spark: SparkSession, args: Namespace) -> None:
    """Report precision, recall and F1 of logs to which people added the true labels."""
    _write_or_show(hand_labels.evaluate(read_hand_labels(spark, dict(args.labelled))))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of Parquet tables."""
    if args.output:
        folders.require_absent(spark, args.output)
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Copy models that Spark ML saved into a model folder."""
    store = ModelStore(spark, args.models)
    paths = dict(args.saved)
    store.require_absent(list(paths))
    store.keep_stop_words(_load_stop_words(spark, args))
    vectors_path = paths.pop(WORD_VECTORS, None)
    if paths:
        store.save_classifiers(
            {
                name: spark_ml.read_classifier(spark, name, path)
                for name, path in paths.items()
            }
        )
    if vectors_path:
        store.save_word_vectors(spark_ml.read_word_vectors(spark, vectors_path))


def adopt_logs(spark: SparkSession, args: Namespace) -> None:
    """Start the logs with copies of older ones that were written with Spark's default CSV options."""
    new_logs = PredictionLogs(spark, args.logs)
    paths = dict(args.older)
    new_logs.require_absent(list(paths))
    for name, path in paths.items():
        new_logs.append(name, read_spark_default_log(spark, path), "adopted")


def _load_stop_words(spark: SparkSession, args: Namespace) -> list[str]:
    return (
        collect_stop_words(spark.read.text(args.stop_words))
        if args.stop_words
        else english_stop_words()
    )


def _build_skip_gram_settings(args: Namespace) -> SkipGram:
    return SkipGram(
        args.vector_size, args.min_count, passes=args.passes, partitions=args.partitions
    )


def _build_schedule(args: Namespace) -> Schedule:
    return CATCH_UP if args.catch_up else Schedule(args.batch_interval, args.duration)


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_REPORT_ROWS, truncate=False)
