"""Model diagnostics: error analysis, word attribution and model comparison."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_overlap,
    col,
    count,
    explode_outer,
    expr,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from moodmill.functions.text import (
    URL_PATTERN,
    MENTION_OR_HASHTAG_PATTERN,
    NEGATIONS,
    REPEATED_CHARS_PATTERN,
    strip_markup,
)
from moodmill.models.classifiers import LinearModel
from moodmill.models.word_vectors import WordVectors
from moodmill.operators.features import with_features, with_words
from moodmill.operators.metrics import confusion_counts, with_rates
from moodmill.operators.scoring import (
    TextScorer,
    unpivot_by_model,
    prediction_of_named_model,
    with_predictions,
)
from moodmill.operators.vocabulary import word_occurrences


def metrics_by_trait(df: DataFrame, text_col: str, scorer: TextScorer) -> DataFrame:
    """Compute confusion counts and metrics against ``label`` per model and text ``trait``.

    Traits are the special cases in text preprocessing. A text counts under every trait it has, and under ``all``.
    """
    raw = col(text_col)
    traits = {
        "all": lit(True),
        "mention_or_hashtag": raw.rlike(MENTION_OR_HASHTAG_PATTERN),
        "link": raw.rlike(URL_PATTERN),
        "markup": strip_markup(raw) != raw,
        "stretched_letters": raw.rlike(REPEATED_CHARS_PATTERN),
        "negation": arrays_overlap("words", lit(list(NEGATIONS))),
        "no_words": size("words") == 0,
    }
    matched_traits = array_compact(
        array(*(when(condition, name) for name, condition in traits.items()))
    )
    texts = with_words(df, text_col, scorer.stop_words).select(
        "label", "words", matched_traits.alias("traits")
    )
    scored = unpivot_by_model(
        with_predictions(with_features(texts, scorer.vectors), scorer.classifiers),
        scorer.names,
    )
    return with_rates(
        confusion_counts(
            scored.withColumn("trait", explode_outer("traits")), ["model_name", "trait"]
        )
    )


def word_contributions(
    texts: DataFrame, vectors: WordVectors, model: LinearModel
) -> DataFrame:
    """Compute each in-vocabulary word's ``contribution`` to the total margin of the preprocessed texts.

    ``lean`` is the dot product of the word's vector and the model weights. Each occurrence contributes ``lean``
    divided by the text's word count. Occurrences are aggregated before the join to avoid skew from frequent words.
    """
    occurrences = word_occurrences(
        texts.withColumn("length", size("words")), col("words"), "length"
    )
    totals = occurrences.groupBy("word").agg(
        count("*").alias("occurrences"), expr("sum(1 / length) AS share")
    )
    products = zip_with(
        "vec", lit(list(model.weights)), lambda value, weight: value * weight
    )
    word_scores = vectors.table.select(
        "word", aggregate(products, lit(0.0), lambda acc, x: acc + x).alias("lean")
    )
    return totals.join(word_scores, "word").selectExpr(
        "word", "occurrences", "lean", "lean * share AS contribution"
    )


def compare_scorers(
    df: DataFrame, text_col: str, old: TextScorer, new: TextScorer
) -> DataFrame:
    """Count, per model, the flipped predictions and each scorer's correct predictions on rows with a ``label``."""
    if set(old.names) != set(new.names):
        raise ValueError(f"cannot compare {old.names} with {new.names}")
    baseline = old.outcomes(df, text_col).select(
        "label", text_col, struct(*old.names).alias("before")
    )
    scored = new.score(baseline, text_col).select(
        "model_name", "label", col("prediction").alias("new"), "before.*"
    )
    return (
        scored.withColumn("old", prediction_of_named_model(old.names))
        .groupBy("model_name")
        .agg(
            expr("count(*) AS texts"),
            expr("count_if(new > old) AS turned_positive"),
            expr("count_if(new < old) AS turned_negative"),
            expr("count(label) AS labelled_texts"),
            expr("count_if(old = label) AS old_right"),
            expr("count_if(new = label) AS new_right"),
        )
    )
