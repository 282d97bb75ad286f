"""Score document toxicity from the clauses matched by a weighted finite-state grammar.

Three components are learned from labels: a lexicon of insulting words and stems in any language,
the grammar weights, and the calibration that maps a text's matches to a probability.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    arrow_udf,
    col,
    count_if,
    explode,
    get,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    substring,
    transform,
    when,
    xxhash64,
)

from moodmill.llm.clause_grammar import DEFAULT_WEIGHTS, build_abuse_grammar
from moodmill.llm.clause_reader import (
    STEM_LENGTHS,
    TERM_PATTERN,
    UNICODE_FLAG,
    ClauseMatcher,
)
from moodmill.llm.frames import sample_labelled_docs, let, materialise, words
from moodmill.llm.workers import WorkerSingleton, set_default_batch_size, utf8_texts

MAX_EXAMPLES = 20_000
NUM_DEDUP_HASHES = 2
MAX_LEXICON_ENTRIES = 20_000
MIN_TOXIC_DOCUMENTS = 3
MIN_STEM_FORMS = 3
MIN_STRENGTH = 0.4

# Common insults, included in the lexicon even if no labelled text contains them.
KNOWN_INSULTS = """
    asshole bastard cretin dumbass idiot idiots imbecile jackass jerk moron morons scumbag stupid
    arschloch dummkopf trottel abruti connard crétin imbécile cabrón estúpido idiota imbécil"""
KNOWN_INSULT_STRENGTH = 0.9

# The bias (log odds of a text with no matches), then the coefficients for match amount and match density.
DEFAULT_CALIBRATION = (-4.0, 3.0, 1.5)
PRIOR_PRECISION = 0.25
FITTING_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, grammar weights and calibration. The defaults work without any labels."""

    words: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(
            KNOWN_INSULTS.split(), KNOWN_INSULT_STRENGTH
        )
    )
    stems: Mapping[str, float] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))
    calibration: tuple[float, float, float] = DEFAULT_CALIBRATION
    readings: tuple[tuple[str, ...], ...] = field(
        default_factory=lambda: build_abuse_grammar().readings, repr=False
    )

    def log_odds(self, n_words: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """Compute each text's log odds from its word count and matches per reading. Unmatched texts get the bias."""
        reading_weights = [
            np.prod([self.weights[name] for name in reading])
            for reading in self.readings
        ]
        evidence, (bias, amount, density) = (matches * reading_weights).sum(
            axis=1
        ), self.calibration
        return (
            bias
            + amount * np.log1p(evidence)
            + density * np.log1p(100 * evidence / np.maximum(n_words, 1))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the toxicity probability, for each input row without a shuffle.

    The score depends only on the full text, so ids may be null or duplicated. Null and empty texts
    get the same minimum score as any text with no matches. Empty input produces empty output.
    """

    def predict_proba(n_words: np.ndarray, matches: np.ndarray) -> pa.Array:
        return pa.array(_sigmoid(model.log_odds(n_words, matches)))

    return docs.select(
        "doc_id",
        _build_clause_match_column(
            docs.sparkSession, model, predict_proba, "double"
        ).alias("score"),
    )


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` documents labelled 1 (toxic) or 0 in ``labels``.

    Null and conflicting labels are ignored. Returns the default model unless both classes are present.
    """
    sample = materialise(
        _drop_near_duplicates(
            sample_labelled_docs(docs, labels, label_col, max_examples)
        ),
        "toxicity-examples",
    )
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel()
    model = _with_learned_lexicon(ToxicityModel(), sample)

    def to_features(n_words: np.ndarray, matches: np.ndarray) -> pa.Array:
        return pa.array(
            np.column_stack([n_words, matches]).tolist(), pa.list_(pa.float64())
        )

    feature_rows = sample.select(
        "doc_id",
        "label",
        _build_clause_match_column(
            docs.sparkSession, model, to_features, "array<double>"
        ),
    )
    examples = np.array(
        [[label, *features] for _, label, features in sorted(feature_rows.collect())]
    )
    return _with_fitted_weights(model, examples[:, 0], examples[:, 1], examples[:, 2:])


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Drop exact and near duplicates, which would make every rare word in one toxic text look like an insult.

    Keeps one example per combination of label and word-trigram MinHash.
    """

    def minhash(seed: int, tokens: Column) -> Column:
        def hash_trigram(word: Column, index: Column) -> Column:
            return xxhash64(
                lit(seed), word, get(tokens, index + 1), get(tokens, index + 2)
            )

        return array_min(transform(tokens, hash_trigram))

    for seed in range(NUM_DEDUP_HASHES):
        window = Window.partitionBy(
            "label", let(words(col("text")), partial(minhash, seed))
        ).orderBy("doc_id")
        sample = (
            sample.withColumn("copy", row_number().over(window))
            .filter(col("copy") == 1)
            .drop("copy")
        )
    return sample


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _build_clause_match_column(
    spark: SparkSession,
    model: ToxicityModel,
    postprocess: Callable[..., pa.Array],
    result_type: str,
) -> Column:
    set_default_batch_size(spark)
    matcher = WorkerSingleton(
        spark, ClauseMatcher, dict(model.words), dict(model.stems)
    )
    width = len(model.readings)

    @arrow_udf(result_type)
    def match_clauses(texts: pa.Array) -> pa.Array:
        results = list(map(matcher.get().read, utf8_texts(texts)))
        return postprocess(
            np.array([n for n, _ in results]),
            np.reshape([totals for _, totals in results], (-1, width)),
        )

    return match_clauses(col("text").cast("string"))


def _with_learned_lexicon(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Add words significantly associated with toxicity, and stems whose other, rarer forms are jointly significant."""
    terms = regexp_extract_all(
        F.replace(lower("text"), lit("’"), lit("'")),
        lit(UNICODE_FLAG + TERM_PATTERN),
        0,
    )
    doc_terms = sample.select("label", explode(array_distinct(terms)).alias("term"))
    counts = materialise(
        doc_terms.groupBy("term").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("uses")
        ),
        "terms",
    )
    n_tested_expr = count_if(col("uses") >= MIN_TOXIC_DOCUMENTS)
    base_rate, n_tested = counts.agg(
        F.sum("toxic") / F.sum("uses"), n_tested_expr
    ).first()
    if not n_tested or not 0 < base_rate < 1:
        return model
    insults = _collect_significant_terms(counts, base_rate, n_tested)

    prefixes = array(
        *(
            when(length("term") >= size, substring("term", 1, size))
            for size in STEM_LENGTHS
        )
    )
    stems = (
        counts.filter(~_is_significant(base_rate, n_tested))
        .withColumn("term", explode(array_compact(prefixes)))
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("uses").alias("uses"),
            count_if(col("toxic") > 0).alias("forms"),
        )
        .filter(col("forms") >= MIN_STEM_FORMS)
    )
    return replace(
        model,
        words={**model.words, **insults},
        stems=_collect_significant_terms(stems, base_rate, n_tested),
    )


def _term_strength(base_rate: float) -> Column:
    """Return a term's smoothed toxic rate, rescaled so that the base rate is 0 and the maximum is 1."""
    return ((col("toxic") + base_rate) / (col("uses") + 1) - base_rate) / (
        1 - base_rate
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's observed toxic rate against the base rate."""
    toxic_count, total = col("toxic"), col("uses")
    classes = ((toxic_count, base_rate), (total - toxic_count, 1 - base_rate))
    return sum(
        when(count > 0, count * log(count / total / rate)).otherwise(0.0)
        for count, rate in classes
    )


def _is_significant(base_rate: float, n_tested: int) -> Column:
    """Check that a term is frequent, strong and significant after correcting for ``n_tested`` comparisons."""
    is_frequent = col("toxic") >= MIN_TOXIC_DOCUMENTS
    return (
        is_frequent
        & (_term_strength(base_rate) >= MIN_STRENGTH)
        & (_log_likelihood_ratio(base_rate) >= log(lit(n_tested)))
    )


def _collect_significant_terms(
    counts: DataFrame, base_rate: float, n_tested: int
) -> dict[str, float]:
    ranked = counts.filter(_is_significant(base_rate, n_tested)).orderBy(
        _log_likelihood_ratio(base_rate).desc(), "term"
    )
    return dict(
        ranked.limit(MAX_LEXICON_ENTRIES)
        .select("term", _term_strength(base_rate))
        .collect()
    )


def _with_fitted_weights(
    model: ToxicityModel, labels: np.ndarray, n_words: np.ndarray, matches: np.ndarray
) -> ToxicityModel:
    """Minimise the log loss using damped Gauss-Newton steps.

    All parameters except the bias are fitted in log space, so a match never lowers a score. A Gaussian
    prior keeps the weights of patterns absent from the training data at their defaults.
    """
    prior = np.array(
        [
            model.calibration[0],
            *np.log([*model.calibration[1:], *model.weights.values()]),
        ]
    )

    def build_model(params: np.ndarray) -> ToxicityModel:
        amount, density, *weights = np.exp(params[1:]).tolist()
        return replace(
            model,
            calibration=(float(params[0]), amount, density),
            weights=dict(zip(model.weights, weights)),
        )

    def log_odds(params: np.ndarray) -> np.ndarray:
        return build_model(params).log_odds(n_words, matches)

    def loss(params: np.ndarray) -> float:
        penalty = PRIOR_PRECISION / 2 * ((params - prior) ** 2).sum()
        return np.logaddexp(0, (1 - 2 * labels) * log_odds(params)).sum() + penalty

    params, identity, epsilon = prior, np.eye(len(prior)), 1e-6
    for _ in range(FITTING_STEPS):
        logits = log_odds(params)
        probs = _sigmoid(logits)
        jacobian = (
            np.array([log_odds(params + epsilon * axis) - logits for axis in identity])
            / epsilon
        )
        gradient = jacobian @ (probs - labels) + PRIOR_PRECISION * (params - prior)
        step = np.linalg.solve(
            (jacobian * probs * (1 - probs)) @ jacobian.T + PRIOR_PRECISION * identity,
            gradient,
        )
        step /= max(1.0, np.abs(step).max())
        best_params = min(
            (params - step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(best_params) > loss(params) - 1e-6:
            break
        params = best_params
    return build_model(params)
