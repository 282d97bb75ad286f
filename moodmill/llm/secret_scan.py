"""Secret detection and redaction: patterns find candidates, and a random forest filters out false positives."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    inline_outer,
    lit,
    make_valid_utf8,
    size,
    struct,
    xxhash64,
)

from moodmill.learning.forest import ForestSettings, fit_forest
from moodmill.llm.frames import unique_column_name
from moodmill.llm.secret_candidates import (
    DICTIONARY_WORD_LENGTHS,
    features,
    find_candidates,
)
from moodmill.llm.workers import set_default_batch_size
from moodmill.models.classifiers import Forest
from moodmill.runtime import materialize

MAX_FINDINGS = 100_000
FOREST_SETTINGS = ForestSettings(num_trees=40, max_depth=10)
REDACTION = "[REDACTED]"

FINDING_COLUMNS = ("before", "value", "after", "path")
SCAN_SCHEMA = "n_candidates int, secrets array<struct<start: int, end: int, kind: string, score: double>>, text string"
SECRET_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "kind": pa.string(), "score": pa.float64()}
)
SCAN_TYPE = pa.struct(
    {"n_candidates": pa.int32(), "secrets": pa.list_(SECRET_TYPE), "text": pa.string()}
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: frozenset[str]

    def scan(self, texts: Sequence[str], paths: Sequence[str]) -> list[dict]:
        """Return one ``SCAN_SCHEMA`` record per text. The redacted text is ``None`` if no secrets were found."""
        candidates_per_text = [find_candidates(text) for text in texts]
        feature_rows = [
            features(*candidate.in_context(text), path, self.dictionary)
            for text, path, candidates in zip(texts, paths, candidates_per_text)
            for candidate in candidates
        ]
        scores = iter(
            self.forest.score(np.array(feature_rows, np.float64))
            if feature_rows
            else ()
        )
        results = []
        for text, candidates in zip(texts, candidates_per_text):
            scored = [
                candidate._asdict() | {"score": next(scores)}
                for candidate in candidates
            ]
            secrets = [
                finding
                for finding in scored
                if finding["score"] > self.forest.threshold
            ]
            clean_spans = zip(
                [0, *(s["end"] for s in secrets)],
                [*(s["start"] for s in secrets), None],
            )
            redacted = (
                REDACTION.join(text[start:end] for start, end in clean_spans)
                if secrets
                else None
            )
            results.append(
                {"n_candidates": len(candidates), "secrets": secrets, "text": redacted}
            )
        return results


def vocabulary_words(vocabulary_json: str) -> frozenset[str]:
    """Build a dictionary of common words and names from the tokens that have an end-of-word suffix."""
    model = json.loads(vocabulary_json)["model"]
    suffix = model["end_of_word_suffix"] or ""
    words = (
        token.removesuffix(suffix) for token in model["vocab"] if token.endswith(suffix)
    )
    ascii_words = (word for word in words if word.isascii() and word.isalpha())
    return frozenset(
        word for word in ascii_words if len(word) in DICTIONARY_WORD_LENGTHS
    )


def extract_unlabelled_findings(
    docs: DataFrame, path: Column | None = None
) -> DataFrame:
    """Return each candidate as ``doc_id, before, value, after, path``. Add ``is_secret`` to use them for training.

    The rows contain unredacted values, so treat them as sensitive.
    """
    set_default_batch_size(docs.sparkSession)

    @arrow_udf("array<struct<before: string, value: string, after: string>>")
    def candidates_in_context(texts: pa.Array) -> pa.Array:
        candidates = [
            [c.in_context(text) for c in find_candidates(text)]
            for text in texts.fill_null("").to_pylist()
        ]
        return pa.array(
            candidates,
            pa.list_(pa.struct(dict.fromkeys(FINDING_COLUMNS[:3], pa.string()))),
        )

    text, path = _text_and_path(path)
    # A non-outer explode would make Spark filter out empty arrays first, running the UDF twice per text.
    findings = docs.select(
        "doc_id", inline_outer(candidates_in_context(text)), path.alias("path")
    )
    return findings.filter(col("value").isNotNull())


def learn_secret_model(
    findings: DataFrame, dictionary: frozenset[str], max_findings: int = MAX_FINDINGS
) -> SecretModel:
    """Fit the random forest on at most ``max_findings`` rows of ``before, value, after, path, is_secret``.

    Rows are sampled and ordered by hash, so the model does not depend on the input partitioning.
    Null strings are treated as empty, and unlabelled rows are ignored.
    """

    @arrow_udf("array<double>")
    def extract_features(rows: pa.Array) -> pa.Array:
        vectors = [
            list(map(float, features(**row, dictionary=dictionary)))
            for row in rows.to_pylist()
        ]
        return pa.array(vectors, pa.list_(pa.float64()))

    label = col("is_secret").cast("double").alias("label")
    labelled = findings.select(*FINDING_COLUMNS, label).fillna("").dropna()
    if labelled.select("label").distinct().count() < 2:
        raise ValueError("the findings must include both secrets and false positives")
    sample = labelled.orderBy(xxhash64(*labelled.columns)).limit(max_findings)
    examples = sample.select(
        extract_features(struct(*FINDING_COLUMNS)).alias("features"), "label"
    )
    return SecretModel(fit_forest(materialize(examples), FOREST_SETTINGS), dictionary)


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: Column | None = None
) -> DataFrame:
    """Return ``doc_id, n_candidates, n_secrets, secrets`` and the redacted ``text`` for each input row.

    ``path`` is the source path of the text. ``secrets`` holds each secret's span (in code points of the
    original text), kind and score, but never its value. Each text is scanned independently and in full,
    without a shuffle, so ids may be null or duplicated. A null text stays null and has no
    candidates, a null path is treated as empty, and empty input produces empty output.
    """
    scanned = docs.select(
        "doc_id",
        "text",
        _build_scan_column(docs.sparkSession, model, path).alias("scan"),
    )
    return scanned.select(
        "doc_id",
        "scan.n_candidates",
        size("scan.secrets").alias("n_secrets"),
        "scan.secrets",
        coalesce("scan.text", "text").alias("text"),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: Column | None = None,
    length: str | None = None,
) -> DataFrame:
    """Redact secrets in ``text``, keeping all rows and columns. Update any ``length`` column for redacted rows."""
    redacted_col = unique_column_name(docs, "redacted")
    updates = {"text": coalesce(redacted_col, "text")}
    if length:
        updates[length] = coalesce(F.length(redacted_col), length)
    scanned = docs.withColumn(
        redacted_col, _build_scan_column(docs.sparkSession, model, path)["text"]
    )
    return scanned.withColumns(updates).drop(redacted_col)


def _build_scan_column(
    spark: SparkSession, model: SecretModel, path: Column | None
) -> Column:
    set_default_batch_size(spark)

    @arrow_udf(SCAN_SCHEMA)
    def scan(texts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            model.scan(
                texts.fill_null("").to_pylist(), paths.fill_null("").to_pylist()
            ),
            SCAN_TYPE,
        )

    return scan(*_text_and_path(path))


def _text_and_path(path: Column | None) -> tuple[Column, Column]:
    return make_valid_utf8(col("text").cast("string")), (
        lit("") if path is None else path.cast("string")
    )
