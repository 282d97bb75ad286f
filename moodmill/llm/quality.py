"""Rejecting junk by two fixed rules and a learned decision list, all as built-in expressions.

Statistics cover the whole text, however long. A null text counts as empty, which fails the fixed
rules. Each row is judged on its own, so ids, repeats and other columns play no part.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from moodmill.llm.decision_lists import DecisionList, Example, learn_decision_list
from moodmill.llm.frames import WORD, expand_struct, sample_labelled_docs, let, words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_EXAMPLES = 20_000

# A window's hash is built by doubling: from single words to runs of 2, 4 and 8.
WINDOW_HALVES = (1, 2, 4)
WINDOW_WORDS = 2 * WINDOW_HALVES[-1]

# The kinds of characters that are counted.
CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"[0-9]",
    "n_exclamations": r"[!?]",
}


def text_statistics(text: Column) -> Column:
    """A struct of counts.

    ``word_chars`` are the code points in words. ``n_dup_lines`` are the lines with a word that equal an
    earlier line. ``n_repeat_words`` are the words in any 8-word window that occurs twice or more.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))

    def counts(all_words: Column) -> Column:
        named = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in CHARACTER_CLASSES.items()
            },
            "n_distinct_words": size(array_distinct(all_words)),
            "n_lines": size(lines),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(
                _window_hashes(all_words), _count_words_in_repeated_windows
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in named.items())
        )

    return let(words(text), counts)


def evaluate_text_quality(text: Column, rules: DecisionList) -> Column:
    """``text_statistics`` with ``base_failed``, the learned rule that rejects the text (``rule``) and ``kept``."""

    def judged(counts: Column) -> Column:
        base_failed = _fails_fixed_rules(counts)
        rule = when(~base_failed, rules.first_match(_features(counts)))
        verdict = counts.withField("base_failed", base_failed).withField("rule", rule)
        return verdict.withField("kept", ~base_failed & rule.isNull())

    return let(text_statistics(text), judged)


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
) -> DecisionList:
    """Rules that reject what ``labels`` marks 0 and the fixed rules let through.

    They are fitted on the statistics of at most ``max_examples`` labelled documents. Null and
    contradicting labels are ignored. Without examples of both kinds there are no rules.
    """
    sample = sample_labelled_docs(docs, labels, label, max_examples)
    counts = col("counts")
    measured = sample.select(
        "doc_id", "label", explode(array(text_statistics(col("text")))).alias("counts")
    )
    rows = measured.filter(~_fails_fixed_rules(counts)).select(
        xxhash64("doc_id"), "label", _features(counts)
    )
    return learn_decision_list(
        [
            Example(values.asDict(), not good)
            for _, good, values in sorted(rows.collect())
        ]
    )


def evaluate_document_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Per input row ``doc_id`` and the fields of ``quality_verdict``."""
    return docs.select(
        "doc_id", expand_struct(evaluate_text_quality(col("text"), rules))
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """The rows that pass the fixed rules and the learned ones."""
    return docs.filter(evaluate_text_quality(col("text"), rules)["kept"])


def _fails_fixed_rules(counts: Column) -> Column:
    too_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    return (counts["n_words"] < MIN_WORDS) | too_repetitive


def _features(counts: Column) -> Column:
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "exclamations_per_word": ("n_exclamations", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "repeated_word_share": ("n_repeat_words", "n_words"),
        "repeated_line_share": ("n_dup_lines", "n_lines"),
        "words_per_line": ("n_words", "n_lines"),
    }
    shares = (
        try_divide(counts[part], counts[whole]).alias(name)
        for name, (part, whole) in ratios.items()
    )
    # Unlike the plain share of distinct words, this ratio of logarithms hardly falls as a text gets longer.
    variety = try_divide(log(counts["n_distinct_words"]), log(counts["n_words"]))
    return struct(
        *shares, variety.alias("word_variety"), counts["n_words"].alias("n_words")
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _window_hashes(all_words: Column) -> Column:
    def doubled(runs: Column, half: int) -> Column:
        def paired(bound: Column) -> Column:
            count = greatest(size(bound) - half, lit(0))
            return zip_with(
                F.slice(bound, 1, count),
                F.slice(bound, 1 + half, count),
                lambda a, b: xxhash64(a, b),
            )

        return let(runs, paired)

    windows = all_words
    for half in WINDOW_HALVES:
        windows = doubled(windows, half)
    return windows


def _count_words_in_repeated_windows(windows: Column) -> Column:
    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["hash"].isin(
                get(ordered, place - 1)["hash"], get(ordered, place + 1)["hash"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        added = transform(
            starts,
            lambda start, place: least(
                start - get(starts, place - 1), lit(WINDOW_WORDS)
            ),
        )
        return aggregate(added, lit(0), lambda total, count: total + count)

    placed = transform(
        windows,
        lambda window, start: struct(window.alias("hash"), start.alias("start")),
    )
    return when(
        _count_duplicates(windows) > 0,
        let(let(sort_array(placed), repeated_starts), covered),
    ).otherwise(0)
