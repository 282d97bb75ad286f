"""Learn an ordered list of threshold rules by sequential covering.

Implements incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995). Each rule is grown
on two thirds of the examples that no earlier rule covers, and pruned on the remaining third.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MAX_RULES = 32
MAX_CONDITIONS = 4
MIN_SUPPORT = 3
MIN_PRECISION = 0.8


class Example(NamedTuple):
    """A training example with named numeric features and a binary label."""

    values: Mapping[str, float]
    positive: bool


@dataclass(frozen=True)
class Condition:
    """A threshold test (``>`` or ``<=``) on a single feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a feature mapping, or build the expression for a struct column."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules evaluated in order, each a conjunction of conditions."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a CASE expression returning the description of the first rule matching a feature struct, or null."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            predicate = lit(True)
            for condition in rule:
                predicate &= condition.holds(features)
            case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
        return case_expr


def learn_decision_list(examples: Sequence[Example]) -> DecisionList:
    """Learn rules for the positive class from pre-shuffled examples. The list is empty if there are no positives.

    Covering stops at the first rule with fewer than ``MIN_SUPPORT`` positives or precision below ``MIN_PRECISION``.
    """
    rules = []
    while len(rules) < MAX_RULES:
        growing_set = [example for index, example in enumerate(examples) if index % 3]
        rule = _prune_rule(_grow_rule(growing_set), examples[::3])
        positives, negatives = _coverage(rule, examples)
        if not rule or positives < max(
            MIN_SUPPORT, MIN_PRECISION * (positives + negatives)
        ):
            break
        rules.append(rule)
        examples = [example for example in examples if not _rule_matches(rule, example)]
    return DecisionList(tuple(rules))


def _rule_matches(rule: Rule, example: Example) -> bool:
    return all(condition.holds(example.values) for condition in rule)


def _coverage(rule: Rule, examples: Sequence[Example]) -> tuple[int, int]:
    labels = [example.positive for example in examples if _rule_matches(rule, example)]
    return sum(labels), len(labels) - sum(labels)


def _grow_rule(examples: Sequence[Example]) -> Rule:
    """Greedily add the condition with the highest information gain until no negative example is covered."""
    rule = ()
    while len(rule) < MAX_CONDITIONS and all(_coverage((), examples)):
        splits = (
            split
            for feature in examples[0].values
            for split in _candidate_splits(examples, feature)
        )
        (gain, _), condition = max(
            splits, key=lambda split: split[0], default=((0, 0), None)
        )
        if gain <= 0:
            break
        rule += (condition,)
        examples = [example for example in examples if condition.holds(example.values)]
    return rule


def _candidate_splits(
    examples: Sequence[Example], feature: str
) -> Iterator[tuple[tuple[float, float], Condition]]:
    """Yield candidate conditions on a feature, scored by information gain with relative margin as the tie-breaker."""
    ordered = sorted(
        (example.values[feature], example.positive) for example in examples
    )
    positives = sum(positive for _, positive in ordered)
    positive_values = {value for value, positive in ordered if positive}
    prior, hits_below = positives / len(ordered), 0
    for count, ((value, positive), (next_value, _)) in enumerate(
        pairwise(ordered), start=1
    ):
        hits_below += positive
        if value < next_value and (
            value in positive_values or next_value in positive_values
        ):
            margin = (next_value - value) / (abs(next_value) + abs(value))
            for above, hits, covered in (
                (False, hits_below, count),
                (True, positives - hits_below, len(ordered) - count),
            ):
                if hits:
                    gain = hits * math.log2(hits / covered / prior)
                    yield (gain, margin), Condition(
                        feature, above, (value + next_value) / 2
                    )


def _prune_rule(rule: Rule, examples: Sequence[Example]) -> Rule:
    """Drop trailing conditions if doing so reduces errors on the held-out examples."""

    def score_rule(candidate: Rule) -> int:
        positives, negatives = _coverage(candidate, examples)
        return positives - negatives

    return max(
        (rule[:length] for length in range(len(rule), 0, -1)),
        key=score_rule,
        default=rule,
    )
