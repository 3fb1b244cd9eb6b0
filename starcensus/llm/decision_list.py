"""Decision lists of threshold rules, learned by sequential covering.

Rules are grown by information gain, pruned on a holdout set and scored by description length, as
in Cohen, "Fast effective rule induction", ICML 1995.

Training uses all examples, without sampling. DataFrame examples are aggregated in Spark until the
rules narrow them to a small subset, which is then collected to avoid a Spark job per later step.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from operator import and_, or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcensus.llm.cuts import find_best_split, information_gain

Features = Mapping[str, np.ndarray]

# As in the paper, keep adding rules while the description length is within this many bits of the best.
_MDL_SLACK_BITS = 64

# Maximum number of examples collected to the driver at a time.
FETCHED_ROWS = 10_000


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of NumPy arrays or on a Spark struct column."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features):
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match rejects a row. Rows that match no rule are accepted."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, features: Column) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
        case = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case = case.when(rule.holds(features), F.lit(str(rule)))
        return case

    def holds(self, features):
        """Return whether any rule matches. Requires at least one rule."""
        return reduce(or_, (rule.holds(features) for rule in self.rules))

    def __str__(self) -> str:
        return "\n".join(
            [*(f"reject if {rule}" for rule in self.rules), "otherwise keep"]
        )


def learn_decision_list(
    features: Features, labels: np.ndarray, seed: int = 0
) -> DecisionList:
    """Learn rules that cover the bad rows (true ``labels``) while reducing the description length.

    The description length is the number of bits needed to encode the rules and the rows they
    misclassify. It is the only limit on the number of rules or conditions. Each rule uses a new
    stratified split that holds out a third of each class for pruning.
    """
    return _run_sequential_covering(_LocalExamples(features, labels), seed)


def learn_from_table(examples: DataFrame, seed: int = 0) -> DecisionList:
    """Learn rules like ``learn_decision_list``, from a DataFrame of any size.

    ``examples`` needs a unique ``id``, a ``bad`` label and a ``features`` struct. It is scanned
    many times, so it should be materialized.
    """
    return _run_sequential_covering(_DistributedExamples(examples), seed)


class _LocalExamples:
    """In-memory examples. A *predicate* is a function of the features, such as ``Rule.holds``."""

    def __init__(self, features: Features, labels: np.ndarray) -> None:
        self._features, self._bad = features, labels
        self.size = len(labels), int(labels.sum())

    def fetched_if_few(self) -> _LocalExamples:
        return self

    def where(self, predicate: Callable, expected: bool = True) -> _LocalExamples:
        return self._subset(predicate(self._features) == expected)

    def sizes(self, predicates: Sequence[Callable]) -> list[tuple[int, int]]:
        """Count the total and bad rows that match each predicate."""
        matched_labels = (
            self._bad[predicate(self._features)] for predicate in predicates
        )
        return [(len(labels), int(labels.sum())) for labels in matched_labels]

    def split(self, rng: np.random.Generator) -> tuple[_LocalExamples, _LocalExamples]:
        is_holdout = np.zeros(len(self._bad), bool)
        is_holdout[np.lexsort([rng.permutation(len(self._bad)), self._bad])[::3]] = True
        return self._subset(~is_holdout), self._subset(is_holdout)

    def distinct_values(self) -> int:
        return sum(len(np.unique(values)) for values in self._features.values())

    def best_condition(self) -> tuple[float, Condition | None]:
        splits = [
            split
            for feature in self._features.items()
            for split in _find_best_splits(*feature, self._bad)
        ]
        return max(splits, key=lambda split: split[0], default=(0, None))

    def _subset(self, mask: np.ndarray) -> _LocalExamples:
        features = {name: values[mask] for name, values in self._features.items()}
        return _LocalExamples(features, self._bad[mask])


class _DistributedExamples:
    """DataFrame-backed examples with the same interface as ``_LocalExamples``."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._names = rows.schema["features"].dataType.names

    @cached_property
    def size(self) -> tuple[int, int]:
        return self.sizes([lambda _: F.lit(True)])[0]

    def fetched_if_few(self) -> _Examples:
        if self.size[0] > FETCHED_ROWS:
            return self
        rows = sorted(self._rows.select("id", "bad", "features").collect())
        values = np.array([row.features for row in rows], float).reshape(
            -1, len(self._names)
        )
        return _LocalExamples(
            dict(zip(self._names, values.T)), np.array([row.bad for row in rows], bool)
        )

    def where(self, predicate: Callable, expected: bool = True) -> _DistributedExamples:
        return _DistributedExamples(
            self._rows.where(predicate(F.col("features")) == expected)
        )

    def sizes(self, predicates: Sequence[Callable]) -> list[tuple[int, int]]:
        match_exprs = [predicate(F.col("features")) for predicate in predicates]
        counts = (
            F.array(F.count_if(expr), F.count_if(expr & F.col("bad")))
            for expr in match_exprs
        )
        return list(
            map(tuple, self._rows.agg(F.array(*counts).alias("sizes")).first().sizes)
        )

    def split(
        self, rng: np.random.Generator
    ) -> tuple[_DistributedExamples, _DistributedExamples]:
        is_holdout = F.xxhash64(F.lit(int(rng.integers(2**31))), "id") % 3 == 0
        return _DistributedExamples(
            self._rows.where(~is_holdout)
        ), _DistributedExamples(self._rows.where(is_holdout))

    def distinct_values(self) -> int:
        return self._rows.selectExpr("posexplode(array(features.*))").distinct().count()

    def best_condition(self) -> tuple[float, Condition | None]:
        gain, split = find_best_split(self._rows, self._names)
        return gain, split and Condition(*split)


_Examples = _LocalExamples | _DistributedExamples


def _run_sequential_covering(examples: _Examples, seed: int) -> DecisionList:
    examples = examples.fetched_if_few()
    rng = np.random.default_rng(seed)
    description_length = _DescriptionLength(examples)
    rules: list[Rule] = []
    min_length = description_length(rules)
    while (
        examples.size[1] and description_length(rules) <= min_length + _MDL_SLACK_BITS
    ):
        grow_set, prune_set = examples.split(rng)
        conditions = _grow_rule(grow_set)
        if not conditions:
            break
        rules.append(_prune_rule(conditions, prune_set.fetched_if_few()))
        min_length = min(min_length, description_length(rules))
        examples = examples.where(rules[-1].holds, False).fetched_if_few()
    for i in reversed(range(len(rules))):
        rules = min(rules[:i] + rules[i + 1 :], rules, key=description_length)
    return DecisionList(tuple(rules))


class _DescriptionLength:
    def __init__(self, examples: _Examples) -> None:
        self._rows, self._bad = examples.size
        self._rejected = cache(
            lambda rules: examples.sizes([DecisionList(rules).holds])[0]
        )
        self._condition_bits = math.log2(2 * max(examples.distinct_values(), 1))

    def __call__(self, rules: Sequence[Rule]) -> float:
        rejected, true_positives = self._rejected(tuple(rules)) if rules else (0, 0)
        # Cap at half: rejecting mostly good rows would encode just as compactly, but is not useful.
        false_positives = min(rejected - true_positives, rejected // 2)
        return (
            self._condition_bits * sum(len(rule.conditions) for rule in rules)
            + _subset_encoding_bits(false_positives, rejected)
            + _subset_encoding_bits(self._bad - true_positives, self._rows - rejected)
        )


def _subset_encoding_bits(subset_size: int, total: int) -> float:
    log_combinations = (
        math.lgamma(total + 1)
        - math.lgamma(subset_size + 1)
        - math.lgamma(total - subset_size + 1)
    )
    return log_combinations / math.log(2)


def _grow_rule(examples: _Examples) -> list[Condition]:
    """Greedily add the highest-gain condition until only bad rows are covered or no gain remains."""
    conditions: list[Condition] = []
    while 0 < examples.size[1] < examples.size[0]:
        examples = examples.fetched_if_few()
        gain, condition = examples.best_condition()
        if gain <= 0:
            break
        conditions.append(condition)
        examples = examples.where(condition.holds)
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, Condition]]:
    """Find the best threshold in each direction among the midpoints of adjacent distinct values."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    bad_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    splits = []
    for above, covered, covered_bad in (False, rows_below, bad_below), (
        True,
        len(labels) - rows_below,
        labels.sum() - bad_below,
    ):
        gain = information_gain(covered, covered_bad, labels.mean())
        best_idx = int(gain.argmax())
        splits.append(
            (
                gain[best_idx],
                Condition(
                    name, above, float(unique_values[best_idx : best_idx + 2].mean())
                ),
            )
        )
    return splits


def _prune_rule(conditions: list[Condition], examples: _Examples) -> Rule:
    """Drop conditions in reverse order, unless that lowers true positives minus false positives."""

    def select_best(candidates: list[list[Condition]]) -> list[Condition]:
        sizes = examples.sizes(
            [Rule(tuple(candidate)).holds for candidate in candidates]
        )
        return candidates[
            np.argmax([2 * covered_bad - covered for covered, covered_bad in sizes])
        ]

    conditions = select_best([conditions[:n] for n in range(1, len(conditions) + 1)])
    for i in reversed(range(len(conditions))):
        if pruned := conditions[:i] + conditions[i + 1 :]:
            conditions = select_best([pruned, conditions])
    return Rule(tuple(conditions))
