"""Ordered rules learned by sequential covering with incremental reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Statistics = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping):
        """Evaluate the condition on either NumPy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping):
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a single ``CASE`` expression that returns the text of the first matching rule, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(statistics), str(rule))
        return case_expr


def learn_rules(
    statistics: Statistics,
    target: np.ndarray,
    min_precision: float = 0.75,
    min_support: int = 2,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that predict ``target``, growing each on two thirds of the remaining rows and pruning on the rest.

    Training stops at the first rule that covers fewer than ``min_support`` positive rows or whose precision is below
    ``min_precision``, either on all remaining rows or on the holdout set.
    """
    rng, rules = np.random.default_rng(seed), []
    while target.sum() >= max(min_support, 1):
        stratified_order = np.lexsort((rng.random(len(target)), ~target))
        is_holdout = np.zeros(len(target), bool)
        is_holdout[stratified_order[1::3]] = True
        conditions = _grow_rule(
            _select_rows(statistics, ~is_holdout), target[~is_holdout]
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _select_rows(statistics, is_holdout), target[is_holdout]
        )
        covered = rule.holds(statistics)
        correct = target[covered]
        holdout_correct = target[covered & is_holdout]
        if (
            correct.sum() < min_support
            or not len(holdout_correct)
            or min(correct.mean(), holdout_correct.mean()) < min_precision
        ):
            break
        rules.append(rule)
        statistics = _select_rows(statistics, ~covered)
        target = target[~covered]
    return DecisionList(tuple(rules))


def _select_rows(statistics: Statistics, mask: np.ndarray) -> Statistics:
    return {name: values[mask] for name, values in statistics.items()}


def _grow_rule(statistics: Statistics, target: np.ndarray) -> list[Condition]:
    """Greedily add conditions by information gain until only positive rows are covered or there is no further gain."""
    conditions = []
    while target.any() and not target.all():
        candidates = [
            _find_best_threshold(name, statistics[name], above, target)
            for name in statistics
            for above in (True, False)
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(statistics)
        statistics, target = _select_rows(statistics, covered), target[covered]
    return conditions


def _find_best_threshold(
    name: str, values: np.ndarray, above: bool, target: np.ndarray
) -> tuple[tuple[float, float], Condition]:
    """Return ((FOIL gain, relative margin), condition) for the best split. The margin serves as a tiebreaker."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    true_positives = np.cumsum(target[order])[:-1]
    precision = np.maximum(true_positives, 1) / np.arange(1, len(order))
    gaps = np.abs(np.diff(sorted_values))
    gains = np.where(gaps > 0, true_positives * np.log2(precision / target.mean()), 0)
    split = gains.argmax()
    margin = gaps[split] / (
        np.abs(sorted_values[split : split + 2]).sum() + values.std() or 1
    )
    return (gains[split], margin), Condition(
        name, above, float(sorted_values[split : split + 2].mean())
    )


def _prune_rule(
    conditions: list[Condition], statistics: Statistics, target: np.ndarray
) -> Rule:
    """Return the shortest prefix of the rule that maximizes smoothed precision on the holdout set."""

    def smoothed_precision(rule: Rule) -> float:
        correct = target[rule.holds(statistics)]
        return (correct.sum() + 1) / (len(correct) + 2)

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=smoothed_precision,
    )
