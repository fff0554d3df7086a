"""Gradient boosting over counted combinations of small whole-number features.

Whoever counts cases by feature combination gets a table whose size depends on
the features alone. Boosting runs on that table, and the trees become one SQL
expression, so scoring needs nothing but the engine's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A leaf value, or (feature, highest value of the left side, left, right).
Tree = float | tuple[int, int, "Tree", "Tree"]


@dataclass
class Case:
    """One feature combination with the weight of its positive and all cases."""

    features: tuple[int, ...]
    positive: float
    total: float
    score: float = 0.0


def chance(score: float) -> float:
    return 1 / (1 + math.exp(-max(min(score, 30.0), -30.0)))


def fit_trees(cases: Sequence[Case], trees: int = 24, depth: int = 3, rate: float = 0.4, shrink: float = 2.0) -> list[Tree]:
    """Second-order boosting of the logistic loss; ``shrink`` pulls small leaves to 0."""
    fitted = []
    for _ in range(trees):
        fitted.append(_grow(list(cases), depth, rate, shrink))
        for case in cases:
            case.score += evaluate(fitted[-1], case.features)
    return fitted


def _grow(cases: list[Case], depth: int, rate: float, shrink: float) -> Tree:
    slopes = [(case.positive - case.total * chance(case.score), case.total * chance(case.score) * (1 - chance(case.score))) for case in cases]
    slope, bend = sum(s for s, _ in slopes), sum(b for _, b in slopes)
    best, gain = None, 1e-6
    for feature in range(len(cases[0].features)) if depth and cases else ():
        by_value: dict[int, list[float]] = {}
        for case, (s, b) in zip(cases, slopes):
            sums = by_value.setdefault(case.features[feature], [0.0, 0.0])
            sums[0] += s
            sums[1] += b
        left = [0.0, 0.0]
        for value in sorted(by_value)[:-1]:
            left = [left[0] + by_value[value][0], left[1] + by_value[value][1]]
            right = [slope - left[0], bend - left[1]]
            found = left[0] ** 2 / (left[1] + shrink) + right[0] ** 2 / (right[1] + shrink) - slope**2 / (bend + shrink)
            if found > gain:
                best, gain = (feature, value), found
    if best is None:
        return rate * slope / (bend + shrink)
    feature, value = best
    sides = [[case for case in cases if (case.features[feature] <= value) == left] for left in (True, False)]
    return (feature, value, *(_grow(side, depth - 1, rate, shrink) for side in sides))


def evaluate(tree: Tree, features: Sequence[int]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def trees_as_column(trees: Sequence[Tree], feature: Callable[[int], Column]) -> Column:
    """The score of all trees, as an expression of the feature columns."""
    def branch(tree: Tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(float(tree))
        return F.when(feature(tree[0]) <= tree[1], branch(tree[2])).otherwise(branch(tree[3]))

    return sum((branch(tree) for tree in trees), F.lit(0.0))
