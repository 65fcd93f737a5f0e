"""Explainable scorecard model that maps feature values to points (thousandths of churn log-odds).

A scorecard compiles to a single SQL expression, so scoring needs no join, shuffle or Python UDF.
All terms for a feature are merged into one CASE expression, which keeps the generated code small
enough for the JVM to compile.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from churnworks.functions.sql_text import sql_string
from churnworks.schemas import NUMERIC_FEATURES, TEXT_FEATURES

POINTS_PER_LOG_ODDS = 1_000


@dataclass(frozen=True)
class Term:
    """Points added when a text feature equals `category` or a numeric feature is within bounds.

    The lower bound is inclusive and the upper bound is exclusive; None means unbounded.
    """

    feature: str
    points: int = 0
    category: str | None = None
    lower_bound: float | None = None
    upper_bound: float | None = None
    term_id: int | None = None

    def match_sql(self) -> str:
        """Return this term's SQL predicate. Null values and unknown features never match."""
        name = self.feature
        if self.category is not None and name in TEXT_FEATURES:
            return f"{name} = {sql_string(self.category)}"
        if self.category is None and name in NUMERIC_FEATURES:
            bounds = {">=": self.lower_bound, "<": self.upper_bound}
            predicates = [
                f"{name} {op} double('{bound}')"
                for op, bound in bounds.items()
                if bound is not None
            ]
            return " AND ".join(predicates) or f"{name} IS NOT NULL"
        return "false"


@dataclass(frozen=True)
class Scorecard:
    """An additive points model. `version` is its registry version, or None if unregistered."""

    base_points: int
    terms: tuple[Term, ...] = ()
    version: int | None = None

    def score_sql(self, prefix: str = "") -> str:
        """Return SQL for the bigint score: base points plus terms matching `<prefix><feature>`."""
        addends = [f"{self.base_points}L"]
        for name in (*TEXT_FEATURES, *NUMERIC_FEATURES):
            build_cases = _text_cases if name in TEXT_FEATURES else _number_cases
            cases = build_cases([term for term in self.terms if term.feature == name])
            branches = [
                f"WHEN {prefix}{name} {cond} THEN {points}L" for cond, points in cases
            ]
            if branches:
                addends.append(f"CASE {' '.join(branches)} ELSE 0L END")
        return f"({' + '.join(addends)})"

    def probability_sql(self, prefix: str = "") -> str:
        return f"1 / (1 + exp(-{self.score_sql(prefix)} / {POINTS_PER_LOG_ODDS}D))"


def _text_cases(terms: Sequence[Term]) -> list[tuple[str, int]]:
    points = Counter()
    for term in terms:
        if term.category is not None:
            points[f"= {sql_string(term.category)}"] += term.points
    return list(points.items())


def _number_cases(terms: Sequence[Term]) -> list[tuple[str, int]]:
    """Return (condition, total points) for each interval between bounds, highest interval first."""
    deltas = Counter()
    for term in terms:
        start = _bound_sort_key(term.lower_bound, -math.inf)
        end = _bound_sort_key(term.upper_bound, math.inf)
        if term.category is None and start < end:
            deltas[start] += term.points
            deltas[end] -= term.points
    cases, points = [], 0
    for bound in sorted(deltas.keys() - {math.inf}):
        points += deltas[bound]
        cases.append(
            ("IS NOT NULL" if bound == -math.inf else f">= {bound!r}D", points)
        )
    return cases[::-1]


def _bound_sort_key(bound: float | None, default: float) -> float:
    """Return a bound's sort key, or `default` if unbounded. NaN sorts last, as it does in Spark."""
    if bound is None:
        return default
    return math.inf if math.isnan(bound) else bound
