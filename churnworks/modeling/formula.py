"""Represent any fitted classifier as a single SQL expression for storage in the registry.

Scoring then needs neither `pyspark.ml` nor Python, and SQL can call the model like a function.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from churnworks.functions.sql_text import sql_string
from churnworks.modeling.scorecard import POINTS_PER_LOG_ODDS, Scorecard
from churnworks.schemas import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

_NODE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Formula:
    """A SQL expression for churn probability over a `features` struct, versioned like `Scorecard`."""

    expression: str
    version: int | None = None
    terms = ()

    def probability_sql(self, prefix: str = "") -> str:
        features = ", ".join(f"'{name}', {prefix}{name}" for name in FEATURES)
        return f"transform(array(named_struct({features})), features -> {self.expression})[0]"

    def score_sql(self, prefix: str = "") -> str:
        """Return SQL for the log-odds in scorecard points."""
        clipped = f"least(greatest({self.probability_sql(prefix)}, 1e-9), 1 - 1e-9)"
        return f"floor(-ln(1 / {clipped} - 1) * {POINTS_PER_LOG_ODDS})"


type Model = Scorecard | Formula


def as_formula(model: Model) -> Formula:
    return (
        model
        if isinstance(model, Formula)
        else Formula(model.probability_sql("features."))
    )


class _TreeNode(NamedTuple):
    """A decision tree node with its left child at index `below` and its right at `below + 1`.

    `split` is (input index, threshold); inputs above the threshold go right. A leaf has no split
    and points to itself.
    """

    split: tuple[int, float] | None
    below: int
    value: float = 0.0


@dataclass(frozen=True)
class ModelInputs:
    """Feature vector layout: `numbers`, then an indicator per (feature, value) in `categories`."""

    categories: Sequence[tuple[str, str]]

    @staticmethod
    def numbers(prefix: str = "") -> list[str]:
        """Return SQL for the log-scaled numeric features, followed by their null indicators."""
        columns = [f"{prefix}{name}" for name in NUMERIC_FEATURES]
        scaled = [
            f"coalesce(sign({name}) * log1p(abs(double({name}))), 0D)"
            for name in columns
        ]
        return scaled + [f"double({name} IS NULL)" for name in columns]

    def linear_sql(self, intercept: float, weights: Sequence[float]) -> str:
        """Return SQL for the intercept plus the weighted sum of the inputs."""
        numeric_exprs = self.numbers("features.")
        terms = [
            f"{intercept!r}D",
            *(f"{w!r}D * {x}" for w, x in zip(weights, numeric_exprs)),
        ]
        category_weights = _array_sql([0.0, *weights[len(numeric_exprs) :]], "double")
        return " + ".join(
            terms + [f"{category_weights}[{i}]" for i in self._category_numbers()]
        )

    def trees_sql(
        self, debug_strings: Sequence[str], weights: Sequence[float], depth: int
    ) -> str:
        """Return SQL for the weighted sum of regression trees, each given as its `toDebugString`.

        Nodes are stored in constant arrays and traversed in a loop, so the generated code has the
        same size for a stump and for a forest. The trees share a small set of distinct splits. Each
        is evaluated once per row, so a traversal step needs only three array lookups.
        """
        nodes: list[_TreeNode | None] = [None] * len(debug_strings)
        for root, (debug_string, weight) in enumerate(zip(debug_strings, weights)):
            _parse_subtree(_NODE.finditer(debug_string), weight, nodes, root)
        splits = sorted({node.split for node in nodes} - {None})
        split_indices = {split: index for index, split in enumerate([None, *splits])}
        next_node = "below[node] + exceeded[split_of[node]]"
        leaf = f"aggregate(sequence(1, {depth}), root, (node, level) -> {next_node})"
        roots = _array_sql(range(len(debug_strings)), "int")
        return _bind_sql_variables(
            f"aggregate({roots}, 0D, (total, root) -> total + value_of[{leaf}])",
            exceeded=self._exceeded_sql(splits),
            split_of=_array_sql([split_indices[node.split] for node in nodes], "int"),
            below=_array_sql([node.below for node in nodes], "int"),
            value_of=_array_sql([node.value for node in nodes], "double"),
        )

    def _exceeded_sql(self, splits: Sequence[tuple[int, float]]) -> str:
        """Build a SQL array: 0 for leaves, then a 0/1 threshold-exceeded flag per sorted split."""
        indicators = [
            f"double(features.{name} <=> {sql_string(value)})"
            for name, value in self.categories
        ]
        inputs = self.numbers("features.") + indicators
        parts = ["array(0)"]
        for input_index, input_splits in groupby(splits, itemgetter(0)):
            thresholds = _array_sql(
                [threshold for _, threshold in input_splits], "double"
            )
            outcomes = (
                f"transform({thresholds}, threshold -> if(given > threshold, 1, 0))"
            )
            parts.append(_bind_sql_variables(outcomes, given=inputs[input_index]))
        return f"concat({', '.join(parts)})"

    def _category_numbers(self) -> list[str]:
        """Return SQL for each text feature value's 1-based index in `categories`, or 0 if absent."""

        def build_index_sql(name: str) -> str:
            indexed_values = [
                (i, value)
                for i, (feature, value) in enumerate(self.categories, 1)
                if feature == name
            ]
            when_clauses = " ".join(
                f"WHEN {sql_string(value)} THEN {i}" for i, value in indexed_values
            )
            return (
                f"CASE features.{name} {when_clauses} ELSE 0 END"
                if indexed_values
                else "0"
            )

        return list(map(build_index_sql, TEXT_FEATURES))


def _parse_subtree(
    matches: Iterator[re.Match],
    weight: float,
    nodes: list[_TreeNode | None],
    node_index: int,
) -> None:
    input_index, threshold, prediction = next(matches).groups()
    if prediction is not None:
        nodes[node_index] = _TreeNode(None, node_index, weight * float(prediction))
        return
    left_child = len(nodes)
    nodes[node_index] = _TreeNode((int(input_index), float(threshold)), left_child)
    nodes.extend([None, None])
    for child in (left_child, left_child + 1):
        _parse_subtree(matches, weight, nodes, child)


def _bind_sql_variables(body: str, **bindings: str) -> str:
    """Wrap `body` in SQL lambdas that bind each name to an expression evaluated only once."""
    for name, expr in bindings.items():
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def _array_sql(values: Sequence[float], element_type: str) -> str:
    """Build a constant array from one literal, which parses much faster than one per value."""
    return f"CAST(split('{','.join(map(repr, values))}', ',') AS ARRAY<{element_type}>)"
