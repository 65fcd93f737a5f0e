"""An explainable baseline: odds ratios from an L2-regularised logistic regression of churn.

The model is fitted by Newton's method, with one aggregation per iteration. Rows with the same
values for all text features form a cell and share an intercept, so each iteration needs only a
small matrix of sums per cell and never builds the full Hessian.
"""

import math
from collections.abc import Callable
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnworks.operators.frames import create_local_df
from churnworks.operators.joins import lookup_join
from churnworks.schemas import FEATURES, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from churnworks.sources.scratch import materialize

_DENSE_TERMS = ["intercept", *NUMERIC_FEATURES]
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


def odds_ratios(features: DataFrame, penalty: float = 0.005) -> DataFrame:
    """Return (term, odds_ratio), minimising mean log loss plus `penalty` times the squared weights.

    Numeric features are standardised, so their ratios are per standard deviation. Each value of a
    text feature is a separate term, such as `country=FR`. The result is empty unless both classes
    are present.
    """
    schema = "term string, odds_ratio double"
    labelled = materialize(
        features.filter(F.col(LABEL).isNotNull()).select(*FEATURES, LABEL)
    )
    summary = labelled.selectExpr(
        "count(*) AS rows",
        f"min({LABEL}) < max({LABEL}) AS both_labels",
        *(
            f"array(avg({name}), stddev_pop({name})) AS {name}"
            for name in NUMERIC_FEATURES
        ),
    ).first()
    if not summary.both_labels:
        return create_local_df(features.sparkSession, [], schema)

    scaled_cols = {
        name: _standardise(name, *summary[name]) for name in NUMERIC_FEATURES
    }
    model = _CellModel(labelled.withColumns({"intercept": F.lit(1.0), **scaled_cols}))
    weights = model.fit(ridge=2 * penalty * summary.rows)
    return create_local_df(
        features.sparkSession, zip(model.terms, map(math.exp, weights)), schema
    )


def _standardise(name: str, mean: float | None, stddev: float | None) -> Column:
    return F.expr(
        f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0D)" if stddev else "0D"
    )


class _CellModel:
    def __init__(self, inputs: DataFrame):
        self._inputs = inputs
        self._cells = inputs.select(*TEXT_FEATURES).distinct().collect()
        cell_terms = [
            (cell_index, f"{name}={value}")
            for cell_index, cell in enumerate(self._cells)
            for name, value in zip(TEXT_FEATURES, cell)
            if value is not None
        ]
        self.terms = [*_DENSE_TERMS, *sorted({term for _, term in cell_terms})]
        term_indices = {term: index for index, term in enumerate(self.terms)}
        self._member_cells = np.array([cell_index for cell_index, _ in cell_terms], int)
        self._member_terms = np.array(
            [term_indices[term] for _, term in cell_terms], int
        )

    def fit(self, ridge: float) -> np.ndarray:
        """Fit and return the weight of each term, halving any step that increases the loss."""
        penalties = np.r_[0, np.full(len(self.terms) - 1, ridge)]
        weights = np.zeros(len(self.terms))
        step = 0
        best_loss = math.inf
        for _ in range(_MAX_ITERATIONS):
            trial_weights = weights - step
            loss, gradients, hessians = self._sums(self._by_cell(trial_weights))
            loss += penalties @ trial_weights**2 / 2
            if loss > best_loss * (1 + 1e-10):
                step /= 2
                continue

            def apply_hessian(direction: np.ndarray) -> np.ndarray:
                cell_products = np.einsum(
                    "cij,cj->ci", hessians, self._by_cell(direction)
                )
                return self._by_term(cell_products) + penalties * direction

            weights, best_loss = trial_weights, loss
            step = _solve_conjugate_gradient(
                apply_hessian, self._by_term(gradients) + penalties * weights
            )
            if np.abs(step).max() < _TOLERANCE:
                return weights - step
        raise ArithmeticError(
            f"the fit has not converged after {_MAX_ITERATIONS} steps"
        )

    def _by_cell(self, weights: np.ndarray) -> np.ndarray:
        """Return each cell's dense weights, with its category weights added to the intercept."""
        cell_weights = np.tile(weights[: len(_DENSE_TERMS)], (len(self._cells), 1))
        np.add.at(cell_weights[:, 0], self._member_cells, weights[self._member_terms])
        return cell_weights

    def _by_term(self, cell_values: np.ndarray) -> np.ndarray:
        """Sum per-cell values into per-term totals (the transpose of `_by_cell`)."""
        totals = np.r_[
            cell_values.sum(axis=0), np.zeros(len(self.terms) - len(_DENSE_TERMS))
        ]
        np.add.at(totals, self._member_terms, cell_values[self._member_cells, 0])
        return totals

    def _sums(self, cell_weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the total log loss and each cell's gradient and Hessian."""
        rows = [
            (*cell, i, cell_weights[i].tolist()) for i, cell in enumerate(self._cells)
        ]
        key_schema = ", ".join(f"{name} string" for name in TEXT_FEATURES)
        cells = create_local_df(
            self._inputs.sparkSession, rows, f"{key_schema}, cell int, w array<double>"
        )
        log_odds = F.expr(
            " + ".join(f"w[{i}] * {name}" for i, name in enumerate(_DENSE_TERMS))
        )
        scored = lookup_join(self._inputs, cells, TEXT_FEATURES).withColumn(
            "z", log_odds
        )
        row_exprs = [
            f"greatest(z, 0) + log1p(exp(-abs(z))) - {LABEL} * z",
            *(f"(p - {LABEL}) * {name}" for name in _DENSE_TERMS),
            *(
                f"p * (1 - p) * {a} * {b}"
                for a, b in combinations_with_replacement(_DENSE_TERMS, 2)
            ),
        ]
        totals = F.expr(
            f"array({', '.join(f'sum({expr})' for expr in row_exprs)}) AS totals"
        )
        cell_totals = (
            scored.withColumn("p", F.expr("1 / (1 + exp(-z))"))
            .groupBy("cell")
            .agg(totals)
        )
        sums = np.array([row.totals for row in sorted(cell_totals.collect())])
        losses, gradients, upper_triangles = np.hsplit(sums, [1, 1 + len(_DENSE_TERMS)])
        hessians = np.zeros((len(sums), len(_DENSE_TERMS), len(_DENSE_TERMS)))
        row_idx, col_idx = np.triu_indices(len(_DENSE_TERMS))
        hessians[:, row_idx, col_idx] = hessians[:, col_idx, row_idx] = upper_triangles
        return losses.sum(), gradients, hessians


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradient, using only matrix-vector products."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 1e-20 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return solution
