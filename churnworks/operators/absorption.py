"""Compute the expected outcomes of an absorbing Markov chain from observed transitions.

Values are solved by fixed-point iteration. Each step is a join and an aggregation that sets a
state's value to the weighted mean of its successors. Plain iteration converges only at the rate of
absorption, so after each cycle the iterates are combined to minimise the residual (reduced rank
extrapolation). Within a cycle, deltas are propagated instead of values to preserve precision.

The equations are constant, so they are partitioned once and each step shuffles the values to match.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnworks.operators.frames import cached
from churnworks.operators.joins import lookup_join
from churnworks.sources.scratch import IterativeMaterializer, materialize

STEPS_PER_CYCLE = 10
# Terms that share a source state are salted into slices of this size, the target partition size.
TERMS_PER_SLICE = 500_000

_SLICE_KEYS = ["source", "slice"]
_DELTA_COLUMNS = [f"change_{step}" for step in range(STEPS_PER_CYCLE)]


def expected_outcomes(
    transitions: DataFrame, tolerance: float = 1e-10, max_cycles: int = 1_000
) -> DataFrame:
    """Return (state, move_count, value), where value is the expected outcome from that state.

    `transitions` has columns (state, next_state, outcome, move_count). A null next_state marks an
    absorbing transition with reward `outcome`. Absorption must be reachable from every state.
    """
    equations = materialize(_build_equations(materialize(transitions)))
    # Joins only reuse hash partitioning, and a single partition doesn't count as hash-partitioned.
    num_partitions = max(math.ceil(equations.count() / TERMS_PER_SLICE), 2)
    partitioned = equations.repartition(
        num_partitions, *_SLICE_KEYS
    ).sortWithinPartitions(*_SLICE_KEYS)
    with cached(partitioned):
        # Populate the cache first; the planner only sees its partitioning once it is computed.
        partitioned.count()
        return _solve(partitioned, tolerance, max_cycles).drop("slices")


def _solve(equations: DataFrame, tolerance: float, max_cycles: int) -> DataFrame:
    values = equations.filter("is_own").selectExpr("state", "slices", "gain AS value")
    materializer = IterativeMaterializer()
    for _ in range(max_cycles):
        for step in range(STEPS_PER_CYCLE):
            values = _with_next_delta(equations, values, step)
        deltas = materializer.replace(values)
        weights = _extrapolation_weights(deltas)
        # Each step's weight applies to its own delta and to the deltas of all earlier steps.
        coefficients = weights[::-1].cumsum()[::-1]
        extrapolated = f"value + {_weighted_sum_sql(coefficients)} AS value"
        values = deltas.selectExpr("state", "slices", "move_count", extrapolated)

        # The residual accumulates until absorption; the coefficient sum estimates by how much.
        residual = (
            deltas.selectExpr(f"max(abs({_weighted_sum_sql(weights)}))").first()[0]
            or 0.0
        )
        if residual * max(abs(coefficients.sum()), STEPS_PER_CYCLE) <= tolerance:
            return values
    raise ArithmeticError(
        f"values still change by {residual} after {max_cycles} cycles"
    )


def _build_equations(transitions: DataFrame) -> DataFrame:
    """Build the terms of the linear system `value(state) = sum(gain + share * value(source))`.

    Self-loops only delay absorption, so they are excluded. Each state has one `is_own` term that
    holds its gain from absorbing transitions and carries its earlier deltas forward. That term also
    records the number of `slices` (salt buckets) for the terms that have this state as source.
    """
    departures = F.expr("sum(if(state <=> next_state, 0, move_count))")
    total_reward = F.expr("sum(if(next_state IS NULL, move_count * outcome, 0))")
    edges = transitions.filter("state != next_state")
    arrivals = edges.selectExpr("next_state AS state", "true AS is_arrival")
    with_arrivals = transitions.unionByName(arrivals, allowMissingColumns=True)
    states = with_arrivals.groupBy("state").agg(
        F.sum("move_count").alias("move_count"),
        departures.alias("departures"),
        (total_reward / departures).alias("gain"),
        F.expr(f"1 + count(is_arrival) div {TERMS_PER_SLICE}").alias("slices"),
    )
    states = materialize(states.filter("move_count IS NOT NULL"))
    self_terms = states.selectExpr(
        "*", "state AS source", "0L AS slice", "true AS is_own", "0D AS share"
    )
    edges = lookup_join(
        edges, states.selectExpr("state AS next_state", "slices"), ["next_state"]
    )
    edge_terms = lookup_join(
        edges, states.select("state", "departures"), ["state"]
    ).selectExpr(
        "state",
        "next_state AS source",
        "pmod(xxhash64(state), slices) AS slice",
        "false AS is_own",
        "0D AS gain",
        "move_count / departures AS share",
    )
    return self_terms.unionByName(edge_terms, allowMissingColumns=True)


def _with_next_delta(equations: DataFrame, values: DataFrame, step: int) -> DataFrame:
    prior_cols = ["value", *_DELTA_COLUMNS[:step]]
    delta_sql = (
        f"share * {prior_cols[-1]}" if step else "gain + if(is_own, -1, share) * value"
    )
    slices = "explode_outer(sequence(0L, slices - 1)) AS slice"
    terms = equations.join(
        values.selectExpr("state AS source", slices, *prior_cols), _SLICE_KEYS
    )
    return terms.groupBy("state").agg(
        *(
            F.expr(f"max({name}) AS {name}")
            for name in ("move_count", "departures", "slices")
        ),
        *(F.expr(f"max(if(is_own, {name}, NULL)) AS {name}") for name in prior_cols),
        F.expr(f"sum({delta_sql}) AS {_DELTA_COLUMNS[step]}"),
    )


def _extrapolation_weights(deltas: DataFrame) -> np.ndarray:
    """Return the step weights, summing to 1, that minimise the norm of the combined deltas.

    The norm weights each state by its departure count. No step can increase the residual under
    this norm, so extrapolation never makes it worse.
    """
    pairs = combinations_with_replacement(_DELTA_COLUMNS, 2)
    inner_products = [
        f"coalesce(sum(departures * {left} * {right}), 0)" for left, right in pairs
    ]
    gram = np.zeros((STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    gram[np.triu_indices_from(gram)] = deltas.selectExpr(*inner_products).first()
    gram += np.triu(gram, 1).T
    norms = np.sqrt(gram.diagonal()).clip(min=1e-100)
    regularised = gram / np.outer(norms, norms) + 1e-14 * np.eye(STEPS_PER_CYCLE)
    weights = np.linalg.solve(regularised, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight!r}D * {name}"
        for weight, name in zip(weights.tolist(), _DELTA_COLUMNS)
    )
