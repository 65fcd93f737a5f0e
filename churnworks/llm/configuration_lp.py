"""The bin packing configuration LP, solved by column generation (Gilmore and Gomory, 1961).

A configuration specifies how many items of each size go into one bin. The LP has one constraint
per size, so the cost of solving it does not depend on the number of items.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = 1e-9
_PIVOTS_PER_SIZE = 20


def optimise_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float = 1e-3
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (as columns) and fractional bin counts that meet `demand` for each size.

    `sizes` must be in descending order. The revised simplex method stops once the dual bound shows
    that the possible saving is less than one bin, or less than a `tolerance` fraction of the bins.
    The solution is feasible after every pivot.
    """
    basis = np.eye(len(sizes), dtype=np.int64)
    inverse = np.eye(len(sizes))

    def pivot(leaving: int, entering: np.ndarray) -> None:
        direction = inverse @ entering
        pivot_row = inverse[leaving] / direction[leaving]
        inverse[:] -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering

    for exhausted_idx, configuration in _generate_greedy_configurations(
        sizes, demand, capacity
    ):
        pivot(exhausted_idx, configuration)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        bin_counts = inverse @ demand
        duals = inverse.sum(axis=0)
        entering = _solve_unbounded_knapsack(sizes, duals, capacity)
        total_bins = bin_counts.sum()
        if total_bins - total_bins / (duals @ entering) < max(
            1, tolerance * total_bins
        ):
            break
        direction = inverse @ entering
        candidate_rows = np.flatnonzero(direction > _EPSILON)
        pivot(
            candidate_rows[
                np.argmin(bin_counts[candidate_rows] / direction[candidate_rows])
            ],
            entering,
        )
    return basis, inverse @ demand


def _generate_greedy_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield largest-first configurations, each with the index of the size whose demand it exhausts."""
    remaining_demand = demand.astype(float)
    is_active = np.ones(len(sizes), bool)
    while is_active.any():
        configuration = np.zeros(len(sizes), np.int64)
        free_capacity = capacity
        for size_idx in np.flatnonzero(is_active):
            configuration[size_idx], free_capacity = divmod(
                free_capacity, sizes[size_idx]
            )
        used_indices = np.flatnonzero(configuration)
        bins_to_exhaust = remaining_demand[used_indices] / configuration[used_indices]
        remaining_demand -= bins_to_exhaust.min() * configuration
        exhausted_idx = used_indices[bins_to_exhaust.argmin()]
        is_active[exhausted_idx] = False
        yield exhausted_idx, configuration


def _solve_unbounded_knapsack(
    sizes: np.ndarray, values: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack by dynamic programming, in blocks as wide as the smallest size."""
    # Pad the table with negative capacities, so an item that doesn't fit scores negative infinity.
    best_values = np.r_[np.full(capacity, -np.inf), np.zeros(capacity + sizes[-1])]
    windows = np.lib.stride_tricks.sliding_window_view(best_values, sizes[-1])
    for start in range(capacity + sizes[-1], 2 * capacity + 1, sizes[-1]):
        candidate_values = windows[start - sizes] + values[:, None]
        best_values[start : start + sizes[-1]] = candidate_values.max(axis=0, initial=0)

    configuration = np.zeros(len(sizes), np.int64)
    capacity_idx = 2 * capacity
    while best_values[capacity_idx] > 0:
        size_idx = np.argmax(best_values[capacity_idx - sizes] + values)
        configuration[size_idx] += 1
        capacity_idx -= sizes[size_idx]
    return configuration
