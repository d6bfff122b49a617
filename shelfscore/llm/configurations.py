"""The configuration linear program (LP) for bin packing with a few hundred distinct item sizes.

A configuration is one way to fill a bin. The LP chooses how many times to use each configuration
so that all items are covered with the fewest bins. There are too many configurations to enumerate,
so column generation finds improving ones by solving a knapsack problem (Gilmore and Gomory, 1961).
"""

from __future__ import annotations

import logging

import numpy as np

# Column generation stops once the solution is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 2e-4

_TOLERANCE = 1e-9


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (rows of item counts per size) and their fractional bin counts.

    `sizes` must be distinct and descending. The solver iterates until it is within OPTIMALITY_GAP.
    If rounding error makes it cycle back to an earlier basis, it stops and logs the remaining gap.
    """
    normalized_demand = demand / demand.sum()
    basis = _build_greedy_basis(sizes, normalized_demand, capacity)
    lower_bound = normalized_demand @ sizes / capacity
    seen_hashes = set()
    while (basis_hash := hash(basis.tobytes())) not in seen_hashes:
        seen_hashes.add(basis_hash)
        inverse = _invert_matrix(basis.T)
        usage = (inverse @ normalized_demand).clip(0)
        dual_prices = inverse.sum(axis=0)
        candidates = _generate_candidate_columns(sizes, dual_prices, capacity)
        lower_bound = max(
            lower_bound, usage.sum() / max((candidates @ dual_prices).max(), 1)
        )
        if usage.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        _exchange(basis, inverse, usage, candidates)
    else:
        gap_percent = 100 * (usage.sum() / lower_bound - 1)
        logging.getLogger(__name__).warning(
            "the packing may be %.3f%% above the optimum", gap_percent
        )
    return basis.astype(np.int64), (_invert_matrix(basis.T) @ demand).clip(0)


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert `matrix` by Gauss-Jordan elimination, skipping zero entries.

    Avoids `np.linalg.inv`, which can deadlock with multithreaded OpenBLAS after the process has
    forked, as it does when starting Spark.
    """
    augmented = np.hstack([np.ascontiguousarray(matrix), np.eye(len(matrix))])
    for step in range(len(matrix)):
        pivot = step + np.abs(augmented[step:, step]).argmax()
        pivot_row = augmented[pivot] / augmented[pivot, step]
        augmented[pivot] = augmented[step]
        rows = np.flatnonzero(augmented[:, step])
        columns = np.flatnonzero(pivot_row)
        augmented[np.ix_(rows, columns)] -= np.outer(
            augmented[rows, step], pivot_row[columns]
        )
        augmented[step] = pivot_row
    return augmented[:, len(matrix) :].copy()


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build an initial basis by filling bins with the largest remaining items first.

    Each configuration is repeated until the demand for one of its sizes is exhausted.
    """
    remaining_demand = demand.astype(float)
    is_available = np.ones(len(sizes), bool)
    basis = np.zeros((len(sizes), len(sizes)))
    for configuration in basis:
        free_space = capacity
        while (fits := is_available & (sizes <= free_space)).any():
            item = fits.argmax()
            configuration[item], free_space = divmod(free_space, sizes[item])
        items = np.flatnonzero(configuration)
        repeats = remaining_demand[items] / configuration[items]
        remaining_demand -= repeats.min() * configuration
        is_available[items[repeats.argmin()]] = False
    return basis


def _generate_candidate_columns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration containing it with the highest total dual price."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    first_fitting = np.searchsorted(-sizes, -np.arange(capacity + 1))
    for free_space in range(sizes[-1], capacity + 1):
        first = first_fitting[free_space]
        values = best_value[free_space - sizes[first:]] + dual_prices[first:]
        best = values.argmax()
        if values[best] > 0:
            best_value[free_space], last_item[free_space] = values[best], first + best
    candidates = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfilled]]
        candidates[unfilled, items] += 1
        free_space[unfilled] -= sizes[items]
    return candidates


def _exchange(
    basis: np.ndarray, inverse: np.ndarray, usage: np.ndarray, candidates: np.ndarray
) -> None:
    """Run simplex pivots on `basis` in place while a candidate has a negative reduced cost."""
    dual_prices = inverse.sum(axis=0)
    rows, items = np.nonzero(candidates)
    counts = candidates[rows, items]
    for _ in range(len(basis)):
        values = np.bincount(rows, counts * dual_prices[items])
        entering = values.argmax()
        if values[entering] <= 1 + _TOLERANCE:
            return
        direction = inverse[:, items[rows == entering]] @ counts[rows == entering]
        decreasing = np.flatnonzero(direction > 1e-6)
        leaving = decreasing[
            ((usage[decreasing] + 1e-12) / direction[decreasing]).argmin()
        ]
        step = usage[leaving] / direction[leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        nonzero = np.flatnonzero(np.abs(direction) > 1e-12)
        inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
        usage[nonzero] = (usage[nonzero] - step * direction[nonzero]).clip(0)
        dual_prices -= (values[entering] - 1) * pivot_row
        basis[leaving], inverse[leaving], usage[leaving] = (
            candidates[entering],
            pivot_row,
            step,
        )
