"""The configuration linear program (LP) for bin packing, solved by column generation (Gilmore and Gomory, 1961).

A configuration specifies how many items of each size go in one bin. The LP chooses how often to use each configuration
to pack all items into the fewest bins. It stays small because there are only a few hundred distinct sizes.
"""

import warnings
from collections.abc import Iterator

import numpy as np

# Stop once the optimality gap is within this relative tolerance plus half a bin, or after the maximum number of rounds.
_TOLERANCE = 1e-3
_MAX_ROUNDS = 200
_EPSILON = 1e-9


def _greedy_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (size index, configuration) pairs, each packed largest first and used until that size's demand is met."""
    pending_items = np.argsort(-sizes).tolist()
    remaining_demand = demand.copy()
    while pending_items:
        configuration = np.zeros(len(sizes))
        free_capacity = capacity
        for item in pending_items:
            configuration[item], free_capacity = divmod(free_capacity, int(sizes[item]))
        packed_items = np.flatnonzero(configuration)
        exhausted = packed_items[
            np.argmin(remaining_demand[packed_items] / configuration[packed_items])
        ]
        remaining_demand -= (
            configuration * remaining_demand[exhausted] / configuration[exhausted]
        )
        pending_items.remove(exhausted)
        yield exhausted, configuration


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration that contains it."""
    size_order = np.argsort(sizes)
    max_smaller_dual = np.maximum.accumulate(
        np.concatenate([[0], duals[size_order][:-1]])
    )
    undominated = size_order[duals[size_order] > max_smaller_dual + _EPSILON]
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    step = sizes[undominated[0]]
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        residual = capacities[:, None] - sizes[undominated]
        totals = np.where(
            residual >= 0, best_value[np.maximum(residual, 0)] + duals[undominated], 0
        )
        best_value[capacities], last_item[capacities] = (
            totals.max(axis=1),
            undominated[totals.argmax(axis=1)],
        )

    configurations = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(rows := np.flatnonzero(last_item[free_capacity] >= 0)):
        items = last_item[free_capacity[rows]]
        configurations[rows, items] += 1
        free_capacity[rows] -= sizes[items]
    return configurations


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute a matrix-vector product without BLAS, whose threading overhead dominates at this size."""
    return np.einsum("ij,j->i", matrix, vector)


def solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (one per row) and the usage of each that exactly meets the demand for every size.

    Runs the revised simplex method from a greedy packing. Each round computes dual prices, generates configurations
    with negative reduced cost, and pivots them into the basis. Every intermediate solution is feasible.
    """
    basis = np.eye(len(sizes))
    basis_inverse = np.eye(len(sizes))

    def pivot(
        configuration: np.ndarray, direction: np.ndarray, leaving: int
    ) -> np.ndarray:
        pivot_row = basis_inverse[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        basis[leaving], basis_inverse[leaving] = configuration, pivot_row
        return pivot_row

    for exhausted, configuration in _greedy_configurations(sizes, demand, capacity):
        pivot(configuration, _matvec(basis_inverse, configuration), exhausted)
    for _ in range(_MAX_ROUNDS):
        usage = np.maximum(_matvec(basis_inverse, demand), 0)
        duals = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, duals, capacity)
        lower_bound = max(
            usage.sum() / _matvec(candidates, duals).max(),
            (sizes * demand).sum() / capacity,
        )
        if usage.sum() <= lower_bound * (1 + _TOLERANCE) + 0.5:
            break
        for _ in sizes:
            gains = _matvec(candidates, duals) - 1
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            direction = _matvec(basis_inverse, candidates[entering])
            positive_rows = np.flatnonzero(direction > 1e-7)
            leaving = positive_rows[
                np.argmin((usage[positive_rows] + _EPSILON) / direction[positive_rows])
            ]
            step_size = usage[leaving] / direction[leaving]
            usage = np.maximum(usage - step_size * direction, 0)
            usage[leaving] = step_size
            duals -= gains[entering] * pivot(candidates[entering], direction, leaving)
    else:
        warnings.warn(
            f"the search for configurations ended up to {usage.sum() / lower_bound - 1:.2%} above the optimum"
        )
    return basis.astype(np.int64), np.maximum(_matvec(basis_inverse, demand), 0)
