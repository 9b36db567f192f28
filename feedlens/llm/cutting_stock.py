"""Cutting-stock solver for a histogram of item sizes (Gilmore and Gomory 1961).

Runtime depends on the number of distinct sizes rather than the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Stop when the gap to the lower bound is within this fraction of the bin count or half a bin, whichever is larger.
RELATIVE_GAP = 1e-4
EPSILON = 1e-9
SMOOTHING = 0.9
PIVOTS_PER_PRICING = 32
MAX_PRICINGS = 300


class Pattern(NamedTuple):
    """A packing pattern: the item count per size in one bin, and the number of bins that use it."""

    items: dict[int, int]
    bins: int


def solve_cutting_stock(demand: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns that pack exactly ``demand[size]`` items of each size into a near-minimal number of bins.

    The LP relaxation's solution is rounded down, and the few remaining items are packed with first-fit decreasing.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand))
    if sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    remaining_demand = np.array([demand[size] for size in sizes])
    patterns, bin_counts = solve_lp_relaxation(sizes, remaining_demand, capacity)
    plan = []

    def apply_pattern(pattern: np.ndarray, num_bins: float) -> None:
        nonzero_idx = np.flatnonzero(pattern)
        num_bins = int(
            min(num_bins, (remaining_demand[nonzero_idx] // pattern[nonzero_idx]).min())
        )
        if num_bins > 0:
            remaining_demand[nonzero_idx] -= num_bins * pattern[nonzero_idx]
            plan.append(
                Pattern(
                    dict(
                        zip(sizes[nonzero_idx].tolist(), pattern[nonzero_idx].tolist())
                    ),
                    num_bins,
                )
            )

    for pattern, num_bins in zip(patterns, bin_counts):
        apply_pattern(pattern, num_bins + 1e-6)
    while remaining_demand.any():
        apply_pattern(_first_fit(sizes, remaining_demand, capacity), np.inf)
    return plan


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and their fractional bin counts, using simplex with column generation.

    The duals oscillate between iterations, so pricing uses a weighted average of the current duals and those
    that gave the best lower bound so far (Wentges 1997). Every iteration satisfies the full demand, so the
    solution is feasible even if the search stops early.
    """
    patterns = _build_initial_basis(sizes, demand, capacity)
    basis_inv = _invert_matrix(patterns.T)
    bin_counts = np.maximum(basis_inv @ demand, 0)
    duals = basis_inv.sum(axis=0)
    best_duals = sizes / capacity
    for _ in range(MAX_PRICINGS):
        smoothed_duals = SMOOTHING * best_duals + (1 - SMOOTHING) * duals
        candidates = _solve_pricing_problem(sizes, smoothed_duals, capacity)
        best_duals = max(
            best_duals,
            smoothed_duals / (candidates @ smoothed_duals).max(),
            key=demand.dot,
        )
        if bin_counts.sum() - demand @ best_duals <= max(
            0.5, RELATIVE_GAP * bin_counts.sum()
        ):
            break
        for entering in _iter_improving_patterns(candidates, duals):
            nonzero_idx = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero_idx] @ entering[nonzero_idx]
            eligible_rows = np.flatnonzero(direction > EPSILON)
            leaving = eligible_rows[
                np.argmin(bin_counts[eligible_rows] / direction[eligible_rows])
            ]
            step = bin_counts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            duals += (1 - entering @ duals) * pivot_row
            nonzero_rows = np.flatnonzero(np.abs(direction) > EPSILON)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            patterns[leaving], basis_inv[leaving], bin_counts[leaving] = (
                entering,
                pivot_row,
                step,
            )
    return patterns, bin_counts


def _invert_matrix(basis: np.ndarray) -> np.ndarray:
    """Invert by Gauss-Jordan elimination. ``np.linalg.inv`` can deadlock after a fork, which Spark startup performs."""
    augmented = np.hstack([basis, np.eye(len(basis))])
    for i in range(len(basis)):
        pivot_idx = i + np.abs(augmented[i:, i]).argmax()
        augmented[[i, pivot_idx]] = augmented[[pivot_idx, i]]
        pivot_row = augmented[i] / augmented[i, i]
        nonzero_rows = np.flatnonzero(augmented[:, i])
        augmented[nonzero_rows] -= np.outer(augmented[nonzero_rows, i], pivot_row)
        augmented[i] = pivot_row
    return augmented[:, len(basis) :].copy()


def _iter_improving_patterns(
    candidates: np.ndarray, duals: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the best candidate while its reduced cost is negative. The caller updates ``duals`` between yields."""
    for _ in range(PIVOTS_PER_PRICING):
        pattern_values = np.einsum("ij,j->i", candidates, duals)
        if pattern_values.max() <= 1 + EPSILON:
            return
        yield candidates[pattern_values.argmax()]


def _solve_pricing_problem(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value pattern containing it (unbounded knapsack by dynamic programming)."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes[0], capacity + 1):
        remaining = subcapacity - sizes[: sizes.searchsorted(subcapacity, side="right")]
        values = best_values[remaining] + duals[: len(remaining)]
        best_idx = values.argmax()
        if values[best_idx] > 0:
            best_values[subcapacity], best_patterns[subcapacity] = (
                values[best_idx],
                best_patterns[remaining[best_idx]],
            )
            best_patterns[subcapacity, best_idx] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a feasible basis, applying each pattern fractionally until the demand for one of its sizes is met."""
    patterns = np.zeros((len(sizes), len(sizes)), int)
    remaining_demand = demand.astype(float)
    is_active = np.ones(len(sizes), bool)
    for pattern in patterns:
        pattern[:] = _first_fit(sizes, is_active * capacity, capacity)
        nonzero_idx = np.flatnonzero(pattern)
        limiting_idx = nonzero_idx[
            np.argmin(remaining_demand[nonzero_idx] / pattern[nonzero_idx])
        ]
        remaining_demand -= (
            pattern * remaining_demand[limiting_idx] / pattern[limiting_idx]
        )
        is_active[limiting_idx] = False
    return patterns


def _first_fit(
    sizes: np.ndarray, available_counts: np.ndarray, remaining_capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(available_counts)
    while len(
        eligible_idx := np.flatnonzero(
            (sizes <= remaining_capacity) & (pattern < available_counts)
        )
    ):
        largest_idx = eligible_idx[-1]
        pattern[largest_idx] = min(
            available_counts[largest_idx], remaining_capacity // sizes[largest_idx]
        )
        remaining_capacity -= pattern[largest_idx] * sizes[largest_idx]
    return pattern
