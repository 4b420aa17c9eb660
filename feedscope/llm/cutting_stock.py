"""Cutting-stock solver for a length histogram, using column generation (Gilmore and Gomory, 1961).

A histogram has one bin per length from 0 to the capacity, so the problem size is independent of the corpus size.
A pattern uses the same representation: the histogram of piece lengths in a single sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_COLUMNS_PER_ROUND = 64
_PIVOTS_PER_LENGTH = 3
_EPSILON = 1e-7


def solve_cutting_stock(
    demand: np.ndarray, gap: float = 1e-4
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, copies) pairs that satisfy the demand exactly.

    The LP solution is rounded down, and the few remaining pieces are packed greedily.
    """
    plan, remaining = [], demand.copy()
    for pattern, amount in solve_lp_relaxation(demand, gap):
        if copies := min(
            int(amount + _EPSILON),
            int((remaining[pattern > 0] // pattern[pattern > 0]).min()),
        ):
            plan.append((pattern, copies))
            remaining -= copies * pattern
    return plan + [
        (pattern, int(copies)) for pattern, copies in greedy_plan(remaining, whole=True)
    ]


def greedy_plan(
    demand: np.ndarray, *, whole: bool
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield (pattern, amount) pairs using first-fit decreasing, with integer amounts if `whole` is set.

    With fractional amounts, each pattern exhausts the demand for one length, so the patterns form a basis.
    """
    remaining = demand.astype(float)
    lengths = np.flatnonzero(demand)
    while len(lengths):
        pattern = np.zeros_like(demand)
        free_space = len(demand) - 1
        index = len(lengths)
        while index := min(index, np.searchsorted(lengths, free_space, "right")):
            index -= 1
            length = lengths[index]
            pattern[length] = (
                min(free_space // length, remaining[length])
                if whole
                else free_space // length
            )
            free_space -= pattern[length] * length
        used = np.flatnonzero(pattern)
        limiting = used[np.argmin(remaining[used] / pattern[used])]
        amount = (
            remaining[limiting] // pattern[limiting]
            if whole
            else remaining[limiting] / pattern[limiting]
        )
        remaining = np.maximum(remaining - amount * pattern, 0)
        lengths = np.flatnonzero(remaining) if whole else lengths[lengths != limiting]
        yield pattern, amount


def solve_lp_relaxation(
    demand: np.ndarray, gap: float
) -> list[tuple[np.ndarray, float]]:
    """Find fractional pattern amounts that minimize the sequence count, using the revised simplex method.

    The dual values give the current price of each length, and a knapsack pricing subproblem finds patterns with
    negative reduced cost. The search stops within a relative `gap` of the lower bound, or after a few pivots per
    length. Every basis is feasible, so stopping early only adds padding.
    """
    lengths = np.flatnonzero(demand)
    capacity = len(demand) - 1
    if not len(lengths):
        return []
    patterns, amounts = map(
        np.array, zip(*greedy_plan(demand, whole=False), strict=True)
    )
    inverse = _invert_greedy_basis(patterns[:, lengths].T)
    duals = inverse.sum(0)
    lower_bound = lengths @ demand[lengths] / capacity
    pivots = 0
    while pivots < _PIVOTS_PER_LENGTH * len(lengths) + _COLUMNS_PER_ROUND:
        columns = _best_patterns(lengths, duals, capacity)
        max_value = (columns[:, lengths] @ duals).max()
        lower_bound = max(lower_bound, amounts.sum() / max_value)
        if max_value < 1 + 2 * _EPSILON or amounts.sum() <= lower_bound * (1 + gap):
            break
        for pattern in columns:
            column = pattern[lengths]
            if (gain := column @ duals - 1) > _EPSILON:
                direction = inverse[:, column > 0] @ column[column > 0]
                leaving = _leaving_row(amounts, direction)
                step = amounts[leaving] / direction[leaving]
                pivot_row = inverse[leaving] / direction[leaving]
                nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
                inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
                amounts = np.maximum(amounts - step * direction, 0)
                duals = duals - gain * pivot_row
                patterns[leaving], amounts[leaving], inverse[leaving] = (
                    pattern,
                    step,
                    pivot_row,
                )
                pivots += 1
    return list(zip(patterns, amounts, strict=True))


def _invert_greedy_basis(basis: np.ndarray) -> np.ndarray:
    """Invert the greedy basis by substitution.

    Each greedy pattern is the last to contain some length, so the basis is triangular up to a row permutation.
    `np.linalg.inv` is avoided because its threads can hang after the process forks, as it does to start Spark.
    """
    nonzero_cols = list(map(np.flatnonzero, basis))
    inverse = np.zeros(basis.shape)
    for row in np.argsort([cols[-1] for cols in nonzero_cols]):
        earlier = nonzero_cols[row][:-1]
        last = nonzero_cols[row][-1]
        inverse[last, row] = 1
        inverse[last] = (
            inverse[last] - (basis[row, earlier, None] * inverse[earlier]).sum(0)
        ) / basis[row, last]
    return inverse


def _leaving_row(amounts: np.ndarray, direction: np.ndarray) -> int:
    """Select the leaving row by the minimum ratio test. Near ties favor the largest pivot for numerical stability."""
    candidates = np.flatnonzero(direction > _EPSILON)
    return candidates[
        np.argmin((amounts[candidates] + _EPSILON) / direction[candidates])
    ]


def _best_patterns(lengths: np.ndarray, duals: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack and return, for each top-scoring length, the best pattern that contains it."""
    value = np.zeros(capacity + 1)
    last_piece = np.zeros(capacity + 1, int)
    for free_space in range(lengths[0], capacity + 1):
        n_feasible = lengths.searchsorted(free_space, "right")
        candidate_values = duals[:n_feasible] + value[free_space - lengths[:n_feasible]]
        if candidate_values[best := candidate_values.argmax()] > 0:
            value[free_space], last_piece[free_space] = (
                candidate_values[best],
                lengths[best],
            )
    seed_lengths = lengths[
        np.argsort(-duals - value[capacity - lengths], kind="stable")[
            :_COLUMNS_PER_ROUND
        ]
    ]
    patterns = np.zeros((len(seed_lengths), capacity + 1), np.int64)
    for pattern, piece in zip(patterns, seed_lengths, strict=True):
        free_space = capacity
        while piece:
            pattern[piece] += 1
            free_space -= piece
            piece = last_piece[free_space]
    return patterns
