"""Solve the cutting-stock problem with column generation (Gilmore and Gomory, 1961).

The input is a histogram of lengths, so the problem has at most ``capacity`` rows regardless of the
number of documents. A pattern is a multiset of lengths that fits in one sequence. The linear
program chooses how often to use each pattern, and a knapsack over its dual prices generates new
patterns.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-7
_PIVOTS_PER_PRICING = 48


class Pattern(NamedTuple):
    """A packing pattern of ``(length, count)`` pieces, used for ``copies`` sequences."""

    pieces: tuple[tuple[int, int], ...]
    copies: int

    @property
    def used(self) -> int:
        return sum(length * count for length, count in self.pieces)


def plan_patterns(
    histogram: Mapping[int, int],
    capacity: int,
    gap: float = 1e-4,
    max_pricings: int = 32,
) -> list[Pattern]:
    """Return patterns that pack exactly the histogram's pieces into a small number of sequences.

    The solver stops within ``gap`` of a proven lower bound, or after ``max_pricings`` pricing
    rounds. Stopping early can add padding but never drops pieces.
    """
    if not histogram:
        return []
    lengths, demand = np.array(sorted(histogram.items()), np.int64).T
    columns, usage = solve_relaxation(lengths, demand, capacity, gap, max_pricings)

    remaining = demand.copy()
    pattern_counts = Counter()

    def apply_pattern(column: np.ndarray, max_copies: int) -> None:
        rows = np.flatnonzero(column)
        copies = min(max_copies, int((remaining[rows] // column[rows]).min()))
        remaining[rows] -= copies * column[rows]
        pattern_counts[
            tuple(zip(lengths[rows].tolist(), column[rows].tolist()))[::-1]
        ] += copies

    # Round down, round up where demand remains, then greedily pack the rest longest first.
    floored_usage = np.floor(usage + _EPSILON)
    for column, copies in zip(columns, floored_usage):
        apply_pattern(column, int(copies))
    for index in np.argsort(floored_usage - usage, kind="stable"):
        apply_pattern(
            columns[index], int(usage[index] - floored_usage[index] > _EPSILON)
        )
    while remaining.any():
        apply_pattern(
            _build_greedy_pattern(lengths, remaining, capacity), int(remaining.max())
        )
    return [
        Pattern(pieces, copies) for pieces, copies in pattern_counts.items() if copies
    ]


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    gap: float,
    max_pricings: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Return the basis patterns, as counts per length, and their fractional usage.
    """
    basis, inverse = _starting_basis(lengths, demand, capacity)
    usage = np.maximum(inverse @ demand, 0)
    prices = inverse.sum(axis=0)
    lower_bound = lengths @ demand / capacity
    for _ in range(max_pricings):
        candidates = _price_patterns(lengths, prices, capacity)
        best_value = max((candidates @ prices).max(), 1)
        lower_bound = max(lower_bound, usage.sum() / best_value)
        if usage.sum() <= lower_bound * (1 + gap):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            gains = np.einsum("ij,j", candidates, prices) - 1
            entering = gains.argmax()
            if gains[entering] <= _EPSILON:
                break
            support = np.flatnonzero(candidates[entering])
            direction = inverse[:, support] @ candidates[entering, support]
            eligible = np.flatnonzero(direction > _EPSILON)
            leaving = eligible[
                ((usage[eligible] + _EPSILON) / direction[eligible]).argmin()
            ]

            step = usage[leaving] / direction[leaving]
            pivot_row = inverse[leaving].copy()
            pivot_row /= direction[leaving]
            affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            usage = np.maximum(usage - step * direction, 0)
            prices -= gains[entering] * pivot_row
            basis[leaving], inverse[leaving], usage[leaving] = (
                candidates[entering],
                pivot_row,
                step,
            )
    return basis, usage


def _price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length, using one unbounded knapsack."""
    value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for size in range(lengths[0], capacity + 1):
        n_feasible = lengths.searchsorted(size, "right")
        totals = prices[:n_feasible] + value[size - lengths[:n_feasible]]
        best = totals.argmax()
        if totals[best] > 0:
            value[size], last_piece[size] = totals[best], best

    patterns = np.eye(len(lengths))
    free_capacity = capacity - lengths
    while (open_patterns := np.flatnonzero(last_piece[free_capacity] >= 0)).size:
        next_pieces = last_piece[free_capacity[open_patterns]]
        patterns[open_patterns, next_pieces] += 1
        free_capacity[open_patterns] -= lengths[next_pieces]
    return patterns


def _starting_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial basis of greedy patterns and its inverse.

    Each pattern exhausts one length, so the basis is triangular and can be inverted by
    substitution. Avoid ``np.linalg.inv``: its threads can deadlock in a process that has forked,
    which includes any process that started Spark.
    """
    remaining = demand.astype(float)
    available = np.full(len(lengths), capacity)
    basis = np.zeros((len(lengths),) * 2, np.int64)
    inverse = np.zeros((len(lengths),) * 2)
    for index, pattern in enumerate(basis):
        pattern[:] = _build_greedy_pattern(lengths, available, capacity)
        rows = np.flatnonzero(pattern)
        ratios = remaining[rows] / pattern[rows]
        exhausted = rows[ratios.argmin()]
        remaining[rows] -= ratios.min() * pattern[rows]
        available[exhausted] = 0

        prior_rows = np.flatnonzero(basis[:index, exhausted])
        inverse[index] = (
            -basis[prior_rows, exhausted] @ inverse[prior_rows] / pattern[exhausted]
        )
        inverse[index, exhausted] += 1 / pattern[exhausted]
    return basis, inverse


def _build_greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    free_capacity = capacity
    while (
        feasible := np.flatnonzero((available > pattern) & (lengths <= free_capacity))
    ).size:
        longest = feasible[-1]
        pattern[longest] = min(available[longest], free_capacity // lengths[longest])
        free_capacity -= pattern[longest] * lengths[longest]
    return pattern
