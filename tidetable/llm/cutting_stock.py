"""Solve the cutting-stock problem for a histogram of item lengths using column generation.

A pattern is a list of lengths that fit into one sequence. The linear program (LP) chooses how many
times to use each pattern so that all items are packed into the fewest sequences. Its size depends
only on the sequence length, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import repeat
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many size classes, each of which is one LP constraint.
MAX_CLASSES = 256

# The solver stops once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_CLASS = 100


class PackingPattern(NamedTuple):
    """A combination of item ``lengths`` that is used for ``count`` sequences."""

    lengths: tuple[int, ...]
    count: int


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns with exactly one slot per item; ``histogram`` maps length to item count.

    The fractional pattern counts from the LP are rounded down. The few remaining items are then
    packed greedily, longest first.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    if not remaining.any():
        return []
    class_width = -(-capacity // MAX_CLASSES)
    scaled_capacity = capacity // class_width
    demand = np.bincount(
        np.minimum(-(-np.arange(capacity + 1) // class_width), scaled_capacity),
        remaining,
    )
    sizes = np.flatnonzero(demand)
    max_lengths = np.where(sizes == scaled_capacity, capacity, sizes * class_width)

    patterns = []
    for column, usage in zip(*solve_relaxation(sizes, demand[sizes], scaled_capacity)):
        limits = np.repeat(max_lengths, column)[::-1]
        num_needed = int(usage + 1e-3)
        while num_needed > 0 and (
            pattern := _take_pattern(remaining, limits, capacity, num_needed)
        ):
            patterns.append(pattern)
            num_needed -= pattern.count
    while pattern := _take_pattern(
        remaining, repeat(capacity), capacity, remaining.sum()
    ):
        patterns.append(pattern)
    return patterns


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation; return patterns (rows of counts per size) and their fractional usage.

    Uses the simplex method, starting from one pattern per size. The dual prices give the cost, in
    sequences, of an item of each size, and a pattern valued above one sequence improves the
    solution. Every intermediate solution meets ``demand``, so the result is feasible even if the
    iteration limit that guards against cycling is reached.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly to avoid degenerate pivots.
    usage = basis_inv @ (demand + np.random.default_rng(0).uniform(0, 1e-6, len(sizes)))
    columns = basis[:1]
    for _ in range(_PIVOTS_PER_CLASS * len(sizes)):
        prices = basis_inv.sum(axis=0)
        if (columns @ prices).max() <= 1 + _OPTIMALITY_GAP:
            columns = find_best_patterns(sizes, prices, capacity).astype(float)
        column_values = columns @ prices
        if column_values.max() <= 1 + _OPTIMALITY_GAP:
            break
        entering = columns[column_values.argmax()]
        direction = basis_inv @ entering
        ratios = np.full(len(sizes), np.inf)
        np.divide(usage, direction, out=ratios, where=direction > 1e-7)
        leaving = ratios.argmin()
        usage = np.maximum(usage - ratios[leaving] * direction, 0)
        pivot_row = basis_inv[leaving] / direction[leaving]
        nonzero_rows = np.flatnonzero(direction)
        basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
        basis[leaving], usage[leaving], basis_inv[leaving] = (
            entering,
            ratios[leaving],
            pivot_row,
        )
    return basis, usage


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value pattern that contains an item of that size.

    ``sizes`` must be in ascending order. All patterns come from a single unbounded knapsack
    problem, solved by dynamic programming over the remaining capacity.
    """
    values = np.zeros(capacity + 1)
    counts = np.zeros((capacity + 1, len(sizes)), np.int64)
    for space, num_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        if num_fitting:
            candidates = values[space - sizes[:num_fitting]] + prices[:num_fitting]
            best = candidates.argmax()
            if candidates[best] > 0:
                values[space], counts[space] = (
                    candidates[best],
                    counts[space - sizes[best]],
                )
                counts[space, best] += 1
    return counts[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def _take_pattern(
    remaining: np.ndarray, limits: Iterable[int], capacity: int, max_count: int
) -> PackingPattern | None:
    """Build a pattern from the longest item that fits each limit, used up to ``max_count`` times.

    The packed items are subtracted from ``remaining`` in place.
    """
    lengths = []
    for limit in limits:
        available = np.flatnonzero(remaining[: min(limit, capacity) + 1])
        if not available.size:
            break
        lengths.append(int(available[-1]))
        remaining[lengths[-1]] -= 1
        capacity -= lengths[-1]
    if not lengths:
        return None
    repeats = min(
        max_count - 1,
        *(remaining[length] // n for length, n in Counter(lengths).items()),
    )
    np.subtract.at(remaining, lengths, repeats)
    return PackingPattern(tuple(lengths), int(repeats) + 1)
