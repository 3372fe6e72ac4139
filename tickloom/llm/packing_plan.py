"""Compute a bin-packing plan from the histogram of piece lengths.

A pattern is a multiset of lengths that fits in one sequence. The cutting-stock linear program
(Gilmore and Gomory, 1961) covers the histogram with the fewest sequences, but has too many patterns
to enumerate, so it is solved by multiplicative weights: each length has a price that decays as its
demand is met, and a knapsack subproblem finds the highest-value patterns at those prices. Runtime
depends on the capacity, not on the size of the corpus.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

PackingPattern = tuple[tuple[int, int], ...]

STEP = 0.1
PRICE_DECAY = 0.5
TOLERANCE = 0.02


def plan_sequences(histogram: np.ndarray) -> Counter[PackingPattern]:
    """Return the number of sequences per pattern of (length, copies), using every piece once.

    ``histogram[n]`` is the number of pieces of length n, for n from 0 up to the capacity.
    """
    return round_solution(solve_relaxation(histogram), histogram)


def solve_relaxation(histogram: np.ndarray) -> dict[PackingPattern, float]:
    """Approximately solve the LP relaxation, returning a fractional sequence count per pattern."""
    capacity = len(histogram) - 1
    demand = histogram.tolist()
    unmet = [float(count) for count in demand]
    prices = [length / capacity * (count > 0) for length, count in enumerate(demand)]
    solution: dict[PackingPattern, float] = defaultdict(float)
    while any(prices):
        best_values, last_length = price_knapsack(np.array(prices))
        # One knapsack solve gives the best pattern containing each length; use all near-best ones.
        pattern_values = np.where(prices, prices + best_values[::-1], 0)
        threshold = (1 - TOLERANCE) * pattern_values.max()
        for first_length in np.flatnonzero(pattern_values >= threshold)[::-1].tolist():
            lengths, free_space = [first_length], capacity - first_length
            while last_length[free_space]:
                lengths.append(last_length[free_space])
                free_space -= last_length[free_space]
            if (
                not all(prices[n] for n in lengths)
                or sum(prices[n] for n in lengths) < threshold
            ):
                continue
            pattern = tuple(sorted(Counter(lengths).items(), reverse=True))
            amount = min(
                min(unmet[n], max(STEP * demand[n], 1)) / k for n, k in pattern
            )
            solution[pattern] += amount
            for n, copies in pattern:
                unmet[n] -= amount * copies
                decay = math.exp(-PRICE_DECAY * amount * copies / demand[n])
                prices[n] *= decay if unmet[n] > 1e-9 * demand[n] else 0
    return solution


def price_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack problem for every size up to the capacity.

    Returns the best total price per size and, for backtracking, the last length chosen (0 if none).
    """
    capacity = len(prices) - 1
    best_reversed = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    # A tiny per-piece penalty breaks ties in favour of fewer, longer pieces.
    item_values = np.where(prices > 0, prices - 1e-12, -np.inf)
    item_values[0] = 0
    for size in range(1, capacity + 1):
        candidates = item_values[: size + 1] + best_reversed[capacity - size :]
        last_length[size] = int(candidates.argmax())
        best_reversed[capacity - size] = candidates[last_length[size]]
    return best_reversed[::-1], last_length


def round_solution(
    solution: dict[PackingPattern, float], histogram: np.ndarray
) -> Counter:
    """Round a fractional solution to an integer packing plan.

    All counts are rounded down, then patterns that fill a sequence are rounded up while enough
    pieces remain. Leftover pieces are packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    remaining = histogram.tolist()
    plan: Counter[PackingPattern] = Counter()

    def allocate(pattern: PackingPattern, requested: int) -> None:
        count = min(
            requested, *(remaining[length] // copies for length, copies in pattern)
        )
        for length, copies in pattern:
            remaining[length] -= count * copies
        plan[pattern] += count

    for pattern, amount in solution.items():
        allocate(pattern, math.floor(amount))
    for pattern in sorted(solution, key=lambda p: -(solution[p] % 1)):
        if _used_capacity(pattern) == capacity:
            allocate(pattern, math.ceil(solution[pattern] % 1))
    return _best_fit(+plan, remaining)


def _best_fit(plan: Counter, remaining: list[int]) -> Counter:
    """Add the ``remaining`` pieces to the plan using best-fit decreasing."""
    capacity = len(remaining) - 1
    bins = sorted((capacity - _used_capacity(p), p, count) for p, count in plan.items())
    for length in range(capacity, 0, -1):
        unplaced = remaining[length]
        while unplaced:
            index = bisect_left(bins, (length,))
            free_space, contents, count = (
                bins.pop(index) if index < len(bins) else (capacity, (), unplaced)
            )
            copies = min(free_space // length, unplaced)
            bins_used = min(count, unplaced // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    (*contents, (length, copies)),
                    bins_used,
                ),
            )
            if contents and count > bins_used:
                insort(bins, (free_space, contents, count - bins_used))
            unplaced -= copies * bins_used
    final_plan: Counter[PackingPattern] = Counter()
    for _, pattern, count in bins:
        final_plan[pattern] += count
    return final_plan


def _used_capacity(pattern: PackingPattern) -> int:
    return sum(length * copies for length, copies in pattern)
