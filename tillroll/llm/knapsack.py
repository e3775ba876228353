"""Bounded knapsack solver that selects how many documents of each length are needed to fill a token budget."""

from __future__ import annotations

import numpy as np

# Portion of the budget reserved for dynamic programming. The fit is optimal for budgets up to this size.
_RESERVE = 2**16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents to select per length, given ascending ``lengths`` and their available ``counts``.

    Most of the budget is filled by sampling the same fraction of every length, to avoid length bias. A bounded
    knapsack then fills the remainder as closely as the unselected documents allow, usually exactly.
    """
    if budget <= 0:
        return np.zeros_like(counts)
    bulk_budget = max(budget - _RESERVE, 0)
    selected = np.diff(
        np.floor(np.cumsum(counts) * (bulk_budget / (lengths @ counts)) + rng.random()),
        prepend=0,
    )
    selected = np.minimum(selected.astype(np.int64), counts)
    # The rounding error can be as large as the longest document, which may far exceed the reserve.
    shortfall = bulk_budget - int(lengths @ selected)
    longest_first = np.flatnonzero(lengths)[::-1]
    for i in longest_first:
        if shortfall < -_RESERVE // 2:
            removed = min(selected[i], -(shortfall // lengths[i]))
            selected[i], shortfall = (
                selected[i] - removed,
                shortfall + removed * lengths[i],
            )
    for i in longest_first:
        if shortfall > _RESERVE:
            added = min(counts[i] - selected[i], shortfall // lengths[i])
            selected[i], shortfall = selected[i] + added, shortfall - added * lengths[i]
    return selected + closest_subset(
        lengths, counts - selected, budget - int(lengths @ selected), rng
    )


def closest_subset(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``, preferring the smaller total on a tie.

    Binary splitting divides each count into bundles of 1, 2, 4 and so on, which can form any smaller count. The DP
    table stores the first bundle to reach each total. Bundles are shuffled, and the search stops on an exact fit.
    """
    bundles = []
    for i in np.flatnonzero((lengths > 0) & (lengths < 2 * budget)):
        remaining = min(counts[i], -(-budget // lengths[i]))
        size = 1
        while remaining > 0:
            bundles.append((i, min(size, remaining)))
            remaining, size = remaining - size, 2 * size
    rng.shuffle(bundles)

    max_total = budget + min(budget, max((lengths[i] for i, _ in bundles), default=0))
    reachable = np.zeros(max_total + 1, bool)
    backpointers = np.zeros(max_total + 1, np.int32)
    reachable[0] = True
    for bundle_index, (i, size) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = lengths[i] * size
        totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[totals], backpointers[totals] = True, bundle_index

    totals = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = totals[np.abs(totals - budget).argmin()]
    while total:
        i, size = bundles[backpointers[total]]
        selected[i] += size
        total -= lengths[i] * size
    return selected
