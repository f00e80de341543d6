"""Cutting-stock patterns by column generation."""

from __future__ import annotations

import numpy as np

#: The linear program ends this close to its optimum, or after so many patterns;
#: any of its solutions packs everything.
GAP, STEPS = 1e-3, 3000


def _best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size fill one sheet at the highest price (unbounded knapsack)."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fits = np.flatnonzero(sizes <= room)
        if len(fits):
            offers = value[room - sizes[fits]] + prices[fits]
            if offers.max() > value[room]:
                value[room], choice[room] = offers.max(), fits[offers.argmax()]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (a row each: pieces of each size) and how often to use each, so
    that every piece is used exactly once with close to the fewest sheets.

    The linear program starts from one-size patterns.  Its dual prices make a
    knapsack problem whose solution is the next pattern, until no pattern is
    worth more than a sheet.  Counts are rounded down; what is left, less than a
    sheet for each size, is packed largest first.
    """
    copies = capacity // sizes
    basis, inverse, least = np.diag(copies).astype(float), np.diag(1 / copies), demand @ sizes / capacity
    for _ in range(STEPS):
        prices, used = inverse.sum(0), inverse @ demand
        pattern = _best_pattern(prices, sizes, capacity)
        if pattern @ prices <= 1 + GAP or used.sum() <= least * (1 + GAP):
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    used = np.floor(np.maximum(inverse @ demand, 0) + 1e-9)
    patterns, counts = basis.T.round().astype(np.int64), used.astype(np.int64)
    left = demand.astype(np.int64) - counts @ patterns
    while (left < 0).any():  # rounding in the solution: give a sheet back
        over = int(np.flatnonzero(left < 0)[0])
        row = int(np.flatnonzero((patterns[:, over] > 0) & (counts > 0))[0])
        counts[row] -= 1
        left += patterns[row]
    rest = []
    while left.any():
        room, sheet = capacity, np.zeros(len(sizes), np.int64)
        for k in np.argsort(-sizes):
            sheet[k] = min(left[k], room // sizes[k])
            room -= sheet[k] * sizes[k]
        left -= sheet
        rest.append(sheet)
    patterns = np.vstack([patterns, *rest])
    return patterns, np.append(counts, np.ones(len(rest), np.int64))
