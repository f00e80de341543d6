"""Similar sets within one group, by a tree of token bitmaps."""

from __future__ import annotations

import numpy as np

#: Bits of a bitmap, and children of a node.
BITS, FANOUT = 2048, 8


def overlap_enough(shared: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of ``sizes`` together sharing ``shared`` tokens reach a Jaccard index of ``percent``."""
    return 100 * shared >= percent * (sizes - shared)


def _levels(sets: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    """From the leaves up: combined bitmaps, smallest and largest size, and most
    tokens that a set has beyond its bits."""
    bits = np.zeros((len(sets), BITS), bool)
    for row, tokens in zip(bits, sets):
        row[(tokens & np.uint64(BITS - 1)).astype(np.int64)] = True
    sizes = np.array([len(x) for x in sets])
    levels = [(np.packbits(bits, 1).view(np.uint64), sizes, sizes, sizes - bits.sum(1))]
    while len(levels[-1][1]) > 1:
        own, least, most, beyond = levels[-1]
        cut = np.arange(0, len(least), FANOUT)
        levels.append((
            np.bitwise_or.reduceat(own, cut), np.minimum.reduceat(least, cut), np.maximum.reduceat(most, cut), np.maximum.reduceat(beyond, cut)
        ))
    return levels


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (positions in ``sets``) that join all sets reachable through pairs with
    a Jaccard index of at least ``percent`` / 100.

    ``sets`` are sorted distinct 64-bit tokens, none empty.  A pair of nodes is
    left out if even the largest overlap that their bitmaps and size ranges
    allow is too small; leaves that remain are compared exactly, unless earlier
    links join them already.
    """
    order = sorted(range(len(sets)), key=lambda k: (len(sets[k]), int(sets[k][0])))
    sets = [sets[k] for k in order]
    root, links = list(range(len(sets))), []

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    levels = _levels(sets) if len(sets) > 2 else [(None,)]
    pairs = [(len(levels) - 1, 0, 0)] if len(sets) > 2 else [(0, 0, 1)]
    while pairs:
        level, a, b = pairs.pop()
        if level == 0:
            if a != b and (x := top(a)) != (y := top(b)):
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if overlap_enough(shared, len(sets[a]) + len(sets[b]), percent):
                    root[max(x, y)] = min(x, y)
                    links.append((order[a], order[b]))
            continue
        bits, least, most, beyond = levels[level - 1]
        left, right = (np.arange(k * FANOUT, min((k + 1) * FANOUT, len(least))) for k in (a, b))
        shared = np.bitwise_count(bits[left][:, None] & bits[right][None]).sum(2, dtype=np.int64)
        shared += np.minimum(beyond[left][:, None], beyond[right][None])
        shared = np.minimum(shared, np.minimum(most[left][:, None], most[right][None]))
        near = overlap_enough(shared, np.maximum(least[left][:, None] + least[right][None], shared), percent)
        if a == b:
            near = np.triu(near)
        x, y = np.nonzero(near)
        pairs.extend(zip([level - 1] * len(x), left[x].tolist(), right[y].tolist()))
    return links
