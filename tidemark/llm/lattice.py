"""The E8 lattice: nearest points and neighbours of many 8-dimensional points at once."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def roots() -> np.ndarray:
    """The 240 shortest lattice vectors, which lead to the neighbours of a lattice point."""
    found = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            found.append(v)
    found += [np.array(s) / 2 for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0]
    return np.array(found)


ROOTS = roots()


def nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum (the lattice D8)."""
    near = np.rint(x)
    off = x - near
    worst = np.abs(off).argmax(axis=1)
    row = np.flatnonzero(near.sum(axis=1) % 2 != 0)
    near[row, worst[row]] += np.where(off[row, worst[row]] < 0, -1, 1)
    return near


def nearest(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points: of D8 and of D8 shifted by one half, whichever is closer."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(closer[:, None], half, whole)


def neighbours(x: np.ndarray, point: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` neighbours of ``point`` closest to x, and how much farther each is, squared."""
    extra = 2 - 2 * (x - point) @ ROOTS.T
    order = np.argsort(extra, axis=1, kind="stable")[:, :count]
    return point[:, None] + ROOTS[order], np.take_along_axis(extra, order, axis=1)
