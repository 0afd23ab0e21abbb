"""Signatures of weighted sets by hashed darts.

Every element owns a region as high as its weight. A hash throws darts at the
regions, one after another in time and evenly over their height, and deals each
to one of ``k`` coordinates. A set's signature holds, per coordinate, the earliest
dart that hits one of its regions. Two sets agree in a coordinate with a
probability equal to their weighted Jaccard similarity. The work is one dart or
so per element and ``k log k`` per set, instead of ``k`` hashes per element.
"""

from __future__ import annotations

import math

import numpy as np

_EMPTY = np.uint64(2**64 - 1)
_HIGH = np.uint64(0xFFFFFFFF00000000)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit depends on every bit (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53


def signatures(
    owner: np.ndarray, element: np.ndarray, n_sets: int, k: int, weight: np.ndarray | None = None
) -> np.ndarray:
    """``(n_sets, k)`` 32-bit samples of the sets whose elements are listed with their ``owner``.

    ``element`` holds 64-bit hashes, each at most once per owner. Without
    ``weight`` every element weighs 1; weights up to 1000 or so stay fast. Sets
    without elements get zeros.
    """
    height = np.ones(len(element)) if weight is None else np.asarray(weight, dtype=np.float64)
    layers = np.ceil(height).astype(np.int64)
    first = np.cumsum(layers) - layers
    row = np.repeat(np.arange(len(element)), layers)
    layer = np.arange(len(row)) - first[row]
    # A region is cut into layers of height 1; the top layer only takes darts below the weight.
    owner, top = owner[row], height[row] - layer
    region = mix(element[row] + layer.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    total = np.bincount(owner, top.clip(max=1), n_sets)
    best = np.full(n_sets * k, _EMPTY)
    horizon = np.where(total > 0, k * (math.log(k) + 3) / np.maximum(total, 1e-9), 0)
    todo = total > 0
    while todo.any():
        at = np.flatnonzero(todo[owner])
        time = np.zeros(len(at))
        dart = region[at]
        while len(at):
            dart = mix(dart + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_unit(dart))
            soon = time < horizon[owner[at]]
            at, time, dart = at[soon], time[soon], dart[soon]
            place = mix(dart ^ np.uint64(0xD6E8FEB86659FD93))
            hit = _unit(mix(place)) < top[at]
            where = owner[at] * k + (place % np.uint64(k)).astype(np.int64)
            # The time leads, so the smallest number is the earliest dart; the rest names the dart.
            sample = (time.view(np.uint64) & _HIGH) | (place >> np.uint64(32))
            np.minimum.at(best, where[hit], sample[hit])
        todo &= (best.reshape(n_sets, k) == _EMPTY).any(1)
        horizon = horizon * 2  # a coordinate is still empty: throw for longer
    samples = (best & ~_HIGH).astype(np.uint32).reshape(n_sets, k)
    samples[total == 0] = 0
    return samples
