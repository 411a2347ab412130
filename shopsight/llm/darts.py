"""DartMinHash: sparse weighted MinHash signatures.

Every element owns a strip of the plane as wide as its weight. Darts hit each
unit of that width at hashed times, as a Poisson process, and every dart names
one of ``k`` coordinates. A set keeps, per coordinate, the earliest dart that
lands inside its strips. Two sets keep the same dart with a probability equal
to their weighted Jaccard similarity, because the earliest dart over both sets
is shared exactly when it lies where the strips overlap.

The darts of an element do not depend on the set, so signatures can be made in
any task. A set of total weight ``W`` only looks at darts up to a time of about
``k ln k / W``; that is about ``k ln k`` darts however many elements it has.
"""

from __future__ import annotations

import numpy as np

from shopsight.llm.words import mix

_CELL = np.uint64(0xD1342543DE82EF95)
_DART = np.uint64(0xA0761D6478BD642F)
_PLACE = np.uint64(0xE7037ED1A0B428DB)


def weighted_elements(elements: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements of each row, their rows, and how often each occurs."""
    key = elements ^ mix(rows.astype(np.uint64) + np.uint64(1))
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(new)
    return elements[order][at], rows[order][at], np.diff(np.append(at, len(key))).astype(np.float64)


def _throw(elements: np.ndarray, weights: np.ndarray, cutoff: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """All darts up to each element's cutoff: index of the element, coordinate, time and name."""
    width = np.ceil(weights).astype(np.int64)
    source = np.repeat(np.arange(len(elements)), width)
    unit = np.arange(len(source)) - np.repeat(np.cumsum(width) - width, width)
    inside = np.minimum(weights[source] - unit, 1.0)
    cell = mix(elements[source] + unit.astype(np.uint64) * _CELL)
    clock = np.zeros(len(cell))
    thrown, hits, burst = 0, [], 1
    while len(cell):
        number = np.arange(thrown + 1, thrown + burst + 1, dtype=np.uint64) * _DART
        dart = mix(cell[:, None] + number)
        time = clock[:, None] + np.cumsum(-np.log(((dart >> np.uint64(11)) + 0.5) / 2.0**53), axis=1)
        place = mix(dart ^ _PLACE)
        height = (place >> np.uint64(32)) / 2.0**32
        at, which = np.nonzero((time <= cutoff[source][:, None]) & (height < inside[:, None]))
        hits.append((source[at], (place[at, which] & np.uint64(0xFFFFFFFF)) % np.uint64(k), time[at, which], dart[at, which]))
        live = time[:, -1] <= cutoff[source]
        cell, source, inside, clock = cell[live], source[live], inside[live], time[live, -1]
        thrown, burst = thrown + burst, min(2 * burst, 64)
    return tuple(np.concatenate(part) for part in zip(*hits, strict=True))


def signatures(elements: np.ndarray, rows: np.ndarray, weights: np.ndarray, n_rows: int, k: int) -> np.ndarray:
    """The earliest dart of each row and coordinate, as an array of ``n_rows`` by ``k``.

    ``elements`` are distinct hashes within a row and ``weights`` are positive.
    Rows without elements keep zeros. A row that has an empty coordinate is
    thrown again with a later cutoff.
    """
    out = np.zeros(n_rows * k, dtype=np.uint64)
    total = np.bincount(rows, weights, minlength=n_rows)
    spare = 3.0
    while len(elements):
        cutoff = k * (np.log(k) + spare) / total[rows]
        source, coordinate, time, dart = _throw(elements, weights, cutoff, k)
        late_first = np.argsort(-time)
        slot = rows[source] * k + coordinate.astype(np.int64)
        out[slot[late_first]] = dart[late_first]
        filled = np.zeros(n_rows * k, dtype=bool)
        filled[slot] = True
        again = ~filled.reshape(n_rows, k).all(axis=1)[rows]
        elements, rows, weights = elements[again], rows[again], weights[again]
        spare *= 2
    return out.reshape(n_rows, k)


def bands(signature: np.ndarray, size: int) -> np.ndarray:
    """One key for every run of ``size`` coordinates; equal keys mean equal runs in the same place."""
    n, k = signature.shape
    key = np.zeros((n, k // size), dtype=np.uint64)
    for j in range(size):
        key = mix(key + signature[:, j:k // size * size:size] + np.arange(1, k // size + 1, dtype=np.uint64))
    return key
