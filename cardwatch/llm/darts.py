"""Weighted minwise signatures by throwing darts.

Every element of a weighted set is a strip as wide as its weight. Darts fall on
the strips in an order fixed by hashing the element, so that two sets see the
same darts wherever their strips overlap. Each dart belongs to one coordinate
of the signature, and a coordinate keeps the earliest dart that hits the set.
Two signatures then agree in a coordinate with the probability of the sets'
weighted Jaccard similarity. About ``t log t`` darts fill ``t`` coordinates,
however many elements the set has.
"""

from __future__ import annotations

import numpy as np

from cardwatch.llm.text import mix

_STRIP = np.uint64(0x9E3779B97F4A7C15)
_DART = np.uint64(0xD1B54A32D192ED03)
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _unit(x: np.ndarray) -> np.ndarray:
    """Hashes as numbers in (0, 1)."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def signatures(elements: np.ndarray, owner: np.ndarray, sets: int, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """One row of ``size`` 64-bit coordinates per set; a set without weight has a row of zeros.

    ``elements`` are mixed 64-bit hashes and ``owner`` names the set of each. Without
    weights every element weighs 1, and one that is listed twice counts once.
    """
    strips, width = elements, None
    if weights is not None:
        cells = np.ceil(weights).astype(np.int64)
        rows = np.repeat(np.arange(len(elements)), cells)
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(cells) - cells, cells)
        strips, owner = mix(elements[rows] + nth.astype(np.uint64) * _STRIP), owner[rows]
        width = np.minimum(weights[rows] - nth, 1.0)
    total = np.bincount(owner, weights=width, minlength=sets).astype(np.float64)
    out = np.full(sets * size, _NONE, np.uint64)
    todo = total > 0
    reach = np.where(todo, size * (np.log(size) + 2) / np.where(todo, total, 1), 0)
    while todo.any():
        # The gaps between a strip's darts are exponential, so most strips of a large set are passed over at once.
        at = np.flatnonzero(_unit(strips) >= np.exp(-np.where(todo, reach, 0))[owner])
        when, draw = -np.log(_unit(strips[at])), strips[at]
        while len(at):
            draw = mix(draw + _DART)
            slot = owner[at] * size + ((draw >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
            dart = when.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | draw & np.uint64(0xFFFFFFFF)
            hit = slice(None) if width is None else _unit(mix(draw ^ _STRIP)) < width[at]
            np.minimum.at(out, slot[hit], dart[hit])
            when = when - np.log(_unit(mix(draw ^ _DART)))
            near = np.flatnonzero(when <= reach[owner[at]])
            at, when, draw = at[near], when[near], draw[near]
        todo &= (out.reshape(sets, size) == _NONE).any(axis=1)
        reach = reach * 2
    out[out == _NONE] = 0
    return out.reshape(sets, size)
