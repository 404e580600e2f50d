"""Histogram decision trees: boosting and random forests, flattened for numpy.

Inputs are cut into at most 32 quantile bins. A tree is a complete binary tree
in flat arrays, so all rows walk down all levels with a few array look-ups.
"""

from __future__ import annotations

import numpy as np

BINS = 32


class Trees:
    """A fitted ensemble: per tree the input and cut of each inner node and the value of each leaf."""

    def __init__(self, inputs: np.ndarray, cuts: np.ndarray, leaves: np.ndarray, start: float):
        self.inputs, self.cuts, self.leaves, self.start = inputs, cuts, leaves, start

    def total(self, x: np.ndarray) -> np.ndarray:
        """The start value plus every tree's leaf value, per row."""
        out, rows, inner = np.full(len(x), self.start), np.arange(len(x)), self.inputs.shape[1]
        for inputs, cuts, leaves in zip(self.inputs, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, inputs[node]] > cuts[node])
            out += leaves[node - inner] if len(x) else 0
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The boosted total through the logistic function."""
        return 1 / (1 + np.exp(-self.total(x)))


def _edges(x: np.ndarray) -> np.ndarray:
    return np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower").T


def _grow(binned, edges, pull, weight, depth, least, usable):
    """One tree on the given pull (negative gradient) and weight (curvature) of each row."""
    rows, width = binned.shape
    inputs, cuts = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf)
    node = np.zeros(rows, np.int64)
    flat = binned + np.arange(width) * BINS
    for level in range(depth):
        first, count = 2 ** level - 1, 2 ** level
        slots = ((node - first)[:, None] * width * BINS + flat).ravel()
        sums = [np.bincount(slots, np.repeat(v, width), count * width * BINS).reshape(count, width, BINS).cumsum(2) for v in (pull, weight)]
        (g, h), (gs, hs) = sums, (s[:, :, -1:] for s in sums)
        gain = g ** 2 / (h + 1) + (gs - g) ** 2 / (hs - h + 1) - gs ** 2 / (hs + 1)
        gain = np.where((h >= least) & (hs - h >= least) & usable(count, width)[:, :, None], gain, 0)[:, :, :-1].reshape(count, -1)
        best = gain.argmax(1)
        splits = gain[np.arange(count), best] > 1e-9
        which, bin_ = best // (BINS - 1), best % (BINS - 1)
        inputs[first:first + count] = which
        cuts[first:first + count] = np.where(splits, edges[which, bin_], np.inf)
        at = node - first
        node = 2 * node + 1 + (splits[at] & (binned[np.arange(rows), which[at]] > bin_[at]))
    leaf = node - (2 ** depth - 1)
    values = np.bincount(leaf, pull, 2 ** depth) / (np.bincount(leaf, weight, 2 ** depth) + 1e-3)
    return inputs, cuts, values, leaf


def _binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = _edges(x)
    return np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], 1), edges


def boost(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least: float = 2.0) -> Trees:
    """Gradient-boosted trees for the probability that ``y`` is 1."""
    binned, edges = _binned(x)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, grown = np.full(len(y), start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        inputs, cuts, values, leaf = _grow(binned, edges, y - p, p * (1 - p) + 1e-6, depth, least, lambda n, w: np.ones((n, w), bool))
        values = np.clip(values, -8, 8) * rate
        score += values[leaf]
        grown.append((inputs, cuts, values))
    return Trees(*map(np.array, zip(*grown, strict=True)), start)


def forest(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 7, seed: int = 7) -> Trees:
    """A random forest whose total is the mean of its trees' shares of ``y`` = 1."""
    binned, edges = _binned(x)
    draw, grown = np.random.default_rng(seed), []
    for _ in range(trees):
        weight = draw.poisson(1.0, len(y)).astype(float)
        inputs, cuts, values, _ = _grow(binned, edges, weight * y, weight, depth, 1.0, lambda n, w: draw.random((n, w)) < max(0.4, w ** -0.5))
        grown.append((inputs, cuts, values / trees))
    return Trees(*map(np.array, zip(*grown, strict=True)), 0.0)
