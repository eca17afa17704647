"""Gradient-boosted trees on numpy arrays, with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
# Pull of leaf values towards zero, in units of summed second derivatives.
SHRINK = 1.0


@dataclass
class Forest:
    """Trees of equal depth, flattened: node ``i`` has children ``2i+1``, ``2i+2``.

    ``feature`` and ``threshold`` are ``trees x inner nodes`` arrays, ``value``
    is ``trees x leaves``. A row goes right where its feature is above the
    threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, all trees walked at once."""
        trees, inner = self.feature.shape
        if not len(x):
            return np.zeros(0)
        at = np.zeros((len(x), trees), np.int64)
        tree = np.arange(trees)
        for _ in range(int(inner + 1).bit_length() - 1):
            right = np.take_along_axis(x, self.feature[tree, at], 1) > self.threshold[tree, at]
            at = 2 * at + 1 + right
        return 1 / (1 + np.exp(-self.base - self.value[tree, at - inner].sum(1)))


def _best_split(grad, hess, binned, signs, low, high, least):
    """The split with the largest gain that respects the signs, or none."""
    best = (1e-6, None, None, 0.0, 0.0)
    whole_g, whole_h = grad.sum(), hess.sum()
    for f, sign in enumerate(signs):
        g = np.cumsum(np.bincount(binned[:, f], grad, BINS))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], hess, BINS))[:-1]
        left = np.clip(-g / (h + SHRINK), low, high)
        right = np.clip(-(whole_g - g) / (whole_h - h + SHRINK), low, high)
        gain = -(g * left + (h + SHRINK) * left**2 / 2) - ((whole_g - g) * right + (whole_h - h + SHRINK) * right**2 / 2)
        gain -= whole_g**2 / (2 * (whole_h + SHRINK))
        gain[(h < least) | (whole_h - h < least) | (sign * (right - left) < 0)] = -np.inf
        k = int(np.argmax(gain))
        if gain[k] > best[0]:
            best = (gain[k], f, k, left[k], right[k])
    return best[1:]


def fit(
    x: np.ndarray, y: np.ndarray, signs: list[int], rounds: int = 80, depth: int = 3, rate: float = 0.15, least: float = 2.0
) -> Forest:
    """Fit trees for a 0/1 label by Newton boosting of the logistic loss.

    ``signs`` has +1 for each feature that may only raise the score, -1 for one
    that may only lower it and 0 for a free one. Each side of a split on a
    constrained feature inherits the middle of both values as its bound, so
    that the order also holds further down. With one class or no rows the
    forest gives the smoothed share of class 1 everywhere.
    """
    inner = (1 << depth) - 1
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    feature = np.zeros((rounds, inner), np.int64)
    threshold, value = np.full((rounds, inner), np.inf), np.zeros((rounds, inner + 1))
    forest = Forest(feature, threshold, value, base)
    if len(np.unique(y)) < 2:
        return forest
    cuts = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower")
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])], 1)
    margin = np.full(len(y), base)
    for t in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        grad, hess = p - y, p * (1 - p)
        # Of each node: its rows, bounds of its values, and its own value.
        nodes = {0: (np.arange(len(y)), -np.inf, np.inf, 0.0)}
        for i in range(inner):
            rows, low, high, own = nodes.pop(i)
            f, k, left, right = _best_split(grad[rows], hess[rows], binned[rows], signs, low, high, least)
            if f is None:
                nodes[2 * i + 1], nodes[2 * i + 2] = (rows, own, own, own), (rows[:0], own, own, own)
                continue
            feature[t, i], threshold[t, i] = f, cuts[k, f]
            above = binned[rows, f] > k
            middle = (left + right) / 2
            lows, highs = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high),) * 2}[signs[f]]
            nodes[2 * i + 1] = (rows[~above], *lows, left)
            nodes[2 * i + 2] = (rows[above], *highs, right)
        for i, (rows, _, _, own) in nodes.items():
            value[t, i - inner] = rate * own
            margin[rows] += rate * own
    return forest
