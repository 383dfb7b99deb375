"""A bagged regression forest on one numeric feature.

This is the per-group helper behind the per-country forests: each call sees
one country's hourly series (at most a few thousand points) inside a grouped
pandas function, so Spark distributes the countries and this code only
handles one small series.

Each tree draws Poisson(1) bootstrap weights, as MLlib's forests do, and
grows variance-reduction splits to ``max_depth``. With one feature sorted
once, every node is a contiguous range of the series. So a tree is a row of
range limits, one per point, and all nodes of all trees are split together:
one level is a handful of array operations over a (trees x points) matrix of
prefix sums.
"""

from __future__ import annotations

import numpy as np


class Forest:
    """Whole trees, as the value of each training point's leaf in every tree."""

    def __init__(self, x: np.ndarray, y: np.ndarray, seed: int, num_trees: int = 100, max_depth: int = 6):
        """Fit on points (x, y). A tree whose bootstrap draws no point uses the full series instead."""
        n = len(x)
        if n == 0:
            raise ValueError("cannot fit a forest on an empty series")
        order = np.argsort(np.asarray(x, dtype=np.float64), kind="stable")
        x = np.asarray(x, dtype=np.float64)[order]
        y = np.asarray(y, dtype=np.float64)[order]
        rng = np.random.default_rng(seed)
        w = rng.poisson(1.0, size=(num_trees, n)).astype(np.float64)
        w[w.sum(axis=1) == 0] = 1.0
        self.thresholds = (x[:-1] + x[1:]) / 2.0

        # Sums of weight, value and square up to each point, all trees in one row.
        sums = np.zeros((3, num_trees, n + 1))
        np.cumsum(np.stack([w, w * y, w * y * y]), axis=2, out=sums[:, :, 1:])
        sums = sums.reshape(3, -1)
        point = np.arange(num_trees * n)
        # Each point's place in ``sums``, and the range of its node.
        place = point + point // n
        lo, hi = point // n * (n + 1), point // n * (n + 1) + n
        cut = np.tile(np.append(x[1:] > x[:-1], False), num_trees)
        # A cut after a drawn point leaves to both sides what is nearer to it than to the next drawn one.
        drawn = np.where(w > 0, np.arange(n), n - 1)
        following = np.minimum.accumulate(drawn[:, ::-1], axis=1)[:, ::-1]
        following = np.append(following[:, 1:], np.full((num_trees, 1), n - 1), axis=1)
        nearer = np.searchsorted(x, (x + x[following]) / 2.0, side="right") - 1
        nearer = np.append(nearer, np.zeros((num_trees, 1), int), axis=1).ravel() + np.repeat(np.arange(num_trees) * (n + 1), n + 1)
        for _ in range(max_depth):
            total, left = sums[:, hi] - sums[:, lo], sums[:, place + 1] - sums[:, lo]
            right = total - left
            valid = cut & (place + 1 < hi) & (left[0] > 0) & (right[0] > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                spread = [s[2] - s[1] * s[1] / s[0] for s in (total, left, right)]
                gain = np.where(valid, spread[0] - spread[1] - spread[2], -np.inf)
            # The first best cut of each node, and the node's points to both sides of it.
            starts = np.flatnonzero(np.append(True, lo[1:] != lo[:-1]))
            sizes = np.diff(np.append(starts, len(point)))
            most = np.repeat(np.maximum.reduceat(gain, starts), sizes)
            best = np.repeat(np.minimum.reduceat(np.where(gain == most, place, place[-1] + 1), starts), sizes)
            best = nearer[np.minimum(best, place[-1])]
            splits = most > 1e-9 * np.maximum(np.abs(total[2]), 1.0)
            if not splits.any():
                break
            lo, hi = np.where(splits & (place > best), best + 1, lo), np.where(splits & (place <= best), best + 1, hi)
        leaf = sums[:2, hi] - sums[:2, lo]
        self.values = (leaf[1] / leaf[0]).reshape(num_trees, n)

    def predict(self, at: np.ndarray | float) -> np.ndarray:
        """Mean over the trees of the leaf value at each of ``at``.

        Trees do not extrapolate: any value past the last point scores the same.
        """
        return self.values.mean(axis=0)[np.searchsorted(self.thresholds, at, side="left")]


def forest_forecast_at(
    x: np.ndarray, y: np.ndarray, at: float, seed: int, num_trees: int = 100, max_depth: int = 6
) -> float:
    """The value at ``at`` of a forest fitted on (x, y)."""
    return float(Forest(x, y, seed, num_trees, max_depth).predict(at))
