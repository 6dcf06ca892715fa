"""Gradient-boosted trees in numpy: trained on a bounded sample, scored on whole columns.

A fitted model is a handful of flat node arrays, small enough to travel with a task, and
scoring walks all rows of a batch through one tree level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Forest:
    """Nodes of all trees: a leaf points to itself. ``roots`` has the first node of each tree."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total = np.full(len(rows), self.bias)
        index = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                below = rows[index, self.feature[node]] <= self.cut[node]
                node = np.where(below, self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
        rate: float = 0.2, least: int = 20, penalty: float = 1.0) -> Forest:
    """Boost ``trees`` trees of logistic loss.

    ``monotone`` has -1, 0 or 1 for each feature: with -1 the score never rises as the
    feature grows. Splits against it are refused, and the values below a split stay on
    their side of the middle between its two children.
    """
    edges = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) for j in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, j], "left") for j, e in enumerate(edges)], 1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    total, nodes, roots = np.full(len(rows), bias), [], []

    def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
        g, h = slope[members], curve[members]
        leaf = float(np.clip(g.sum() / (h.sum() + penalty), low, high))
        at = len(nodes)
        nodes.append([0, np.inf, at, at, leaf * rate])
        best = None
        for j in range(rows.shape[1]) if level < depth and len(members) >= 2 * least else ():
            size = len(edges[j]) + 1
            n, sg, sh = (np.cumsum(np.bincount(binned[members, j], w, size))[:-1] for w in (None, g, h))
            lv, rv = sg / (sh + penalty), (g.sum() - sg) / (h.sum() - sh + penalty)
            gain = sg * lv + (g.sum() - sg) * rv - g.sum() ** 2 / (h.sum() + penalty)
            gain[(n < least) | (len(members) - n < least) | (monotone[j] * (rv - lv) < 0)] = 0
            if len(gain) and gain.max() > (best[0] if best else 1e-6):
                k = int(gain.argmax())
                best = (gain[k], j, k, np.clip(lv[k], low, high), np.clip(rv[k], low, high))
        if best:
            _, j, k, lv, rv = best
            middle, below = (lv + rv) / 2, binned[members, j] <= k
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)),
                      -1: ((middle, high), (low, middle))}[int(monotone[j])]
            nodes[at][:2] = j, edges[j][k]
            nodes[at][2] = grow(members[below], level + 1, *bounds[0])
            nodes[at][3] = grow(members[~below], level + 1, *bounds[1])
        else:
            total[members] += leaf * rate
        return at

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        roots.append(len(nodes))
        grow(np.arange(len(rows)), 0, -np.inf, np.inf)
    feature, cut, left, right, value = (np.array(x) for x in zip(*nodes))
    return Forest(feature.astype(int), cut, left.astype(int), right.astype(int), value, np.array(roots), depth, bias)
