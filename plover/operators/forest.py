"""Random forests for many small tables, each fitted where its rows are.

A series has at most one row per calendar day, so one task can hold it, and
any number of series are fitted side by side.
"""

from __future__ import annotations

import numpy as np

DEPTH = 12


def forest_predict(x: np.ndarray, y: np.ndarray, wanted: np.ndarray, n_trees: int, depth: int = DEPTH, seed: int = 42) -> np.ndarray:
    """Mean prediction for the rows ``wanted`` of ``n_trees`` regression trees, each grown on a bootstrap sample of ``x`` and ``y``.

    Every split considers all features and all thresholds.
    """
    rng = np.random.default_rng(seed)
    by_value = np.argsort(x, axis=0, kind="stable").T
    centre = y.mean()
    total = np.zeros(len(wanted))
    for _ in range(n_trees):
        weight = np.bincount(rng.integers(len(y), size=len(y)), minlength=len(y)).astype(float)
        total += _grow(x, (y - centre) * weight, weight, by_value[weight[by_value] > 0].reshape(len(by_value), -1), wanted, depth)
    return centre + total / n_trees


def _grow(x: np.ndarray, sums: np.ndarray, weight: np.ndarray, order: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Predictions of one tree. ``order`` lists the sampled rows by each feature's value."""
    node, at, open_rows = np.zeros(len(x), np.int16), np.zeros(len(wanted), np.int16), np.arange(len(wanted))
    features, out = np.arange(len(order))[:, None], np.zeros(len(wanted))
    for level in range(depth + 1):
        # Rows by node, and by value within a node.
        order = np.take_along_axis(order, np.argsort(node[order], axis=1, kind="stable"), axis=1)
        of = node[order[0]]
        heads = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        n, s = weight[order], sums[order]
        all_n, all_s = np.add.reduceat(n[0], heads), np.add.reduceat(s[0], heads)
        out[open_rows] = (all_s / all_n)[at]
        if level == depth:
            break
        left_n = np.cumsum(n, axis=1) - (np.cumsum(all_n) - all_n)[of]
        left_s = np.cumsum(s, axis=1) - (np.cumsum(all_s) - all_s)[of]
        values = x[order, features]
        splits = np.zeros(left_n.shape, bool)
        splits[:, :-1] = (values[:, 1:] > values[:, :-1]) & (of[1:] == of[:-1])
        gain = np.where(splits, left_s ** 2 / left_n + (all_s[of] - left_s) ** 2 / np.where(splits, all_n[of] - left_n, 1), -1.0)
        best = np.maximum.reduceat(gain, heads, axis=1)
        feature, best = best.argmax(axis=0), best.max(axis=0)
        place = np.flatnonzero(gain[feature[of], np.arange(len(of))] == best[of])
        place = place[np.unique(of[place], return_index=True)[1]]
        split = best > all_s ** 2 / all_n + 1e-9
        if not split.any():
            break
        below, above = values[feature, place], values[feature, np.minimum(place + 1, len(of) - 1)]
        middle = (below + above) / 2
        border = np.where(middle < above, middle, below)
        first_child = (2 * (np.cumsum(split) - 1)).astype(np.int16)
        # Rows of nodes without a split have their prediction and go.
        order = order[split[node[order]]].reshape(len(order), -1)
        kept = order[0]
        node[kept] = first_child[node[kept]] + (x[kept, feature[node[kept]]] > border[node[kept]])
        going = split[at]
        open_rows, at = open_rows[going], at[going]
        at = first_child[at] + (wanted[open_rows, feature[at]] > border[at])
    return out
