"""Boosted trees and random forests for one group's bounded training rows.

Values are sorted into bins; bin 0 is for missing ones. A split sends the missing
values to either side, whichever is better, and may also part them from all
others, so that a value is missing counts as information of its own.

A tree grows level by level with one pass of numpy over all its nodes. Trees are
kept as flat arrays, one entry a node: feature, cut, missing_left, child (the left
one; the right one follows) and value.
"""

from __future__ import annotations

import numpy as np

BINS = 48


def bin_edges(x: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Upper edges of the bins of each feature, padded with infinity: (feature, edge)."""
    edges = np.full((x.shape[1], bins - 1), np.inf)
    for j, column in enumerate(x.T):
        known = np.unique(column[~np.isnan(column)])
        if len(known) > bins:
            known = np.unique(np.quantile(column[~np.isnan(column)], np.arange(1, bins) / bins, method="lower"))
        own = known[:bins - 1] if len(known) < bins else known[:-1][:bins - 1]
        edges[j, :len(own)] = own
    return edges


def binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    places = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1) + 1
    return np.where(np.isnan(x), 0, places)


def grow(bins: np.ndarray, pull: np.ndarray, weight: np.ndarray, depth: int, ridge: float, least: float,
         tried: int | None, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """One tree whose leaves hold ``sum(pull) / (sum(weight) + ridge)``.

    A split must leave ``least`` weight on both sides. With ``tried``, each node
    looks at that many features, drawn anew.
    """
    width, size = bins.shape[1], int(bins.max(initial=0)) + 1
    m = min(tried or width, width)
    feature, cut, missing_left, child, value = [], [], [], [], []
    rows, node, nodes = np.arange(len(bins)), np.zeros(len(bins), np.int64), 1
    for level in range(depth + 1):
        total, mass = np.bincount(node, pull[rows], nodes), np.bincount(node, weight[rows], nodes)
        base = len(feature)
        value += list(total / np.maximum(mass + ridge, 1e-12))
        feature += [0] * nodes
        cut += [0] * nodes
        missing_left += [False] * nodes
        child += [-1] * nodes
        if level == depth or not len(rows):
            break
        picked = (np.argsort(rng.random((nodes, width)), axis=1)[:, :m] if m < width
                  else np.broadcast_to(np.arange(width), (nodes, width)))
        place = (node[:, None] * m + np.arange(m)) * size + bins[rows[:, None], picked[node]]
        shape = (nodes, m, size)
        sums = [np.bincount(place.reshape(-1), np.repeat(v[rows], m), nodes * m * size).reshape(shape) for v in (pull, weight)]
        # Left side of every cut: bins 1 to c, without and with the missing ones.
        known = [np.concatenate([np.zeros((nodes, m, 1)), np.cumsum(s[..., 1:-1], axis=2)], axis=2) if size > 1 else s for s in sums]
        g, h = (np.stack([k, k + s[..., :1]], axis=3) for k, s in zip(known, sums))
        rest_g, rest_h = total[:, None, None, None] - g, mass[:, None, None, None] - h
        gain = g * g / np.maximum(h + ridge, 1e-12) + rest_g * rest_g / np.maximum(rest_h + ridge, 1e-12)
        gain = np.where((h >= least) & (rest_h >= least), gain, -np.inf).reshape(nodes, -1)
        best = gain.argmax(axis=1)
        worth = gain[np.arange(nodes), best] > total * total / np.maximum(mass + ridge, 1e-12) + 1e-9
        at, c, side = np.unravel_index(best, (m, known[0].shape[2], 2))
        if not worth.any():
            break
        numbers = np.cumsum(worth) - 1
        for n in np.flatnonzero(worth):
            feature[base + n], cut[base + n] = picked[n, at[n]], c[n]
            missing_left[base + n], child[base + n] = bool(side[n]), base + nodes + 2 * numbers[n]
        stay = worth[node]
        rows, node = rows[stay], node[stay]
        own = bins[rows, picked[node, at[node]]]
        left = np.where(own == 0, side[node] == 1, own <= c[node])
        node, nodes = 2 * numbers[node] + ~left, 2 * int(worth.sum())
    return {"feature": np.array(feature), "cut": np.array(cut), "missing_left": np.array(missing_left),
            "child": np.array(child), "value": np.array(value)}


def leaf_values(tree: dict[str, np.ndarray], bins: np.ndarray) -> np.ndarray:
    node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while True:
        child = tree["child"][node[rows]]
        rows, child = rows[child >= 0], child[child >= 0]
        if not len(rows):
            return tree["value"][node]
        at = node[rows]
        own = bins[rows, tree["feature"][at]]
        left = np.where(own == 0, tree["missing_left"][at], own <= tree["cut"][at])
        node[rows] = child + ~left


def _joined(trees: list[dict[str, np.ndarray]], **more) -> dict[str, np.ndarray]:
    """One set of flat arrays for all trees; ``start`` tells where each begins."""
    start = np.cumsum([0] + [len(t["value"]) for t in trees])
    out = {k: np.concatenate([t[k] for t in trees]) for k in trees[0]}
    return out | {"start": start} | more


def tree_values(model: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Sum over all trees of each row's leaf value."""
    bins, total = binned(x, model["edges"]), np.zeros(len(x))
    names = ("feature", "cut", "missing_left", "child", "value")
    for a, b in zip(model["start"][:-1], model["start"][1:]):
        total += leaf_values({k: model[k][a:b] for k in names}, bins)
    return total


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_boosted(x: np.ndarray, y: np.ndarray, rounds: int = 100, depth: int = 6, rate: float = 0.3) -> dict[str, np.ndarray]:
    """Gradient boosting of the log loss; the value sum is the log odds of class 1."""
    edges, rng = bin_edges(x), np.random.default_rng(0)
    bins, odds, trees = binned(x, edges), np.zeros(len(x)), []
    for _ in range(rounds):
        p = logistic(odds)
        tree = grow(bins, y - p, p * (1 - p), depth, 1.0, 1.0, None, rng)
        tree["value"] = rate * tree["value"]
        odds += leaf_values(tree, bins)
        trees.append(tree)
    return _joined(trees, edges=edges)


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 100, depth: int = 43, seed: int = 42) -> dict[str, np.ndarray]:
    """Trees on bootstrap samples, each split among the root of the number of features; values average class 1."""
    edges, rng = bin_edges(x), np.random.default_rng(seed)
    bins, grown = binned(x, edges), []
    for _ in range(trees):
        drawn = np.bincount(rng.integers(0, len(x), len(x)), minlength=len(x)).astype(float)
        used = np.flatnonzero(drawn)
        tree = grow(bins[used], (drawn * y)[used], drawn[used], depth, 0.0, 1.0, max(1, int(x.shape[1] ** 0.5)), rng)
        tree["value"] = tree["value"] / trees
        grown.append(tree)
    return _joined(grown, edges=edges, share=np.ones(1))
