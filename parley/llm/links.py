"""Spanning forests of the links that one task has found."""

from __future__ import annotations

import numpy as np


def labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node of each of ``n`` nodes' components under the links ``a[i]``-``b[i]``."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root != root[root]).any():
            root = root[root]
    return root


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links (node, smallest node of its component) that connect what ``a``-``b`` connect."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = labels(at[:len(a)], at[len(a):], len(nodes))
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[tied], nodes[root[tied]]
