"""Links between documents, reduced to what connects them."""

from __future__ import annotations

import numpy as np

from tablelens.operators.graph import connected_components

__all__ = ["connected_components", "star_links"]


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections as the links (a, b) with at most one link a node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    kept = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[kept], nodes[root[kept]]
