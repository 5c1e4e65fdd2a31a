"""BK-trees over 64-bit fingerprints, built and searched level by level with NumPy.

A node's children are keyed by their integer Hamming distance to it. Items of one shard form one tree; a call
handles a whole forest of shards at once.
"""

from __future__ import annotations

import numpy as np

_KEYS = 128  # more than any distance between two 64-bit values


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def build(values: np.ndarray, shards: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trees over ``values``, one for each number in ``shards``: root of each shard, sorted child keys, children.

    A child's key is parent * 128 + distance. Each item goes down from its shard's root: the first to
    arrive at a free edge becomes the child there, the others go on from that child.
    """
    _, roots = np.unique(shards, return_index=True)
    root_of = np.zeros(int(shards.max(initial=-1)) + 1, np.int64)
    root_of[shards[roots]] = roots
    at = root_of[shards]
    moving = np.flatnonzero(at != np.arange(len(values)))
    keys, children = [], []
    while len(moving):
        edge = at[moving] * _KEYS + _distance(values[moving], values[at[moving]])
        taken, first, which = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(taken)
        children.append(moving[first])
        at[moving] = moving[first][which]
        moving = moving[at[moving] != moving]
    keys, children = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, children))
    order = np.argsort(keys)
    return root_of, keys[order], children[order]


def search(values: np.ndarray, tree, queries: np.ndarray, shards: np.ndarray, radius: int):
    """Pairs (query, item) at most ``radius`` bits apart, each query searched in the tree of its shard."""
    root_of, keys, children = tree
    query, node = np.arange(len(queries)), root_of[shards]
    found = []
    while len(query):
        d = _distance(queries[query], values[node])
        near = d <= radius
        found.append((query[near], node[near]))
        low = np.searchsorted(keys, node * _KEYS + np.maximum(d - radius, 0))
        count = np.searchsorted(keys, node * _KEYS + d + radius, side="right") - low
        query = np.repeat(query, count)
        steps = np.arange(len(query)) - np.repeat(np.cumsum(count) - count, count)
        node = children[np.repeat(low, count) + steps]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (query, node)


def lowest_linked(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place in ``ids``, the lowest id reachable over the links between places ``a`` and ``b``."""
    order = np.argsort(ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(ids))
    a, b = rank[a], rank[b]
    low = np.arange(len(ids))
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if np.array_equal(new, low):
            return ids[order][low[rank]]
        low = new
