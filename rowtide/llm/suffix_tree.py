"""Constant-time longest common extension queries using lowest common ancestors in a suffix tree."""

from dataclasses import dataclass

import numpy as np


def _build_suffix_tree(
    symbols: list[int],
) -> tuple[dict[int, dict[int, int]], list[int]]:
    """Build a suffix tree with Ukkonen's algorithm.

    Returns each internal node's children, keyed by first symbol, and each node's string depth.
    Node i is the leaf for suffix i, and the root is numbered after the leaves. A node's path label is
    the ``depth`` symbols from its ``start``, so edges need no labels and leaves extend implicitly.
    """
    root = len(symbols)
    start = [*range(root), 0]
    depth = [*[root] * root, 0]
    children: dict[int, dict[int, int]] = {root: {}}
    suffix_link: dict[int | None, int] = {root: root}
    node, suffix = root, 0
    for end, symbol in enumerate(symbols):
        unlinked_node = None
        while suffix <= end:
            match_length = end - suffix
            child = children[node].get(symbols[suffix + depth[node]])
            while child is not None and depth[child] <= match_length:
                node = child
                child = children[node].get(symbols[suffix + depth[node]])
            if child is None:
                branch_node = node
            elif (next_symbol := symbols[start[child] + match_length]) == symbol:
                suffix_link[unlinked_node] = node
                break
            else:
                branch_node = children[node][symbols[suffix + depth[node]]] = len(depth)
                children[branch_node] = {next_symbol: child}
                start.append(suffix)
                depth.append(match_length)
            children[branch_node][symbol] = suffix
            suffix_link[unlinked_node] = unlinked_node = branch_node
            node, suffix = suffix_link[node], suffix + 1
    return children, depth


def _euler_tour(children: dict[int, dict[int, int]], root: int) -> np.ndarray:
    """Return the nodes in Euler tour order, visiting children in symbol order."""
    tour, stack = [], [root]
    while stack:
        tour.append(node := stack.pop())
        for _, child in sorted(children.pop(node, {}).items(), reverse=True):
            stack += (node, child)
    return np.array(tour)


@dataclass(frozen=True)
class SuffixTree:
    """Index for longest common prefix queries between suffixes. The prefix length is the string depth
    of the leaves' lowest common ancestor, which is the minimum depth between them on the Euler tour.
    """

    # Each suffix's index among the leaves of the tour, which equals its lexicographic rank.
    rank: np.ndarray
    # Sparse table: ``shallowest[k, r]`` is the minimum depth on the tour from leaf r to leaf r + 2**k.
    shallowest: np.ndarray

    @classmethod
    def build(cls, symbols: np.ndarray) -> "SuffixTree":
        """Build the tree for an integer sequence that ends with a unique sentinel."""
        size = len(symbols)
        children, depth = _build_suffix_tree(symbols.tolist())
        tour = _euler_tour(children, size)
        leaf_positions = np.flatnonzero(tour < size)
        sparse_table = np.zeros((size.bit_length(), size), np.int32)
        sparse_table[0] = np.minimum.reduceat(np.array(depth)[tour], leaf_positions)
        for level in range(1, len(sparse_table)):
            half = 1 << (level - 1)
            np.minimum(
                sparse_table[level - 1, :-half],
                sparse_table[level - 1, half:],
                out=sparse_table[level, :-half],
            )
        return cls(np.argsort(tour[leaf_positions]), sparse_table)

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
        low, high = np.sort([self.rank[left], self.rank[right]], axis=0)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self.shallowest[level, low], self.shallowest[level, high - (1 << level)]
        )
