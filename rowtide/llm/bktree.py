"""A Burkhard-Keller tree (BK-tree) of 64-bit values under Hamming distance, stored in two flat arrays."""

from collections.abc import Iterator

import numpy as np

NUM_DISTANCES = 65
PROBE_BATCH_SIZE = 512


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build(values: np.ndarray) -> np.ndarray:
    """Build a tree of distinct ``values`` rooted at the first, and return the slot of each non-root value.

    A slot is ``parent * NUM_DISTANCES + distance``, since a node has at most one child per distance.
    All values are inserted together, level by level, and the first to reach a free slot occupies it.
    """
    slots = np.zeros(len(values), np.int64)
    pending = np.arange(1, len(values))
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        slots[pending] = parents * NUM_DISTANCES + hamming_distance(
            values[pending], values[parents]
        )
        _, first_indices, inverse = np.unique(
            slots[pending], return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        has_collision = children != pending
        pending = pending[has_collision]
        parents = children[has_collision]
    return slots[1:]


def search(
    values: np.ndarray, slots: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (probe indices, value indices) for all pairs within ``radius`` of each other.

    If a probe is at distance d from a node, the triangle inequality limits matches to the subtrees
    at distances d - radius to d + radius, so only those edges are followed.
    """
    children = np.zeros(len(values) * NUM_DISTANCES, np.int32)
    children[slots] = np.arange(1, len(values))
    # The root is never a child, so 0 marks an empty slot. Padding avoids a bounds check.
    children = np.pad(children.reshape(-1, NUM_DISTANCES), ((0, 0), (radius, radius)))
    child_windows = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )
    for batch_start in range(0, len(probes), PROBE_BATCH_SIZE):
        probe_indices = np.arange(
            batch_start, min(batch_start + PROBE_BATCH_SIZE, len(probes))
        )
        nodes, matches = np.zeros_like(probe_indices), []
        while len(probe_indices):
            distances = hamming_distance(probes[probe_indices], values[nodes])
            is_match = distances <= radius
            matches.append((probe_indices[is_match], nodes[is_match]))
            candidates = child_windows[nodes, distances]
            pair_indices, edge_indices = np.nonzero(candidates)
            probe_indices = probe_indices[pair_indices]
            nodes = candidates[pair_indices, edge_indices]
        yield tuple(map(np.concatenate, zip(*matches, strict=True)))
