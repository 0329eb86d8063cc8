"""BK-trees over 64-bit fingerprints, built and searched level by level with vectorized operations.

A node's children are keyed by their Hamming distance to it. If a probe is at distance d from a node, the triangle
inequality limits the search to subtrees with edge distances between d - radius and d + radius.
"""

from collections.abc import Iterator

import numpy as np

# Bit k - 1 of ``edges`` is set if there is a child at distance k. Children are contiguous and sorted by distance.
NODE_DTYPE = np.dtype([("value", "<u8"), ("edges", "<u8"), ("first_child", "<i4")])

# Node visits per search batch, which bounds memory usage.
VISITS_AT_ONCE = 2**15

_EDGE_MASKS = np.array([2**distance - 1 for distance in range(65)], dtype=np.uint64)


def build_forest(values: np.ndarray, trees: np.ndarray) -> np.ndarray:
    """Build a forest, assigning each value to its tree ID in ``trees``.

    Tree IDs must be consecutive from 0. Node i is the root of tree i.
    """
    nodes = np.zeros(len(values), dtype=NODE_DTYPE)
    order = np.argsort(trees, kind="stable")
    values, branches, n_nodes = values.view(np.uint64)[order], trees[order], 0
    while len(values):
        # The first value in each branch becomes a node, and the remaining values go into its subtrees.
        is_first = np.diff(branches, prepend=-1) != 0
        level = nodes[n_nodes : n_nodes + np.count_nonzero(is_first)]
        n_nodes += len(level)
        level["value"] = values[is_first]
        parents = np.cumsum(is_first) - 1
        distances = np.bitwise_count(values ^ level["value"][parents])
        values, parents, distances = (
            column[distances > 0] for column in (values, parents, distances)
        )

        edges = np.zeros(len(level), dtype=np.uint64)
        np.bitwise_or.at(
            edges, parents, np.uint64(1) << (distances - 1).astype(np.uint64)
        )
        n_children = np.bitwise_count(edges).astype(np.int64)
        level["edges"], level["first_child"] = (
            edges,
            n_nodes + np.cumsum(n_children) - n_children,
        )
        branches = parents * len(_EDGE_MASKS) + distances
        order = np.argsort(branches, kind="stable")
        values, branches = values[order], branches[order]
    return nodes[:n_nodes]


def search(
    nodes: np.ndarray, probes: np.ndarray, trees: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree in ``trees``, yielding batches of probe and node indices that match within ``radius``."""
    values, all_edges, first_children = (
        np.ascontiguousarray(nodes[field]) for field in NODE_DTYPE.names
    )
    probes = probes.view(np.uint64)
    stack = [(np.arange(len(probes)), trees)]
    while stack:
        probe_indices, node_indices = stack.pop()
        if len(probe_indices) > VISITS_AT_ONCE:
            stack.append(
                (probe_indices[VISITS_AT_ONCE:], node_indices[VISITS_AT_ONCE:])
            )
            probe_indices = probe_indices[:VISITS_AT_ONCE]
            node_indices = node_indices[:VISITS_AT_ONCE]
        distances = np.bitwise_count(
            probes[probe_indices] ^ values[node_indices]
        ).astype(np.int64)
        yield probe_indices[distances <= radius], node_indices[distances <= radius]

        edges = all_edges[node_indices]
        n_skipped = np.bitwise_count(
            edges & _EDGE_MASKS.take(distances - radius - 1, mode="clip")
        ).astype(np.int64)
        n_in_range = (
            np.bitwise_count(edges & _EDGE_MASKS.take(distances + radius, mode="clip"))
            - n_skipped
        )
        if n_visits := int(n_in_range.sum()):
            offsets = (
                first_children[node_indices]
                + n_skipped
                - (np.cumsum(n_in_range) - n_in_range)
            )
            stack.append(
                (
                    np.repeat(probe_indices, n_in_range),
                    np.repeat(offsets, n_in_range) + np.arange(n_visits),
                )
            )
