"""Reduce a bounded chunk of (``node_a``, ``node_b``) edges while preserving connectivity."""

import numpy as np
import pyarrow as pa

from stormkin.kernels.arrays import find_indices, sorted_distinct


def _boruvka(edges: pa.Table, nodes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge mask of a spanning forest that prefers earlier edges, and each node's component."""
    src = find_indices(edges["node_a"], nodes)
    dst = find_indices(edges["node_b"], nodes)
    node_ids = np.arange(len(nodes))
    component = node_ids
    in_forest = np.zeros(len(src), dtype=bool)
    active_edges = np.arange(len(src))
    while len(
        active_edges := active_edges[
            component[src[active_edges]] != component[dst[active_edges]]
        ]
    ):
        min_edge = np.full(len(nodes), len(src))
        np.minimum.at(min_edge, component[src[active_edges]], active_edges)
        np.minimum.at(min_edge, component[dst[active_edges]], active_edges)
        active_roots = np.flatnonzero(min_edge < len(src))
        selected_edges = min_edge[active_roots]
        in_forest[selected_edges] = True
        parent = node_ids.copy()
        parent[active_roots] = (
            component[src[selected_edges]]
            + component[dst[selected_edges]]
            - active_roots
        )
        # Two components that selected the same edge form a cycle; the smaller id becomes the root.
        parent = np.where(
            parent[parent] == node_ids, np.minimum(parent, node_ids), parent
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
        component = parent[component]
    return in_forest, component


def lightest_forest(edges: pa.Table) -> pa.Table:
    """Return the chunk's minimum spanning forest; dropped edges cannot be in the full graph's forest."""
    edges = edges.sort_by(
        [(name, "ascending") for name in ("distance", "airport_a", "airport_b")]
    )
    in_forest, _ = _boruvka(edges, sorted_distinct(edges["node_a"], edges["node_b"]))
    return edges.filter(in_forest)


def stars(edges: pa.Table) -> pa.Table:
    """Return edges from the smallest node of each connected component in the chunk to its other nodes."""
    nodes = sorted_distinct(edges["node_a"], edges["node_b"])
    _, roots = _boruvka(edges, nodes)
    _, min_node, component = np.unique(roots, return_index=True, return_inverse=True)
    leaves = np.flatnonzero(min_node[component] != np.arange(len(nodes)))
    return pa.table(
        {
            "node_a": nodes.take(min_node[component[leaves]]),
            "node_b": nodes.take(leaves),
        }
    )
