"""Spectral clustering of a graph that has been coarsened to a bounded size."""

import numpy as np
import pyarrow as pa

from stormkin.kernels.arrays import find_indices, sorted_distinct


def _kmeans(points: np.ndarray, weights: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm on weighted unit vectors, with seeds as close to orthogonal as possible."""
    seeds = [int(weights.argmax())]
    while len(seeds) < num_clusters:
        seeds.append(int((points @ points[seeds].T).max(axis=1).argmin()))
    labels = (points @ points[seeds].T).argmax(axis=1)
    while True:
        unique_labels, labels = np.unique(labels, return_inverse=True)
        membership = (labels == np.arange(len(unique_labels))[:, None]) * weights
        sq_distances = np.square(
            points[:, None]
            - membership @ points / membership.sum(axis=1, keepdims=True)
        ).sum(axis=2)
        should_reassign = (
            sq_distances.min(axis=1)
            < sq_distances[np.arange(len(points)), labels] - 1e-12
        )
        if not should_reassign.any():
            return labels
        labels = np.where(should_reassign, sq_distances.argmin(axis=1), labels)


def compute_spectral_clusters(edges: pa.Table, num_clusters: int) -> pa.Table:
    """Assign each ``airport`` a ``group`` based on its ``affinity`` to each ``neighbor`` and to itself.

    Nodes are embedded using the leading eigenvectors of the normalised affinities and clustered with
    k-means (Ng, Jordan and Weiss, 2001). The decomposition is dense, so it is exact even for small eigengaps.
    """
    nodes = sorted_distinct(edges["airport"])
    affinities = np.zeros((len(nodes), len(nodes)))
    affinities[
        find_indices(edges["airport"], nodes), find_indices(edges["neighbor"], nodes)
    ] = edges["affinity"]
    degrees = affinities.sum(axis=1)
    eigenvectors = np.linalg.eigh(affinities / np.sqrt(np.outer(degrees, degrees)))[1][
        :, -num_clusters:
    ]
    embedding = eigenvectors / np.maximum(
        np.linalg.norm(eigenvectors, axis=1, keepdims=True), 1e-300
    )
    return pa.table(
        {
            "airport": nodes,
            "group": _kmeans(embedding, degrees, min(num_clusters, len(nodes))),
        }
    )
