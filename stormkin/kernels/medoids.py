"""Partitioning Around Medoids (Kaufman and Rousseeuw, 1990) on one sample of airports."""

import numpy as np
import pyarrow as pa

from stormkin.kernels.arrays import sorted_distinct, build_symmetric_matrix


def _find_best_new_medoid(
    distances: np.ndarray, medoids: list[int]
) -> tuple[float, int]:
    nearest_distances = distances[medoids].min(axis=0, initial=np.inf)
    costs = np.minimum(distances, nearest_distances).sum(axis=1)
    costs[medoids] = np.inf
    return costs.min(), int(costs.argmin())


def fit_sample_medoids(sample: pa.Table, pairs: pa.Table, num_medoids: int) -> pa.Table:
    """Return one row of the sample's ``medoids``, chosen greedily and then swapped while the cost decreases."""
    codes = sorted_distinct(sample["airport"])
    distances = build_symmetric_matrix(pairs, codes, "distance")
    cost, medoids = np.inf, []
    for _ in range(num_medoids):
        cost, candidate = _find_best_new_medoid(distances, medoids)
        medoids.append(candidate)
    while True:
        (swapped_cost, candidate), swap_idx = min(
            (
                _find_best_new_medoid(
                    distances, medoids[:swap_idx] + medoids[swap_idx + 1 :]
                ),
                swap_idx,
            )
            for swap_idx in range(num_medoids)
        )
        if swapped_cost >= cost:
            return pa.table({"medoids": [codes.take(medoids).to_pylist()]})
        cost, medoids[swap_idx] = swapped_cost, candidate
