"""Average-linkage merging within one bounded partition of clusters."""

import numpy as np
import pyarrow as pa

from stormkin.kernels.arrays import build_symmetric_matrix


class _LinkageState:
    """Mean distances between a partition's clusters (``gaps``) and each cluster's minimum (``nearest``)."""

    def __init__(self, codes: pa.Array, links: pa.Table):
        self.labels = np.arange(len(codes))
        self._totals = build_symmetric_matrix(links, codes, "total")
        self._pairs = build_symmetric_matrix(links, codes, "pairs")
        self.gaps = self._mean_gaps(self.labels)
        self.nearest = self.gaps.min(axis=1)

    def _mean_gaps(self, rows: np.ndarray | list[int]) -> np.ndarray:
        totals = self._totals[rows]
        pair_counts = self._pairs[rows]
        return np.divide(
            totals,
            pair_counts,
            out=np.full(totals.shape, np.inf),
            where=pair_counts > 0,
        )

    def merge(self, target: int, source: int) -> None:
        pair = [target, source]
        stale = (self.gaps[pair].min(axis=0) == self.nearest) & np.isfinite(
            self.nearest
        )
        self.labels[self.labels == source] = target
        for sums in (self._totals, self._pairs):
            sums[target] = sums[:, target] = sums[pair].sum(axis=0)
        self._pairs[source] = self._pairs[:, source] = self._pairs[target, target] = 0
        self.gaps[pair] = self._mean_gaps(pair)
        self.gaps[:, pair] = self.gaps[pair].T
        self.nearest[stale] = self.gaps[stale].min(axis=1)


def merge_partition_clusters(
    members: pa.Table,
    links: pa.Table,
    max_distance: float,
    first_merge: tuple[float, str],
) -> pa.Table:
    """Apply the merges within a partition that sequential global clustering is guaranteed to make.

    ``members`` gives each cluster's nearest neighbor outside the partition (``rival``) and its distance
    (``rival_gap``). A mean is never below its minimum, so external clusters have no effect below that
    distance. From there on the cluster is deferred to a later pass, as is any cluster that has it as a
    nearest neighbor. Only the global ``first_merge`` (distance, smaller label) and that cluster's further
    merges at the same distance may break a tie with an external neighbor, as no other label has changed yet.

    Returns each cluster's original label (``airport``) and its ``label`` after merging.
    """
    members = members.sort_by("airport")
    codes = members["airport"].combine_chunks()
    external_distances = members["rival_gap"].fill_null(np.inf).to_numpy().copy()
    external_neighbors = list(
        zip(external_distances.tolist(), members["rival"].fill_null("").to_pylist())
    )
    state = _LinkageState(codes, links)
    deferred = np.zeros(len(codes), dtype=bool)

    while (distance := state.nearest.min()) <= max_distance:
        tied = np.flatnonzero(state.nearest == distance)
        target = tied[0]
        source = state.gaps[tied[0]].argmin()
        wins_tie = (distance, codes[target].as_py()) == first_merge and (
            distance,
            codes[source].as_py(),
        ) < external_neighbors[target]
        if not wins_tie:
            deferred |= external_distances <= distance
            blocked = tied[
                deferred[tied] | ((state.gaps[tied] == distance) & deferred).any(axis=1)
            ]
            if len(blocked):
                deferred[blocked], state.nearest[blocked] = True, np.inf
                continue
        state.merge(target, source)
        external_neighbors[target] = min(
            external_neighbors[target], external_neighbors[source]
        )
        external_distances[target] = external_neighbors[target][0]
    return pa.table({"airport": codes, "label": codes.take(state.labels)})
