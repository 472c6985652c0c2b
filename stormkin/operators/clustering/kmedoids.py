"""k-medoids over a distance matrix, alternating assignment and medoid update (Park and Jun, 2009).

The matrix is resolved and materialised once. Each round reads the pairs involving a medoid, scans the
matrix once to compute costs, shuffles only per-airport aggregates, and collects one row per cluster.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from stormkin.operators.clustering.assignment import (
    CLUSTER_KEYS,
    MedoidLists,
    assign,
    with_medoids,
)
from stormkin.operators.clustering.election import elect_medoids, add_self_pairs
from stormkin.operators.matrix import Tiling, filter_pairs_among
from stormkin.scratch import materialize
from stormkin.side_tables import SideTable

log = logging.getLogger(__name__)

MAX_ROUNDS = 20


@dataclass(frozen=True)
class Space:
    """Clustering input, materialised once and reused across rounds.

    ``pairs`` is the matrix restricted to the distinct ``airports``, including its diagonal.
    """

    airports: SideTable
    pairs: DataFrame
    tiling: Tiling = Tiling()
    _latest: dict[tuple, SideTable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def of(
        cls, airports: DataFrame, medoids: Sequence[str], matrix: DataFrame
    ) -> "Space":
        """Build the clustering input from the given airports and the initial medoids."""
        all_airports = SideTable.of(with_medoids(airports, medoids))
        pairs = add_self_pairs(
            filter_pairs_among(matrix, all_airports.for_join()), all_airports.rows
        )
        tiling = Tiling.of(all_airports.count)
        return cls(all_airports, materialize(tiling.lay_out(pairs)), tiling)

    def assign(self, medoid_lists: MedoidLists) -> DataFrame:
        """Assign each airport to its nearest medoid in each run, reading only the medoids' tiles."""
        medoid_tiles = self.tiling.around(
            self.pairs, {code for medoids in medoid_lists for code in medoids}
        )
        return assign(self.airports.rows, medoid_tiles, medoid_lists)

    def assigned(self, medoid_lists: MedoidLists) -> SideTable:
        """Materialise :meth:`assign`, caching the latest result because a converged run reuses it."""
        cache_key = tuple(map(tuple, medoid_lists))
        if cache_key not in self._latest:
            self._latest.clear()
            self._latest[cache_key] = SideTable.of(self.assign(medoid_lists))
        return self._latest[cache_key]

    def side_table(self, per_airport: DataFrame) -> DataFrame:
        """Prepare a table of airport codes and numeric columns for joining to the pairs."""
        return self.airports.bounding(per_airport, numbers=len(per_airport.columns) - 1)


@dataclass(frozen=True)
class Run:
    """State of a run after ``rounds`` rounds: its medoids and the latest round's cluster sizes."""

    medoids: list[str]
    rounds: int = 0
    converged: bool = False
    members: list[int] = field(default_factory=list)

    def is_over(self, max_rounds: int) -> bool:
        """Return whether the run has converged, has reached ``max_rounds`` or has no medoids."""
        return self.converged or self.rounds >= max_rounds or not self.medoids

    def after(self, medoid_updates: Sequence[Row]) -> "Run":
        """Return the state after applying one round's medoid updates, given in cluster order."""
        return Run(
            medoids=[update["new_medoid"] for update in medoid_updates],
            rounds=self.rounds + 1,
            converged=not any(update["moved"] for update in medoid_updates),
            members=[update["members"] for update in medoid_updates],
        )


@dataclass(frozen=True)
class Clustering:
    """A finished ``run`` and the ``assignment`` of all airports to its final medoids."""

    space: Space
    run: Run
    assignment: DataFrame

    @classmethod
    def of(cls, space: Space, run: Run) -> "Clustering":
        """Assign the airports in ``space`` to the final medoids of ``run``."""
        return cls(space, run, space.assigned([run.medoids]).rows)

    def homes(self) -> DataFrame:
        """Return each airport's cluster keys, prepared for joining to the pairs."""
        return self.space.side_table(self.assignment.select(*CLUSTER_KEYS, "airport"))

    def airports(self) -> DataFrame:
        """Return each airport's ``medoid`` and ``distance``, plus the run's ``rounds`` and ``converged``."""
        convergence_cols = {
            "rounds": lit(self.run.rounds),
            "converged": lit(self.run.converged),
        }
        return self.assignment.select("airport", "medoid", "distance").withColumns(
            convergence_cols
        )


def run_until_converged(
    space: Space,
    runs: Sequence[Run],
    max_rounds: int = MAX_ROUNDS,
    on_round: Callable[[Run], None] | None = None,
) -> list[Run]:
    """Iterate each run until its medoids stop changing or it reaches ``max_rounds`` in total.

    Each round reads the materialised pairs and collects one row per cluster, so lineage does not
    grow. ``on_round`` is called with each active run's state after every round.
    """
    runs = list(runs)
    while active_run_ids := [
        run_id for run_id, run in enumerate(runs) if not run.is_over(max_rounds)
    ]:
        medoid_lists = [[] if run.is_over(max_rounds) else run.medoids for run in runs]
        members = space.assigned(medoid_lists).for_join()
        medoid_updates = sorted(
            elect_medoids(members, space.pairs, medoid_lists).collect()
        )
        log.info(
            "k-medoids: %d of %d medoids moved",
            sum(row["moved"] for row in medoid_updates),
            len(medoid_updates),
        )
        updates_by_run = {
            run_id: list(rows)
            for run_id, rows in groupby(medoid_updates, lambda row: row["run"])
        }
        for run_id in active_run_ids:
            runs[run_id] = runs[run_id].after(updates_by_run[run_id])
            if on_round:
                on_round(runs[run_id])
    return runs


def kmedoids(
    airports: DataFrame,
    medoids: Sequence[str],
    matrix: DataFrame,
    max_rounds: int = MAX_ROUNDS,
) -> Clustering:
    """Run k-medoids from the initial ``medoids``, which are clustered along with the airports."""
    space = Space.of(airports, medoids, matrix)
    return Clustering.of(
        space, *run_until_converged(space, [Run(list(medoids))], max_rounds)
    )
