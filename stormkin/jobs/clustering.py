"""Clustering and classification jobs."""

import itertools
import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from stormkin.operators.classification.clusters import (
    clusters_from_assignment,
    deduplicate_clusters,
)
from stormkin.operators.classification.voting import radius_classify
from stormkin.operators.clustering.assignment import (
    assign_medoids,
    collect_ordered_medoids,
)
from stormkin.operators.clustering.kmedoids import (
    MAX_ROUNDS,
    Clustering,
    Run,
    Space,
    run_until_converged,
    kmedoids,
)
from stormkin.operators.distances import totals_to_matrix
from stormkin.operators.matrix import canonicalize_pairs, get_latest_distances
from stormkin.operators.series import compute_flight_totals
from stormkin.schemas import DEFAULT_RADIUS, MATRIX_SCHEMA
from stormkin.sources.flight_files import read_flights
from stormkin.sources.paths import SUCCESS_MARKER, SharedPath
from stormkin.sources.stage_files import (
    read_airports,
    read_lines,
    read_matrix,
    read_medoids,
    write_lines,
    write_records,
    write_report,
)
from stormkin.sources.tables import literal_table

_ROUND_SUMMARY = "_round.json"


def write_medoids(spark: SparkSession, medoids: Sequence[str], output: str) -> None:
    """Write medoids in order, one per line, to a folder that can initialize a clustering run."""
    folder = SharedPath(spark, output)
    (folder / "part-00000.txt").write_text("".join(f"{code}\n" for code in medoids))
    (folder / SUCCESS_MARKER).write_text("")


class RoundLog:
    """Checkpoint folders (``round-001``, ``round-002``, ...) for a run with initial medoids ``starts``."""

    def __init__(self, spark: SparkSession, folder: str, starts: Sequence[str]):
        self._spark = spark
        self._root = SharedPath(spark, folder)
        self._starts = list(starts)

    def _folder(self, round_no: int) -> SharedPath:
        return (self._root / f"round-{round_no:03d}").latest_attempt()

    def save(self, run: Run) -> None:
        """Checkpoint the run's medoids along with the state needed to resume it."""
        folder = self._folder(run.rounds)
        (folder / _ROUND_SUMMARY).write_text(
            json.dumps({"starts": self._starts, **asdict(run)})
        )
        write_medoids(self._spark, run.medoids, folder.path)

    def states(self) -> list[Run]:
        """Return the initial state and the state after each fully checkpointed round."""
        states = [Run(self._starts)]
        while (folder := self._folder(len(states))).is_finished():
            summary = json.loads((folder / _ROUND_SUMMARY).read_text())
            if summary.pop("starts") != self._starts:
                raise ValueError(
                    f"{folder.path} belongs to a run from other initial medoids"
                )
            states.append(Run(**summary))
        return states

    def history(self) -> DataFrame:
        """Return one row per saved round and cluster; ``moved`` flags a medoid change in that round."""
        rows = [
            (
                after.rounds,
                initial_medoid,
                member_count,
                new_medoid,
                new_medoid != old_medoid,
            )
            for before, after in itertools.pairwise(self.states())
            for initial_medoid, member_count, old_medoid, new_medoid in zip(
                self._starts, after.members, before.medoids, after.medoids
            )
        ]
        schema = "round_no INT, initial_medoid STRING, members BIGINT, medoid STRING, moved BOOLEAN"
        return literal_table(self._spark, schema, rows)

    def resume(self, space: Space, max_rounds: int = MAX_ROUNDS) -> Run:
        """Resume from the last checkpoint, saving each subsequent round.

        Partially written rounds are ignored. If the run has already converged, no more rounds are run.
        """
        (run,) = run_until_converged(space, self.states()[-1:], max_rounds, self.save)
        return run


def cluster_airports(
    spark: SparkSession,
    matrix: str,
    output: str,
    medoids: str,
    airports: str,
    max_rounds: int = MAX_ROUNDS,
) -> Clustering:
    """Cluster the listed airports from matrix files and ordered initial medoids, saving each round."""
    SharedPath(spark, output).claim(f"{matrix} {airports}")
    initial_medoids = collect_ordered_medoids(read_medoids(spark, medoids))
    distances = get_latest_distances(read_matrix(spark, matrix))
    space = Space.of(read_airports(spark, airports), initial_medoids, distances)
    return Clustering.of(
        space, RoundLog(spark, output, initial_medoids).resume(space, max_rounds)
    )


def write_cluster_lines(assignment: DataFrame, output: str) -> DataFrame:
    """Write an assignment as the cluster file used for classification, and return its clusters."""
    SharedPath(assignment.sparkSession, output).require_unused()
    clusters = clusters_from_assignment(assignment)
    write_lines(clusters, "cluster_line", output)
    return clusters


def list_members(
    spark: SparkSession, matrix: str, output: str, medoids: str, airports: str
) -> None:
    """Assign the listed airports to the final medoids and write the cluster lines that job 4 reads."""
    ordered_medoids = collect_ordered_medoids(read_medoids(spark, medoids))
    distances = read_matrix(spark, matrix)
    assignment = assign_medoids(
        read_airports(spark, airports), ordered_medoids, get_latest_distances(distances)
    )
    write_cluster_lines(assignment, output)


def classify_airports(
    spark: SparkSession,
    clusters: str,
    output: str,
    requests: str,
    matrix: str,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Classify the requested airports using cluster and matrix files, and report each one's cluster."""
    SharedPath(spark, output).require_unused()
    classified = radius_classify(
        read_airports(spark, requests),
        deduplicate_clusters(read_lines(spark, clusters)).select("cluster_line"),
        get_latest_distances(read_matrix(spark, matrix)),
        radius,
    )
    write_report(classified, output)
    return classified.select("airport", "cluster_line", "neighbors")


def classify_and_write(
    clustering: Clustering, requests: DataFrame, matrix: DataFrame, output: str
) -> DataFrame:
    """Classify the requested airports into computed clusters, and write ``clusters`` and ``report``."""
    clusters = write_cluster_lines(clustering.assignment, f"{output}/clusters")
    classified = radius_classify(
        requests, clusters.select("medoid", "cluster_line"), matrix
    )
    write_report(classified, f"{output}/report")
    return classified.select("airport", "medoid", "neighbors")


def cluster_flights(
    spark: SparkSession, flights: str, output: str, medoids: str
) -> Clustering:
    """Cluster airports from raw flight files, and write ``matrix``, ``medoids`` and ``clusters``."""
    SharedPath(spark, output).require_unused()
    initial_medoids = collect_ordered_medoids(read_medoids(spark, medoids))
    flight_totals = compute_flight_totals(read_flights(spark, flights))
    clustering = kmedoids(
        flight_totals.airports, initial_medoids, totals_to_matrix(flight_totals)
    )
    write_records(
        canonicalize_pairs(clustering.space.pairs), MATRIX_SCHEMA, f"{output}/matrix"
    )
    write_medoids(spark, clustering.run.medoids, f"{output}/medoids")
    write_cluster_lines(clustering.assignment, f"{output}/clusters")
    return clustering
