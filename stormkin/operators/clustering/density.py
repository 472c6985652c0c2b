"""Density-based clustering and noise detection. Missing pairs are treated as unconnected."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, min_by, struct, when

from stormkin.operators.clustering.graphs import connected_components
from stormkin.operators.matrix import filter_pairs_among, get_radius_links
from stormkin.schemas import DEFAULT_RADIUS
from stormkin.scratch import materialize
from stormkin.side_tables import SideTable


def dbscan(
    matrix: DataFrame, radius: float = DEFAULT_RADIUS, min_neighbors: int = 3
) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996), returning each airport's ``neighbors``, ``kind`` and ``cluster_label``.

    Airports with at least ``min_neighbors`` neighbours are *core*. Each connected component of
    core airports forms a cluster, labelled by its smallest core code. A *border* airport takes
    the label of its nearest core neighbour, and the rest are *noise*.
    """
    links = materialize(get_radius_links(matrix, radius))
    degrees = SideTable.of(
        links.groupBy("airport").agg(count("neighbor").alias("neighbors"))
    )
    is_core = col("neighbors") >= min_neighbors
    neighbor_pairs = links.filter("airport < neighbor").selectExpr(
        "airport AS airport_a", "neighbor AS airport_b"
    )
    components = connected_components(
        filter_pairs_among(neighbor_pairs, degrees.for_join().filter(is_core))
    )
    core_labels = SideTable.of(
        degrees.rows.filter(is_core)
        .join(components.withColumnRenamed("node", "airport"), "airport", "left")
        .select("airport", coalesce("label", "airport").alias("cluster_label"))
    )
    border_labels = (
        links.join(degrees.for_join().filter(~is_core), "airport", "left_semi")
        .join(
            core_labels.for_join().withColumnRenamed("airport", "neighbor"), "neighbor"
        )
        .groupBy("airport")
        .agg(
            min_by("cluster_label", struct("distance", "neighbor")).alias(
                "cluster_label"
            )
        )
    )
    is_labelled = col("cluster_label").isNotNull()
    kind = when(is_core, "core").when(is_labelled, "border").otherwise("noise")
    labelled = degrees.rows.join(
        core_labels.rows.unionByName(border_labels), "airport", "left"
    )
    return labelled.select("airport", "neighbors", kind.alias("kind"), "cluster_label")
