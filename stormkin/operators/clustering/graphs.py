"""Connected components and minimum spanning forests for edge tables of any size.

Both algorithms first prune edges locally within each partition, which removes most of a dense
graph without a shuffle (Lattanzi et al., 2011). Shuffle steps then reduce the graph until the
algorithm converges or the edge count is small enough to finish in a single task.
"""

import logging
import math
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    when,
    xxhash64,
)

from stormkin.kernels.arrays import map_in_chunks
from stormkin.kernels.graphs import lightest_forest, stars
from stormkin.operators.ranking import top_per_group
from stormkin.operators.spread import hash_bucket, bucket_pair_index
from stormkin.schemas import PAIR_COLUMNS
from stormkin.scratch import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

EDGES_PER_TASK = 500_000
NODE_COLUMNS = ("node_a", "node_b")
EDGE_ORDER = ("distance", *PAIR_COLUMNS)


def _reduce_edges(
    edges: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table], task_edges: int
) -> DataFrame:
    return edges.mapInArrow(
        lambda batches: map_in_chunks(batches, reduce_fn, task_edges), edges.schema
    )


def _star_step(edges: DataFrame) -> DataFrame:
    """Apply a large-star and a small-star step (Kiveris et al., 2014) to edges with ``node_a < node_b``.

    Materialised star graphs compress so well that Spark would treat millions of nodes as a small
    table and broadcast them via the driver in every step. The hints force sort-merge joins instead.
    """
    min_lower_neighbors = edges.groupBy(col("node_b").alias("node_a")).agg(
        F.min("node_a").alias("least")
    )
    large_star_edges = materialize(
        edges.join(min_lower_neighbors.hint("merge"), "node_a", "left")
        .select(coalesce("least", "node_a").alias("node_a"), "node_b")
        .distinct()
    )
    min_neighbors = large_star_edges.groupBy("node_b").agg(
        F.min("node_a").alias("least")
    )
    child_node = when(col("node_a") == col("least"), col("node_b")).otherwise(
        col("node_a")
    )
    return (
        large_star_edges.join(min_neighbors.hint("merge"), "node_b")
        .select("least", child_node)
        .toDF(*NODE_COLUMNS)
        .distinct()
    )


def connected_components(
    edges: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node of a two-column edge table with the smallest node in its component.

    Returns ``label`` and ``node`` for every node except the smallest in each component.
    """
    fingerprint = {"edges": count("*"), "checksum": bit_xor(xxhash64(*NODE_COLUMNS))}
    edges, metrics = materialize_with_metrics(
        _reduce_edges(edges.toDF(*NODE_COLUMNS), stars, task_edges), **fingerprint
    )
    while metrics["edges"] > task_edges:
        log.info("connected components: %d edges are left", metrics["edges"])
        previous_metrics = metrics
        edges, metrics = materialize_with_metrics(_star_step(edges), **fingerprint)
        if metrics == previous_metrics:
            return edges.toDF("label", "node")
    return materialize(_reduce_edges(edges.coalesce(1), stars, task_edges)).toDF(
        "label", "node"
    )


def _reduce_edges_by_tile(
    edges: DataFrame, edge_count: int, task_edges: int
) -> DataFrame:
    """Repartition edges by node bucket pair before pruning, to expose more cycles within each task."""
    num_partitions = math.ceil(edge_count / task_edges)
    num_buckets = math.isqrt(2 * num_partitions) + 1
    tile = bucket_pair_index(
        *(hash_bucket(num_buckets, node_col) for node_col in NODE_COLUMNS)
    )
    return _reduce_edges(
        edges.repartition(num_partitions, tile).sortWithinPartitions(tile),
        lightest_forest,
        task_edges,
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for node_col in NODE_COLUMNS:
        joined = edges.join(labels.toDF("label", node_col), node_col, "left")
        edges = joined.withColumn(node_col, coalesce("label", node_col)).drop("label")
    return edges.filter(col("node_a") != col("node_b"))


def minimum_spanning_forest(
    matrix: DataFrame, task_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the edges of the minimum spanning forest, breaking distance ties by the two airport codes.

    While too many edges remain for one task, each tree selects its minimum-weight edge and the
    connected trees are contracted to one node (Boruvka), which at least halves the node count.
    """
    edges = matrix.withColumns(
        {
            node_col: col(airport_col)
            for node_col, airport_col in zip(NODE_COLUMNS, PAIR_COLUMNS)
        }
    )
    forest_parts = []
    while True:
        edges, edge_count = materialize_with_count(
            _reduce_edges(edges, lightest_forest, task_edges)
        )
        if edge_count > task_edges:
            edges, edge_count = materialize_with_count(
                _reduce_edges_by_tile(edges, edge_count, task_edges)
            )
        log.info("spanning forest: %d edges are left", edge_count)
        if edge_count <= task_edges:
            forest_parts.append(
                _reduce_edges(edges.coalesce(1), lightest_forest, task_edges)
            )
            return reduce(DataFrame.unionByName, forest_parts).select(
                *PAIR_COLUMNS, "distance"
            )
        incident_edges = edges.withColumn("node", explode(array(*NODE_COLUMNS)))
        min_edges = top_per_group(incident_edges, ["node"], EDGE_ORDER, 1).select(
            *edges.columns
        )
        forest_parts.append(materialize(min_edges.distinct()))
        edges = _contract_edges(
            edges,
            connected_components(forest_parts[-1].select(*NODE_COLUMNS), task_edges),
        )
