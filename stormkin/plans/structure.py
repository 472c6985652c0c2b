"""Clustering and embedding queries on the supplied distance matrix that do not use medoids."""

from pyspark.sql import DataFrame, SparkSession

from stormkin.operators.clustering import density, linkage
from stormkin.operators.learning import embeddings, spectral
from stormkin.plans.inputs import SUPPLIED_MATRIX_SQL, load_supplied_matrix


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign airports to clusters or noise with DBSCAN, based on the neighbor radius."""
    return density.dbscan(load_supplied_matrix(spark, data_dir))


DENSITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {SUPPLIED_MATRIX_SQL},
degrees AS (
    SELECT airport, count(*) FILTER (distance <= 5000) AS neighbors FROM both_ways GROUP BY airport),
cores AS (SELECT airport FROM degrees WHERE neighbors >= 3),
to_cores AS (FROM both_ways WHERE distance <= 5000 AND neighbor IN (FROM cores)),
reachable AS (
    SELECT airport AS source, airport FROM cores
    UNION
    SELECT source, neighbor FROM reachable JOIN to_cores USING (airport)),
core_labels AS (SELECT airport, min(source) AS own_label FROM reachable GROUP BY airport),
near_labels AS (
    SELECT c.airport, first(own_label ORDER BY distance, neighbor) AS near_label
    FROM to_cores c JOIN core_labels ON core_labels.airport = neighbor GROUP BY c.airport)
SELECT airport, neighbors,
       CASE WHEN own_label IS NOT NULL THEN 'core'
            WHEN near_label IS NOT NULL THEN 'border' ELSE 'noise' END AS kind,
       coalesce(own_label, near_label) AS cluster_label
FROM degrees LEFT JOIN core_labels USING (airport) LEFT JOIN near_labels USING (airport)"""


def single_linkage_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the single-linkage hierarchy, which can be cut at any radius."""
    return linkage.single_linkage_tree(load_supplied_matrix(spark, data_dir))


def average_linkage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run agglomerative clustering until no two clusters have an average distance within the radius."""
    return linkage.average_linkage(load_supplied_matrix(spark, data_dir))


def spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run spectral clustering, which can find elongated or non-convex clusters that k-medoids splits."""
    return spectral.spectral_clusters(load_supplied_matrix(spark, data_dir))


def airport_similarity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for plotting that approximately preserves the stored distances."""
    return embeddings.similarity_map(load_supplied_matrix(spark, data_dir))
