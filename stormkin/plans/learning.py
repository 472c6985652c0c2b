"""Queries that fit models to the delay series."""

from pyspark.sql import DataFrame, SparkSession

from stormkin.operators.learning import kmeans
from stormkin.operators.learning.classifier import cross_validate
from stormkin.operators.learning.embeddings import principal_components
from stormkin.operators.learning.forecast import fit_neighbor_forecast
from stormkin.plans.inputs import (
    load_archived_series,
    load_flight_series,
    load_reference_clusters,
    load_supplied_matrix,
)
from stormkin.scratch import new_scratch_path
from stormkin.sources.tables import read_table


def series_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archived series by shape using k-means (k=8), without a distance matrix."""
    airports = read_table(spark, data_dir, "airport_list")
    return kmeans.series_kmeans(load_archived_series(spark, data_dir), airports)


def series_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each airport's delay series onto the top three principal components."""
    airports = read_table(spark, data_dir, "airport_list")
    return principal_components(load_archived_series(spark, data_dir), airports)


def series_cluster_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a reference-cluster classifier on the flight series, returning held-out predictions."""
    output_dir = output or new_scratch_path(spark, "model")
    predictions, model = cross_validate(
        load_flight_series(spark, data_dir), load_reference_clusters(spark, data_dir)
    )
    model.save(output_dir)
    return predictions


def neighbor_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how much similar airports improve next-hour delay forecasts, testing on the latest year."""
    return fit_neighbor_forecast(
        load_archived_series(spark, data_dir), load_supplied_matrix(spark, data_dir)
    )
