"""Test whether weather delays at similar airports help forecast an airport's next-hour delay."""

import math

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lead,
    lit,
    sqrt,
    when,
)

from stormkin.functions.numbers import zero_if_null
from stormkin.operators.matrix import (
    filter_pairs_among,
    symmetrize_matrix,
    filter_within_radius,
)
from stormkin.operators.spread import explode_buckets, hash_bucket
from stormkin.schemas import DATE_COLUMNS, DEFAULT_RADIUS, HOUR_COLUMNS, SERIES_KEY
from stormkin.scratch import materialize, materialize_with_metrics
from stormkin.session import get_parallelism
from stormkin.side_tables import airport_set, side_table

_TARGETS_PER_BLOCK = 512
_FEATURE_COLUMNS = ("own", "around")

# A feature that is constant (relative to its mean) or collinear with the other feature, within
# these tolerances, contributes only rounding noise, and the fit is not unique.
_ZERO_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-12


def build_forecast_examples(
    series: DataFrame, matrix: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Build an example for each row that has a ``target`` delay in the next hour of the same date.

    ``own`` is the row's delay and ``around`` is the mean over its neighbours' rows for that hour.
    """
    airports = airport_set(series)
    num_blocks = max(1, math.ceil(airports.count / _TARGETS_PER_BLOCK))
    block = hash_bucket(num_blocks, "airport").alias("block")
    edges = symmetrize_matrix(
        filter_within_radius(filter_pairs_among(matrix, airports.for_join()), radius)
    )
    edges = side_table(edges.select("neighbor", block, col("airport").alias("reached")))

    day_window = Window.partitionBy(*DATE_COLUMNS, "airport").orderBy("flight_hour")
    hour = col("flight_hour").cast("bigint")
    target = when(
        lead(hour).over(day_window) == hour + 1, lead("mean_delay").over(day_window)
    )
    own_delay = col("mean_delay").alias("own")
    examples = series.select(
        *SERIES_KEY, block, own_delay, target.alias("target")
    ).dropna()
    neighbor_delays = series.withColumnRenamed("airport", "neighbor").withColumn(
        "block", explode_buckets(num_blocks)
    )

    # Partition by hour and block of target airports, so the join's fan-out to neighbours is
    # aggregated locally and a skewed hour is split across the blocks.
    return (
        examples.unionByName(neighbor_delays, allowMissingColumns=True)
        .repartition(get_parallelism(series.sparkSession), *HOUR_COLUMNS, "block")
        .join(edges, ["neighbor", "block"], "left")
        .groupBy(
            *HOUR_COLUMNS, "block", coalesce("airport", "reached").alias("airport")
        )
        .agg(
            F.max("own").alias("own"),
            zero_if_null(avg("mean_delay")).alias("around"),
            F.max("target").alias("target"),
        )
        .dropna(subset=["target"])
        .drop("block")
    )


def _solve_least_squares(moments: Row) -> list[float | None]:
    """Return the intercept and weights from means and covariances, or all ``None`` if the fit is not unique."""
    if moments["rows"] > len(_FEATURE_COLUMNS):
        *feature_means, target_mean = moments["means"]
        covariances = np.array(moments["covariances"])
        feature_cov = covariances[:, :-1]
        target_cov = covariances[:, -1]
        variances = feature_cov.diagonal()
        all_features_vary = (
            variances > _ZERO_VARIANCE_TOLERANCE * np.square(feature_means)
        ).all()
        if (
            all_features_vary
            and np.linalg.det(feature_cov) > _COLLINEARITY_TOLERANCE * variances.prod()
        ):
            weights = np.linalg.solve(feature_cov, target_cov)
            return [float(target_mean - weights @ feature_means), *weights.tolist()]
    return [None] * (len(_FEATURE_COLUMNS) + 1)


def fit_neighbor_forecast(
    series: DataFrame, matrix: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Fit next-hour delay by least squares on the earlier years and evaluate on the latest year.

    Returns one row. The weights and ``test_rmse`` are null if the fit is not unique. Solving from
    the examples' moments detects that case, whereas MLlib would silently pick one of the solutions.
    """
    examples = build_forecast_examples(materialize(series), matrix, radius)
    examples, metrics = materialize_with_metrics(
        examples.select("flight_year", *_FEATURE_COLUMNS, "target"),
        latest=F.max("flight_year"),
    )
    is_test = col("flight_year") == lit(metrics["latest"])
    columns = (*_FEATURE_COLUMNS, "target")
    covariances = [
        array(*[covar_pop(feature, other) for other in columns])
        for feature in _FEATURE_COLUMNS
    ]
    moments = (
        examples.filter(~is_test)
        .agg(
            count("*").alias("rows"),
            array(*map(avg, columns)).alias("means"),
            array(*covariances).alias("covariances"),
        )
        .first()
    )

    intercept, own_weight, neighbor_weight = (
        lit(value).cast("double") for value in _solve_least_squares(moments)
    )
    error = (
        intercept
        + own_weight * col("own")
        + neighbor_weight * col("around")
        - col("target")
    )
    return examples.filter(is_test).agg(
        lit(moments["rows"]).cast("bigint").alias("train_rows"),
        count("*").alias("test_rows"),
        intercept.alias("intercept"),
        own_weight.alias("own_weight"),
        neighbor_weight.alias("neighbor_weight"),
        sqrt(avg(error * error)).alias("test_rmse"),
    )
