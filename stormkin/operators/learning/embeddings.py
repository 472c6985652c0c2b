"""Low-dimensional airport embeddings: principal components (PCA) and multidimensional scaling (MDS)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, lit, posexplode, sqrt, var_pop

from stormkin.functions.numbers import zero_if_null
from stormkin.kernels import measures
from stormkin.operators.distances import to_airport_pairs
from stormkin.operators.learning.eigen import leading_eigenpairs
from stormkin.operators.matrix import (
    join_airport_attributes,
    matrix_airports,
    symmetrize_matrix,
)
from stormkin.operators.series import get_airport_points
from stormkin.operators.tiles import compare_within
from stormkin.scratch import materialize
from stormkin.side_tables import SideTable, airport_set

_MIN_VARIANCE_RATIO = 1e-9


def principal_components(
    series: DataFrame, airports: DataFrame, num_components: int = 3
) -> DataFrame:
    """Score each airport on the leading principal components of the delay series.

    Every hour is centred on its mean over the airports. Returns ``airport``, ``component_no``,
    ``explained_share`` and ``score``, omitting components with negligible explained variance. The
    series are read once to compute the airports' inner products, so the cost of an iteration does
    not depend on the length of the history.
    """
    selected_airports = airport_set(airports)
    points = materialize(get_airport_points(series, selected_airports))
    squared_norm = zero_if_null(F.sum(col("value") * col("value")))
    pairs = to_airport_pairs(compare_within(points, {"weight": measures.products}))
    diagonal = points.groupBy(col("entity").alias("airport")).agg(
        squared_norm.alias("weight")
    )
    entries = symmetrize_matrix(pairs.filter(col("weight") != 0)).unionByName(
        diagonal.withColumn("neighbor", col("airport"))
    )
    eigenpairs = leading_eigenpairs(
        selected_airports, materialize(entries), num_components, 1e-5, centred=True
    )

    # Sum of squared deviations per hour: within the stored values, plus between them and the implicit zeros.
    stored_count = count("*")
    sum_squares = stored_count * (
        var_pop("value")
        + F.pow(avg("value"), 2) * (1 - stored_count / max(selected_airports.count, 1))
    )
    hourly_sum_squares = (
        points.dropna().groupBy("hour").agg(sum_squares.alias("spread"))
    )
    variance = hourly_sum_squares.agg(F.sum("spread")).first()[0]
    eigenvalues = [
        value
        for value in eigenpairs.values
        if variance and value >= _MIN_VARIANCE_RATIO * variance
    ]

    components = posexplode(lit(eigenvalues).cast("array<double>")).alias(
        "index", "value"
    )
    return eigenpairs.vectors.select("airport", "vector", components).select(
        "airport",
        (col("index") + 1).alias("component_no"),
        (col("value") / (variance or 1.0)).alias("explained_share"),
        (get("vector", "index") * sqrt("value")).alias("score"),
    )


def similarity_map(matrix: DataFrame) -> DataFrame:
    """Embed the airports in 2D, as ``map_x`` and ``map_y``, approximately preserving their distances.

    Uses classical MDS (Torgerson, 1952), treating missing pairs as 0. Projection shrinks distances,
    so the embedding is then rescaled by the least-squares factor for the stored pairs. ``stress``
    is the square root of the ratio of their summed squared errors to their summed squared distances.
    """
    matrix = materialize(matrix)
    airports = SideTable.of(matrix_airports(matrix))
    distance = col("distance")
    entries = symmetrize_matrix(matrix).withColumn("weight", -0.5 * distance * distance)
    eigenpairs = leading_eigenpairs(airports, entries, 2, 1e-3, centred=True)
    axis_scales = [math.sqrt(max(value, 0.0)) for value in eigenpairs.values] + [
        0.0,
        0.0,
    ]
    embedding = eigenpairs.vectors.select(
        "airport",
        (zero_if_null(get("vector", 0)) * axis_scales[0]).alias("x"),
        (zero_if_null(get("vector", 1)) * axis_scales[1]).alias("y"),
    )

    dx = col("x_a") - col("x_b")
    dy = col("y_a") - col("y_b")
    map_distance = sqrt(dx * dx + dy * dy)
    # Aggregate the errors directly to avoid catastrophic cancellation when the fit is nearly perfect.
    error = map_distance - distance
    products = (
        map_distance * map_distance,
        map_distance * error,
        error * error,
        distance * distance,
    )
    embedded_pairs = join_airport_attributes(
        matrix, airports.bounding(embedding, numbers=2)
    )
    map_sq_sum, cross_sum, error_sq_sum, distance_sq_sum = embedded_pairs.agg(
        *[zero_if_null(F.sum(product)) for product in products]
    ).first()
    correction = cross_sum / map_sq_sum if map_sq_sum else 0.0
    scale_factor = 1 - correction
    stress = (
        math.sqrt(max(0.0, error_sq_sum - correction * cross_sum) / distance_sq_sum)
        if distance_sq_sum
        else 0.0
    )
    return embedding.select(
        "airport",
        (col("x") * scale_factor).alias("map_x"),
        (col("y") * scale_factor).alias("map_y"),
        lit(stress).alias("stress"),
    )
