"""Approximations from fixed-size sketches, for data too large to process exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    posexplode,
    sqrt,
    struct,
    when,
    xxhash64,
)

from stormkin.kernels import measures
from stormkin.operators.distances import to_airport_pairs
from stormkin.operators.series import get_airport_points
from stormkin.operators.spread import explode_buckets
from stormkin.operators.tiles import compare_within
from stormkin.schemas import HOUR_COLUMNS
from stormkin.side_tables import airport_set

# 2^13 HyperLogLog registers count distinct hours with a standard error of about 1.2%.
_HLL_BITS = 13


def build_series_sketches(
    series: DataFrame,
    airports: DataFrame,
    bands: int = 8,
    band_width: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Build a sketch (``summary``) for each given airport: a map of at most ``bands * band_width`` buckets.

    Each hourly value is added, with a random sign, to one random bucket in each band. This sparse
    random projection (Kane and Nelson, 2014) preserves distances with a standard error of about
    ``1 / sqrt(2 * buckets)`` (2.2% by default), regardless of the length of the series.
    """
    hash_value = xxhash64(lit(seed), "band", "hour")
    bucket = col("band") * band_width + pmod(hash_value, lit(band_width))
    signed_value = when(hash_value < 0, -col("value")).otherwise(
        col("value")
    ) / math.sqrt(bands)
    # Casting to single precision also rounds away differences caused by summation order.
    bucket_sums = (
        get_airport_points(series, airport_set(airports))
        .withColumn("band", explode_buckets(bands))
        .groupBy(col("entity").alias("airport"), bucket.cast("int").alias("cell"))
        .agg(F.sum(signed_value).cast("float").alias("value"))
    )
    entry = when(col("value").isNotNull(), struct("cell", "value"))
    return bucket_sums.groupBy("airport").agg(
        map_from_entries(collect_list(entry)).alias("summary")
    )


def estimate_sketch_distances(sketches: DataFrame) -> DataFrame:
    """Estimate the Euclidean ``distance`` of each pair with at least one delayed airport."""
    points = sketches.select(
        col("airport").alias("entity"), explode_outer("summary").alias("hour", "value")
    )
    sums = to_airport_pairs(compare_within(points, {"distance": measures.squared_gaps}))
    return sums.withColumn("distance", sqrt("distance"))


def distance_quantiles(
    matrix: DataFrame,
    percents: Sequence[int] = (1, 5, 10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate ``distance`` percentiles, with a relative rank error of at most ``1 / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    quantiles = matrix.agg(
        count("*").alias("pairs"),
        percentile_approx("distance", fractions, accuracy).alias("distances"),
    )
    return quantiles.select(
        "pairs", posexplode("distances").alias("index", "distance")
    ).select(get(lit(list(percents)), "index").alias("percent"), "pairs", "distance")


def airport_delay_stats(observations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute exact counts, approximate ``active_hours`` and quantiles of positive delays per airport."""
    positive_delay = when(col("delay") > 0, col("delay"))
    hours_sketch = hll_sketch_agg(xxhash64(*HOUR_COLUMNS), _HLL_BITS)
    quantiles = percentile_approx(positive_delay, [0.5, 0.95], accuracy)
    return observations.groupBy("airport").agg(
        count("*").alias("observations"),
        count(positive_delay).alias("delayed"),
        hll_sketch_estimate(hours_sketch).alias("active_hours"),
        quantiles[0].alias("median_delay"),
        quantiles[1].alias("p95_delay"),
    )
