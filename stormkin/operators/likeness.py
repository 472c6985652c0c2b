"""Alternative similarity measures, and a breakdown of each distance by hour."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from stormkin.functions.calendar import epoch_hour
from stormkin.functions.numbers import (
    zero_if_null,
    truncate_squared_diff,
    zero_if_within,
)
from stormkin.kernels import measures
from stormkin.operators.distances import to_airport_pairs
from stormkin.operators.matrix import canonicalize_pairs
from stormkin.operators.ranking import top_overall, top_per_group
from stormkin.operators.series import to_points, drop_zeros, filter_by_airports
from stormkin.operators.spread import explode_buckets, hash_bucket
from stormkin.operators.tiles import compare_between, compare_within
from stormkin.schemas import HOUR_COLUMNS, PAIR_COLUMNS
from stormkin.scratch import materialize
from stormkin.side_tables import SideTable, airport_set, side_table

HOURS_PER_DAY = 24

_MOMENTS = {
    "xy": measures.products,
    "x": measures.left_sum,
    "y": measures.right_sum,
    "xx": measures.left_squares,
    "yy": measures.right_squares,
}


def compute_correlations(series: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute the pairwise Pearson ``correlation`` of the given airports over all hours of the series.

    Correlation compares two series regardless of the magnitude of their delays. It is undefined
    for airports with a constant series, so they are excluded.
    """
    series = materialize(series)
    num_hours = series.select(*HOUR_COLUMNS).distinct().count()
    points = to_points(filter_by_airports(series, airport_set(airports)))
    # Subtract the minimum from each series with no missing hours. This preserves correlations, zeroes
    # out constant series, and avoids precision loss when the variation is small relative to the mean.
    offsets = points.groupBy("entity").agg(
        when(count("*") == num_hours, F.min("value")).otherwise(0.0).alias("level")
    )
    shifted = points.join(side_table(offsets), "entity").select(
        "entity", "hour", (col("value") - col("level")).alias("value")
    )
    moments = to_airport_pairs(compare_within(drop_zeros(shifted), _MOMENTS))

    def co_moment(left: str, right: str) -> Column:
        return col(left + right) - col(left) * col(right) / num_hours

    correlation = co_moment("x", "y") / (
        sqrt(co_moment("x", "x")) * sqrt(co_moment("y", "y"))
    )
    clamped = greatest(lit(-1.0), least(lit(1.0), correlation))
    return moments.select(
        *PAIR_COLUMNS, zero_if_within(clamped, 1e-9).alias("correlation")
    )


def shared_hours_distances(series: DataFrame) -> DataFrame:
    """Compute the root mean square difference over the hours in which both airports have a row.

    An hour without flights says nothing about the weather, so it is treated as missing rather than 0.
    """
    metrics = {
        "shared_hours": measures.shared_hours,
        "both_delayed": measures.both_positive,
        "squares": measures.shared_squared_gaps,
    }
    sums = to_airport_pairs(compare_within(to_points(series), metrics))
    return sums.filter(col("shared_hours") > 0).select(
        *PAIR_COLUMNS,
        col("shared_hours").cast("bigint"),
        col("both_delayed").cast("bigint"),
        sqrt(col("squares") / col("shared_hours")).alias("rms_distance"),
    )


def lagged_distances(series: DataFrame, max_lag: int = 3) -> DataFrame:
    """Return the minimum distance and its lag, in hours, for each pair of airports with delays.

    A positive ``best_lag`` means that ``airport_b`` lags ``airport_a``. Ties go to the lag
    nearest 0, then the negative one. Only rows with a valid date and an hour from 0 to 23 are used.
    """
    points = series.select(
        col("airport").alias("entity"),
        epoch_hour().alias("hour"),
        col("mean_delay").alias("value"),
    )
    leading = (
        drop_zeros(points).dropna().withColumn("lag", explode_buckets(max_lag + 1))
    )
    lagging = leading.withColumn("hour", col("hour") - col("lag"))
    sums = to_airport_pairs(
        compare_between(leading, lagging, {"terms": measures.whole_terms}, ["lag"])
    )

    # Only non-negative lags are computed: b leading a by k hours is the same as a leading b by -k.
    lag = when(col("airport_a") < col("airport_b"), col("lag")).otherwise(-col("lag"))
    signed_lags = canonicalize_pairs(sums.withColumn("lag", lag))

    def terms_at(shift: int) -> Column:
        return F.max(when(col("lag") == shift, col("terms")))

    candidates = [
        struct(terms_at(shift).alias("terms"), lit(abs(shift)), lit(shift).alias("lag"))
        for shift in range(-max_lag, max_lag + 1)
    ]
    best_lags = signed_lags.groupBy(*PAIR_COLUMNS).agg(
        array_min(array(*candidates)).alias("best"), terms_at(0).alias("unshifted")
    )
    return best_lags.select(
        *PAIR_COLUMNS,
        col("best.lag").alias("best_lag"),
        sqrt("best.terms").alias("distance"),
        sqrt("unshifted").alias("unshifted_distance"),
    )


def warped_profile_distances(series: DataFrame, band: int = 2) -> DataFrame:
    """Compare daily profiles by dynamic time warping, allowing shifts of up to ``band`` hours.

    An airport's daily profile is its mean stored value for each hour 0 to 23, or 0 if there is none.
    """
    hour = col("flight_hour")
    hourly_means = [
        zero_if_null(avg(when(hour == h, col("mean_delay"))))
        for h in range(HOURS_PER_DAY)
    ]
    points = (
        series.filter(hour.between(0, HOURS_PER_DAY - 1))
        .groupBy(col("airport").alias("entity"))
        .agg(array(*hourly_means).alias("day"))
        .select("entity", posexplode("day").alias("hour", "value"))
    )
    metrics = {
        "warped_distance": partial(measures.warped_gaps, band=band),
        "plain_distance": partial(measures.warped_gaps, band=0),
    }
    sums = to_airport_pairs(compare_within(points, metrics, additive=False))
    return sums.withColumns({name: sqrt(name) for name in metrics})


def most_similar_pairs(series: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` pairs with the lowest normalized squared distance (``unlikeness``).

    A pair's squared distance is divided by the sum of its airports' squared norms, i.e. their squared
    distances to an all-zero series. This prevents two airports with few delays from ranking as
    similar. Airports with a zero norm are excluded.
    """
    delay = col("mean_delay")
    delayed = materialize(series.filter(delay != 0))
    nonzero_airports = airport_set(
        delayed.filter(truncate_squared_diff(delay * delay) > 0)
    )
    metrics = {"terms": measures.whole_terms, "sizes": measures.whole_sizes}
    sums = to_airport_pairs(
        compare_within(
            to_points(filter_by_airports(delayed, nonzero_airports)), metrics
        )
    )
    scored = sums.select(
        *PAIR_COLUMNS,
        sqrt("terms").alias("distance"),
        (col("terms") / col("sizes")).alias("unlikeness"),
    )
    return top_overall(scored, ["unlikeness", *PAIR_COLUMNS], top_n).select(
        "place", *scored.columns
    )


def top_contributing_hours(terms: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` hours contributing most to each pair's squared distance, with their ``share`` of it.

    Pair order is not normalized, duplicate rows are summed, and ties go to the earlier hour.
    """
    by_hour = terms.filter(col("sq_diff") > 0).groupBy(*PAIR_COLUMNS, *HOUR_COLUMNS)
    hourly_terms = materialize(by_hour.agg(F.sum("sq_diff").alias("hour_term")))
    # The smallest of the ``top_n`` bucket maxima is a lower bound on the top terms, so smaller ones can be pruned.
    term = col("hour_term")
    bucket = hash_bucket(top_n, *HOUR_COLUMNS)
    bucket_maxima = array(
        *[
            F.max(when(bucket == bucket_id, term).otherwise(0.0))
            for bucket_id in range(top_n)
        ]
    )
    aggregates = (F.sum(term).alias("total"), array_min(bucket_maxima).alias("bar"))
    totals = SideTable.of(hourly_terms.groupBy(*PAIR_COLUMNS).agg(*aggregates))
    if totals.is_broadcast:
        hourly_terms = (
            hourly_terms.join(totals.for_join(), list(PAIR_COLUMNS))
            .filter(term >= col("bar"))
            .select(*hourly_terms.columns)
        )
    top_hours = top_per_group(
        hourly_terms, PAIR_COLUMNS, [term.desc(), *HOUR_COLUMNS], top_n
    ).join(totals.for_join(), list(PAIR_COLUMNS))
    return top_hours.select(
        *PAIR_COLUMNS,
        "place",
        *HOUR_COLUMNS,
        term,
        (term / col("total")).alias("share"),
    )
