"""Distance matrix computation from hourly series.

A pair's *term* for an hour is the squared difference of its two delays. Its *distance* is the
square root of the sum of its terms, each truncated to an integer first. Two airports that are
never delayed have no terms and therefore no distance.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    try_element_at,
)

from stormkin.functions.numbers import (
    zero_if_null,
    truncate_squared_diff,
    zero_if_within,
)
from stormkin.kernels import measures
from stormkin.kernels.measures import Measure
from stormkin.operators.matrix import normalize_pair_order
from stormkin.operators.series import (
    FlightTotals,
    compute_flight_totals,
    to_points,
    collapse_zeros,
    get_airport_points,
    means_of,
    filter_by_airports,
)
from stormkin.operators.spread import explode_buckets, hash_bucket
from stormkin.operators.tiles import SizeEstimate, compare_between, compare_within
from stormkin.schemas import HOUR_COLUMNS, PAIR_COLUMNS
from stormkin.scratch import materialize
from stormkin.session import get_parallelism
from stormkin.side_tables import airport_set

_PARTNERS_PER_BLOCK = 32
_TERM_MEASURES = {"terms": measures.whole_terms}


def to_airport_pairs(pairs: DataFrame) -> DataFrame:
    """Rename the entity columns of a pairwise comparison to the matrix's pair columns."""
    return pairs.withColumnsRenamed(dict(zip(("entity_a", "entity_b"), PAIR_COLUMNS)))


def compute_pair_terms(series: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute ``sq_diff`` per hour and pair of the given airports, unless both delays are 0.

    Use this only when the individual terms are needed; :func:`series_to_matrix` avoids building
    them. The join starts from the non-zero values, so pairs of two zeros are never generated.
    Each value is joined to the airports in small blocks, which distributes even a single hour's
    terms across all tasks.
    """
    airport_table = airport_set(airports)
    num_blocks = max(1, math.ceil(airport_table.count / _PARTNERS_PER_BLOCK))
    block = hash_bucket(num_blocks, "airport").alias("block")
    delayed = materialize(
        filter_by_airports(series, airport_table).filter(col("mean_delay") != 0)
    )
    partners = airport_table.bounding(
        airport_table.rows.select(block, col("airport").alias("partner")), numbers=1
    )
    partner_delays = delayed.groupBy(*HOUR_COLUMNS, block).agg(
        map_from_entries(collect_list(struct("airport", "mean_delay"))).alias("delays")
    )
    pairs = (
        delayed.withColumn("block", explode_buckets(num_blocks))
        .repartition(get_parallelism(series.sparkSession), *HOUR_COLUMNS, "block")
        .join(partner_delays, [*HOUR_COLUMNS, "block"], "left")
        .join(partners, "block")
        .withColumn("partner_delay", try_element_at("delays", col("partner")))
    )
    # A pair of delayed airports appears twice; deduplicate by keeping the row with the smaller code first.
    unique_pairs = pairs.filter(
        (col("airport") < col("partner")) | col("partner_delay").isNull()
    )
    diff = col("mean_delay") - zero_if_null("partner_delay")
    return unique_pairs.select(
        *HOUR_COLUMNS,
        least("airport", "partner").alias("airport_a"),
        greatest("airport", "partner").alias("airport_b"),
        (diff * diff).alias("sq_diff"),
    )


def sum_pair_terms(terms: DataFrame) -> DataFrame:
    """Aggregate ``term_count``, ``squared_sum`` and ``distance`` per pair, without normalizing pair order."""
    sums = terms.groupBy(*PAIR_COLUMNS).agg(
        count("*").alias("term_count"),
        F.sum(truncate_squared_diff(col("sq_diff"))).alias("squared_sum"),
    )
    return sums.withColumn("distance", sqrt("squared_sum"))


def distance_matrix(terms: DataFrame, truncate: bool = True) -> DataFrame:
    """Compute each pair's distance from its terms. ``truncate=False`` gives the exact Euclidean distance."""
    if truncate:
        return sum_pair_terms(terms).select(*PAIR_COLUMNS, "distance")
    return terms.groupBy(*PAIR_COLUMNS).agg(sqrt(F.sum("sq_diff")).alias("distance"))


def compute_truncation_loss(terms: DataFrame) -> DataFrame:
    """Return each pair's ``distance``, ``exact_distance`` and relative truncation error (``lost_share``).

    Truncation is negligible for large delays, but can reduce a small distance to 0.
    """
    distances = terms.groupBy(*PAIR_COLUMNS).agg(
        sqrt(F.sum(truncate_squared_diff(col("sq_diff")))).alias("distance"),
        sqrt(F.sum("sq_diff")).alias("exact_distance"),
    )
    relative_error = zero_if_null(1 - try_divide("distance", "exact_distance"))
    return distances.withColumn("lost_share", zero_if_within(relative_error, 1e-9))


def _points_to_matrix(
    points: DataFrame, exact: bool, size_estimate: SizeEstimate | None = None
) -> DataFrame:
    measures_by_name = {"distance": measures.whole_terms}
    if exact:
        measures_by_name["exact_distance"] = measures.squared_gaps
    sums = to_airport_pairs(
        compare_within(points, measures_by_name, extent=size_estimate)
    )
    return sums.withColumns({name: sqrt(name) for name in measures_by_name})


def series_to_matrix(
    series: DataFrame, airports: DataFrame, exact: bool = False
) -> DataFrame:
    """Compute the distance matrix for the given airports without building the individual terms.

    ``exact`` adds ``exact_distance``, the Euclidean distance without truncation.
    """
    return _points_to_matrix(get_airport_points(series, airport_set(airports)), exact)


def totals_to_matrix(flight_totals: FlightTotals, exact: bool = False) -> DataFrame:
    """Like :func:`series_to_matrix`, but writes nothing, as the totals are already materialized and counted."""
    airport_table = airport_set(flight_totals.airports)
    points = get_airport_points(means_of(flight_totals.totals), airport_table)
    return _points_to_matrix(
        points,
        exact,
        SizeEstimate(flight_totals.delayed + airport_table.count, airport_table.count),
    )


def flights_to_matrix(flights: DataFrame, exact: bool = False) -> DataFrame:
    """Compute the distance matrix for all airports in ``flights``, scanning the input once."""
    return totals_to_matrix(compute_flight_totals(flights), exact)


def compute_matrices_by_scope(series: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute one matrix per ``scope`` group, such as a month, over the airports present in that group."""
    sums = compare_within(
        collapse_zeros(to_points(series, *scope)), _TERM_MEASURES, scope
    )
    return to_airport_pairs(sums).select(
        *scope, *PAIR_COLUMNS, sqrt("terms").alias("distance")
    )


def compare_new_entities(
    new_points: DataFrame,
    known_points: DataFrame,
    measures_by_name: Mapping[str, Measure],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the measures and ``both_new`` for each pair with a new entity, skipping pairs of known entities."""
    new_pairs = compare_within(new_points, measures_by_name, scope).withColumn(
        "both_new", lit(True)
    )
    cross_pairs = compare_between(
        new_points, known_points, measures_by_name, scope
    ).withColumn("both_new", lit(False))
    return normalize_pair_order(to_airport_pairs(new_pairs.unionByName(cross_pairs)))


def compute_new_airport_distances(series: DataFrame, known: DataFrame) -> DataFrame:
    """Compute the incremental matrix rows for airports in ``series`` that are not in ``known``."""
    series = materialize(series)
    known_airports = airport_set(known)
    new_airports = airport_set(
        series.join(known_airports.for_join(), "airport", "left_anti")
    )
    sums = compare_new_entities(
        get_airport_points(series, new_airports),
        get_airport_points(series, known_airports),
        _TERM_MEASURES,
    )
    return sums.select(*PAIR_COLUMNS, sqrt("terms").alias("distance"), "both_new")
