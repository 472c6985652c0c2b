"""Operators for the hourly series: one mean weather delay per date, hour and airport.

The series is sparse. When airports are compared, a missing row is treated as a delay of 0.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    hour,
    sqrt,
    unix_date,
    when,
)

from stormkin.functions.numbers import zero_if_null
from stormkin.functions.parsing import is_finite, is_flag_set
from stormkin.operators.flights import (
    explode_flight_endpoints,
    is_header,
    cast_flight_fields,
)
from stormkin.operators.grids import fill_grid
from stormkin.operators.ranking import last_per_key
from stormkin.schemas import DATE_COLUMNS, HOUR_COLUMNS, SERIES_KEY
from stormkin.scratch import materialize_with_metrics
from stormkin.side_tables import SideTable, airport_set, side_table


def hourly_totals(observations: DataFrame) -> DataFrame:
    """Aggregate ``observations`` and ``total_delay`` per hour and airport. Unlike means, totals are additive."""
    return observations.groupBy(*SERIES_KEY).agg(
        count("*").alias("observations"), F.sum("delay").alias("total_delay")
    )


def means_of(totals: DataFrame) -> DataFrame:
    """Replace ``total_delay`` with ``mean_delay`` in the hourly totals."""
    mean_delay = col("total_delay") / col("observations")
    return totals.withColumn("mean_delay", mean_delay).drop("total_delay")


def hourly_mean(observations: DataFrame) -> DataFrame:
    """Compute the mean delay per hour and airport across departures and arrivals, keeping zero means."""
    return means_of(hourly_totals(observations)).drop("observations")


class FlightTotals(NamedTuple):
    """Distinct ``airports``, materialized hourly ``totals``, and the number of ``delayed`` groups."""

    airports: DataFrame
    totals: DataFrame
    delayed: int


def compute_flight_totals(flights: DataFrame) -> FlightTotals:
    """Compute the airport list and the hourly totals in a single scan of the flights.

    Endpoints with a null hour still count towards the airport list, so they form one extra group per airport.
    """
    has_hour = col("flight_hour").isNotNull()
    endpoints = explode_flight_endpoints(cast_flight_fields(flights))
    endpoints = endpoints.withColumns(
        {name: when(has_hour, col(name)) for name in DATE_COLUMNS}
    )
    totals, metrics = materialize_with_metrics(
        endpoints.groupBy(*SERIES_KEY).agg(
            count("*").alias("observations"),
            F.sum("delay").alias("total_delay"),
            bool_or(~is_header()).alias("listed"),
        ),
        delayed=count_if(col("total_delay") != 0),
    )
    airports = totals.filter("listed").select("airport").distinct()
    return FlightTotals(
        airports, totals.filter(has_hour).drop("listed"), metrics["delayed"]
    )


def get_latest_series(df: DataFrame) -> DataFrame:
    """Deduplicate by hour and airport, keeping the latest row by ``line_no``."""
    return last_per_key(df, SERIES_KEY).drop("line_no")


def series_order() -> list[Column]:
    """Return the sort order for series files."""
    return [
        asc("flight_year"),
        asc("flight_month"),
        desc("flight_day"),
        asc("airport"),
        desc("flight_hour"),
    ]


def align_series(series: DataFrame, airports: DataFrame) -> DataFrame:
    """Densify the series to one row per airport for each of its hours, filling gaps with 0.

    ``observed`` distinguishes stored values from filled ones. Rows for airports not in ``airports``
    are dropped, but their hours remain in the grid.
    """
    grid = fill_grid(
        series,
        series.select(*HOUR_COLUMNS).distinct(),
        airport_set(airports),
        "mean_delay",
    )
    return grid.select(
        *SERIES_KEY,
        zero_if_null("mean_delay").alias("mean_delay"),
        col("mean_delay").isNotNull().alias("observed"),
    )


def flown_hourly_mean(observations: DataFrame) -> DataFrame:
    """Compute the hourly mean delay both with and without cancelled flights and diverted arrivals."""
    is_diverted_arrival = (col("side") == "arr") & is_flag_set(col("diverted"))
    is_flown = ~(is_flag_set(col("cancelled")) | is_diverted_arrival)
    with_flown_delay = observations.withColumn(
        "flown_delay", when(is_flown, col("delay"))
    )
    return with_flown_delay.groupBy(*SERIES_KEY).agg(
        count("*").alias("observations"),
        avg("delay").alias("mean_delay"),
        count("flown_delay").alias("flown"),
        avg("flown_delay").alias("flown_mean_delay"),
    )


def to_points(series: DataFrame, *scope: str) -> DataFrame:
    """Convert a series to the generic points schema used for pairwise comparison."""
    return series.select(
        *scope,
        col("airport").alias("entity"),
        concat_ws(",", *HOUR_COLUMNS).alias("hour"),
        col("mean_delay").alias("value"),
    )


def drop_zeros(points: DataFrame) -> DataFrame:
    """Drop zero-valued points, which are equivalent to missing points."""
    return points.filter(col("value") != 0)


def l2_normalize(points: DataFrame, keys: Sequence[str] = ("entity",)) -> DataFrame:
    """Scale the non-zero points of each ``keys`` group to unit L2 norm. Scans the input twice."""
    norm = sqrt(F.sum(col("value") * col("value")))
    group_norms = side_table(points.groupBy(*keys).agg(norm.alias("length")))
    normalized = points.join(group_norms, list(keys)).withColumn(
        "value", col("value") / col("length")
    )
    return normalized.drop("length")


def collapse_zeros(points: DataFrame) -> DataFrame:
    """Replace each entity's zeros with one null-hour placeholder, so the entity is still compared."""
    return points.withColumn("hour", when(col("value") != 0, col("hour"))).distinct()


def filter_by_airports(series: DataFrame, airports: SideTable) -> DataFrame:
    """Keep the rows whose airport is in ``airports``."""
    return series.join(airports.for_join(), "airport", "left_semi")


def get_airport_points(series: DataFrame, airports: SideTable) -> DataFrame:
    """Return points for exactly the given airports, with placeholders to include those without delays."""
    placeholders = airports.rows.select(col("airport").alias("entity"))
    nonzero_points = drop_zeros(to_points(filter_by_airports(series, airports)))
    return nonzero_points.unionByName(placeholders, allowMissingColumns=True)


def events_to_points(
    events: DataFrame, entity_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Aggregate timestamped events into points: the mean value per entity and clock hour.

    Events with a null entity or timestamp are dropped; null or non-finite values are treated as 0.
    """
    value = col(value_col).cast("double")
    timestamp = col(time_col)
    return collapse_zeros(
        events.dropna(subset=[entity_col, time_col])
        .groupBy(
            col(entity_col).alias("entity"),
            (
                unix_date(timestamp.cast("date")).cast("bigint") * 24 + hour(timestamp)
            ).alias("hour"),
        )
        .agg(avg(when(is_finite(value), value).otherwise(0.0)).alias("value"))
    )
