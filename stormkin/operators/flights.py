"""Flight record cleaning and conversion to per-airport observations.

A *flights* table has the date parts, ``origin``, ``dest``, the scheduled HHMM times and
``weather_delay``, all as strings. Codes are never trimmed or case-folded, and a null code is treated
as an empty string. Cancelled, diverted and duplicate flights are all included.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    posexplode,
    struct,
    when,
)

from stormkin.functions.calendar import hour_from_hhmm
from stormkin.functions.numbers import zero_if_null
from stormkin.functions.parsing import finite_number, strict_int
from stormkin.schemas import DATE_COLUMNS

ROUTE_COLUMNS = ("origin", "dest")

# A flight is valid only if all of these are integers. An invalid arrival time drops only the arrival.
REQUIRED_INTEGERS = (*DATE_COLUMNS, "crs_dep_time")
TYPED_FIELDS = (
    *DATE_COLUMNS,
    *ROUTE_COLUMNS,
    "crs_dep_time",
    "crs_arr_time",
    "weather_delay",
)


def is_header() -> Column:
    """Return a predicate matching header rows, which can appear anywhere in a file."""
    return lower("origin").eqNullSafe("origin") | lower("dest").eqNullSafe("dest")


def drop_headers(flights: DataFrame) -> DataFrame:
    """Drop header rows and fill null codes with empty strings, without validating dates or times."""
    return flights.filter(~is_header()).fillna("", ROUTE_COLUMNS)


def explode_airport_codes(flights: DataFrame) -> DataFrame:
    """Explode each non-header row into two, with the origin and the destination as ``airport``."""
    endpoints = drop_headers(flights).select(
        "*", posexplode(array(*ROUTE_COLUMNS)).alias("end", "airport")
    )
    return endpoints.withColumn("is_origin", col("end") == 0).drop("end")


def distinct_airports(flights: DataFrame) -> DataFrame:
    """Return the distinct origin and destination codes, including those of invalid flights."""
    return explode_airport_codes(flights).select("airport").distinct()


def cast_flight_fields(flights: DataFrame) -> DataFrame:
    """Cast dates, times and the delay to numeric types. Unparseable values become null."""
    casts = {
        name: strict_int(col(name)) for name in (*REQUIRED_INTEGERS, "crs_arr_time")
    }
    casts["weather_delay"] = finite_number(col("weather_delay"))
    return flights.withColumns(casts).fillna("", ROUTE_COLUMNS)


def first_invalid_field() -> Column:
    """Return the name of a typed flight's first null required field, or null if the flight is valid."""
    return coalesce(*[when(col(name).isNull(), name) for name in REQUIRED_INTEGERS])


def filter_valid_flights(flights: DataFrame) -> DataFrame:
    """Keep only valid typed flights. This also drops headers, as their dates are not numeric."""
    return flights.filter(first_invalid_field().isNull())


def fill_missing_delay(flights: DataFrame) -> DataFrame:
    """Fill null delays in typed flights with 0, so they count toward the means."""
    return flights.withColumn("weather_delay", zero_if_null("weather_delay"))


def explode_flight_endpoints(flights: DataFrame) -> DataFrame:
    """Explode each typed flight into a ``dep`` and an ``arr`` row with ``airport``, ``hhmm`` and ``delay``.

    Both endpoints get the flight's full delay and its date, even for overnight flights. ``hhmm`` and
    ``flight_hour`` are null if the flight or the endpoint's time is invalid.
    """
    is_valid = first_invalid_field().isNull()
    endpoints = [
        struct(
            lit(side).alias("side"),
            col(airport_column).alias("airport"),
            when(is_valid, col(f"crs_{side}_time")).alias("hhmm"),
        )
        for side, airport_column in zip(("dep", "arr"), ROUTE_COLUMNS)
    ]
    return (
        fill_missing_delay(flights)
        .withColumnRenamed("weather_delay", "delay")
        .select("*", inline(array(*endpoints)))
        .withColumn("flight_hour", hour_from_hhmm(col("hhmm")))
    )


def get_endpoints_with_hour(flights: DataFrame) -> DataFrame:
    """Explode typed flights into endpoints and keep those with a non-null hour."""
    return explode_flight_endpoints(flights).filter(col("hhmm").isNotNull())


def endpoint_observations(flights: DataFrame) -> DataFrame:
    """Return the *observations*: each valid flight's departure, plus its arrival if that time parses."""
    return get_endpoints_with_hour(cast_flight_fields(flights))


def route_counts(flights: DataFrame) -> DataFrame:
    """Compute ``flight_count`` per ``origin`` and ``dest`` over all non-header rows."""
    return (
        drop_headers(flights)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("flight_count"))
    )
