"""Date and time expressions over unvalidated date parts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    try_make_timestamp_ntz,
    unix_date,
    when,
)

from stormkin.schemas import DATE_COLUMNS

FIRST_YEAR = 1900
LAST_YEAR = 2999


def hour_from_hhmm(hhmm: Column) -> Column:
    """Extract the hour from an HHMM time, truncating toward zero. Not validated: 2400 gives hour 24."""
    return (hhmm / 100).cast("int")


def valid_flight_date() -> Column:
    """Return the flight date, or null if it is invalid or its year is out of range."""
    midnight = try_make_timestamp_ntz(*map(col, DATE_COLUMNS), lit(0), lit(0), lit(0))
    return when(
        col("flight_year").between(FIRST_YEAR, LAST_YEAR), midnight.cast("date")
    )


def epoch_hour() -> Column:
    """Convert the flight date and hour to hours since the Unix epoch, or null if either is invalid."""
    hour = col("flight_hour")
    return when(hour.between(0, 23), unix_date(valid_flight_date()) * 24 + hour)


def timestamp_from_hhmm(date: Column, hhmm: Column) -> Column:
    """Build a ``timestamp_ntz`` from a date and HHMM; 2400 is the next midnight and invalid times are null."""
    since_midnight = make_dt_interval(hours=hour_from_hhmm(hhmm), mins=hhmm % 100)
    is_valid_time = hhmm.between(0, 2400) & (hhmm % 100 < 60)
    return when(is_valid_time, date.cast("timestamp_ntz") + since_midnight)
