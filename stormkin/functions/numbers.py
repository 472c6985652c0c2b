"""Rounding rules that make sums and ties independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, when

from stormkin.kernels.measures import TRUNCATION_EPSILON

MILLION = 1_000_000


def truncate_squared_diff(squared_diff: Column) -> Column:
    """Truncate a squared difference to an integer, giving one hour's contribution to a distance."""
    return floor(squared_diff + TRUNCATION_EPSILON)


def to_millionths(distance: Column) -> Column:
    """Round a distance to a fixed-point integer with six decimal places, so that equal sums tie exactly."""
    return (distance * MILLION + 0.5).cast("bigint")


def zero_if_within(value: Column, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with zero to remove rounding error."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return coalesce(value, lit(0))
