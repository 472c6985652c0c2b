"""Reader for raw on-time files: quoted CSV parsed by field position. Missing fields are read as empty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stormkin.functions.parsing import field_text, split_raw_fields_at

# Zero-based positions of the on-time record fields used by the jobs.
FIELD_POSITIONS = {
    "flight_year": 0,
    "flight_month": 2,
    "flight_day": 3,
    "origin": 14,
    "dest": 23,
    "crs_dep_time": 29,
    "crs_arr_time": 40,
    "cancelled": 47,
    "diverted": 49,
    "weather_delay": 57,
}
MIN_FIELD_COUNT = max(FIELD_POSITIONS.values()) + 1


def split_flight_lines(lines: DataFrame) -> DataFrame:
    """Extract the flight fields from ``line_text`` as string columns, without copying unused fields."""
    split_df = lines.select(
        "*",
        split_raw_fields_at(col("line_text"), FIELD_POSITIONS.values()).alias("fields"),
    )
    field_cols = [
        field_text(col("fields"), index).alias(name)
        for index, name in enumerate(FIELD_POSITIONS)
    ]
    return split_df.select(*lines.columns, *field_cols)


def read_flights(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the raw files under ``paths`` as one row per line, including headers and malformed lines.

    Uses the text reader because Spark's CSV reader skips blank lines, which represent the empty airport code.
    """
    lines = spark.read.text(paths, recursiveFileLookup=True).toDF("line_text")
    return split_flight_lines(lines).drop("line_text")
