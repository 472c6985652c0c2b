"""Column groups, schemas and settings shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Time is stored as four unvalidated integers, not a timestamp, so hour 24 and 31 February are preserved.
MONTH_COLUMNS = ("flight_year", "flight_month")
DATE_COLUMNS = (*MONTH_COLUMNS, "flight_day")
HOUR_COLUMNS = (*DATE_COLUMNS, "flight_hour")
SERIES_KEY = (*HOUR_COLUMNS, "airport")
PAIR_COLUMNS = ("airport_a", "airport_b")

# Maximum distance (inclusive) at which two airports are neighbors.
DEFAULT_RADIUS = 5000.0

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DAY, CLOCK = DateType(), TimestampNTZType()

HOUR_TYPES = dict.fromkeys(HOUR_COLUMNS, INT)
PAIR_TYPES = dict.fromkeys(PAIR_COLUMNS, TEXT)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema from column names and types, in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SERIES_SCHEMA = build_schema(**HOUR_TYPES, airport=TEXT, mean_delay=DOUBLE)
TERMS_SCHEMA = build_schema(**HOUR_TYPES, **PAIR_TYPES, sq_diff=DOUBLE)
MATRIX_SCHEMA = build_schema(**PAIR_TYPES, distance=DOUBLE)
STAGE_SCHEMAS = {
    "series": SERIES_SCHEMA,
    "terms": TERMS_SCHEMA,
    "matrix": MATRIX_SCHEMA,
}

# Numbered rows may have duplicate keys; the row with the highest ``line_no`` takes precedence.
NUMBERED_SERIES_SCHEMA = build_schema(
    line_no=LONG, **HOUR_TYPES, airport=TEXT, mean_delay=DOUBLE
)
NUMBERED_MATRIX_SCHEMA = build_schema(line_no=LONG, **PAIR_TYPES, distance=DOUBLE)
NUMBERED_AIRPORTS_SCHEMA = build_schema(line_no=LONG, airport=TEXT)
FLIGHT_RECORDS_SCHEMA = build_schema(
    record_id=LONG,
    **dict.fromkeys(DATE_COLUMNS, TEXT),
    carrier=TEXT,
    flight_num=TEXT,
    origin=TEXT,
    dest=TEXT,
    crs_dep_time=TEXT,
    crs_arr_time=TEXT,
    cancelled=TEXT,
    diverted=TEXT,
    weather_delay=TEXT,
    received_at=CLOCK,
)

# Schemas of the Parquet tables read by the built-in queries.
INPUT_TABLE_SCHEMAS = {
    "flight_lines": build_schema(line_no=LONG, file_name=TEXT, line_text=TEXT),
    "flights": FLIGHT_RECORDS_SCHEMA,
    "hourly_delays": NUMBERED_SERIES_SCHEMA,
    "airport_list": NUMBERED_AIRPORTS_SCHEMA,
    "delay_terms": TERMS_SCHEMA,
    "delay_distances": NUMBERED_MATRIX_SCHEMA,
    "stage_lines": build_schema(line_no=LONG, stage_name=TEXT, line_text=TEXT),
    "airports_to_cluster": NUMBERED_AIRPORTS_SCHEMA,
    "initial_medoids": NUMBERED_AIRPORTS_SCHEMA,
    "cluster_lines": build_schema(line_no=LONG, line_text=TEXT),
    "airports_to_classify": NUMBERED_AIRPORTS_SCHEMA,
    "airport_directory": build_schema(airport=TEXT, city_name=TEXT, state_code=TEXT),
}
