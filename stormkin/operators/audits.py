"""Data quality audits for input that the jobs would silently drop, default or misread."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    sha2,
    translate,
    trim,
    unhex,
    when,
)

from stormkin.functions.parsing import field_count
from stormkin.functions.records import (
    first_validation_error,
    split_records,
    parse_typed_fields,
)
from stormkin.operators.flights import (
    explode_airport_codes,
    first_invalid_field,
    is_header,
    cast_flight_fields,
)
from stormkin.operators.matrix import normalize_pair_order
from stormkin.schemas import PAIR_COLUMNS, STAGE_SCHEMAS
from stormkin.scratch import materialize_with_count
from stormkin.sources.flight_files import MIN_FIELD_COUNT, split_flight_lines

_LINE_CLASSES = ("headers", "dropped", "departure_only", "complete")
_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def audit_flight_files(lines: DataFrame) -> DataFrame:
    """Count the lines per ``file_name`` that the series drops, uses for departure only or defaults to zero delay.

    Each line is classified as ``headers``, ``dropped``, ``departure_only`` or ``complete``. To count
    duplicates, lines are shuffled as SHA-256 digests rather than as full text.
    """
    line_class = (
        when(is_header(), "headers")
        .when(first_invalid_field().isNotNull(), "dropped")
        .when(col("crs_arr_time").isNull(), "departure_only")
        .otherwise("complete")
    )
    distinct_lines = cast_flight_fields(split_flight_lines(lines)).groupBy(
        "file_name",
        unhex(sha2("line_text", 256)).alias("digest"),
        line_class.alias("class"),
        (field_count(col("line_text")) < MIN_FIELD_COUNT).alias("is_short"),
        col("weather_delay").isNull().alias("lacks_delay"),
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_used = col("class").isin("departure_only", "complete")
    return (
        distinct_lines.count()
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("line_count"),
            *[
                count_lines_where(col("class") == name).alias(name)
                for name in _LINE_CLASSES
            ],
            count_lines_where(col("is_short")).alias("short_lines"),
            F.sum(col("count") - 1).alias("repeated_lines"),
            count_lines_where(is_used & col("lacks_delay")).alias("defaulted_delays"),
        )
    )


def validate_stage_lines(lines: DataFrame) -> DataFrame:
    """Split ``line_text``, validate it against its ``stage_name`` schema and add the first error as ``problem``.

    ``problem`` is null for valid lines. Duplicate keys, self-pairs and invalid calendar dates are not flagged.
    """
    max_fields = max(len(schema) for schema in STAGE_SCHEMAS.values())
    error = when(~col("stage_name").isin(*STAGE_SCHEMAS), "unknown_stage")
    for stage, schema in STAGE_SCHEMAS.items():
        error = error.when(
            col("stage_name") == stage,
            first_validation_error(parse_typed_fields(schema)),
        )
    return split_records(lines, "line_text", max_fields).withColumn("problem", error)


def get_valid_stage_records(validated_lines: DataFrame, stage: str) -> DataFrame:
    """Return the valid lines of one stage as typed records with their ``line_no``."""
    valid_rows = validated_lines.filter(
        (col("stage_name") == stage) & col("problem").isNull()
    )
    fields = parse_typed_fields(STAGE_SCHEMAS[stage])
    return valid_rows.select(
        "line_no", *[value.alias(name) for name, value in fields.items()]
    )


def audit_matrix(matrix: DataFrame) -> DataFrame:
    """Report per-airport completeness and consistency metrics for a supplied distance matrix."""
    is_self_pair = col("airport_a") == col("airport_b")
    pairs = (
        normalize_pair_order(
            matrix.withColumn("is_reversed", col("airport_a") > col("airport_b"))
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count("*").alias("rows"),
            count_if("is_reversed").alias("reversed"),
            (F.min("distance") != F.max("distance")).alias("conflicts"),
        )
    )
    pairs_by_airport = pairs.withColumn(
        "airport", explode(array_distinct(array(*PAIR_COLUMNS)))
    )
    audit, num_airports = materialize_with_count(
        pairs_by_airport.groupBy("airport").agg(
            F.sum(when(is_self_pair, col("rows")).otherwise(0)).alias("self_rows"),
            count_if(~is_self_pair).alias("partners"),
            F.sum("reversed").alias("reversed_rows"),
            count_if(~is_self_pair & (col("rows") > 1)).alias("repeated_partners"),
            count_if(~is_self_pair & col("conflicts")).alias("conflicting_partners"),
        )
    )
    missing_partners = (num_airports - 1 - col("partners")).alias("missing_partners")
    return audit.select(*audit.columns[:3], missing_partners, *audit.columns[3:])


def find_unknown_codes(flights: DataFrame, airport_directory: DataFrame) -> DataFrame:
    """Return airport codes used in flights but missing from the directory, with a suggested correction.

    ``suggestion`` is the trimmed, ASCII-uppercased code if the directory contains it, otherwise null.
    """
    usage_counts = (
        explode_airport_codes(flights)
        .groupBy("airport")
        .agg(
            count_if("is_origin").alias("as_origin"),
            count_if(~col("is_origin")).alias("as_dest"),
        )
    )
    normalized_code = translate(trim("airport"), _LOWER_CASE, _LOWER_CASE.upper())
    known_codes = airport_directory.select(col("airport").alias("suggestion"))
    unknown_codes = usage_counts.join(airport_directory, "airport", "left_anti")
    return unknown_codes.join(known_codes, normalized_code == col("suggestion"), "left")
