"""Load unvalidated lines into typed Parquet tables, quarantining invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, trim, when

from stormkin.operators.audits import validate_stage_lines, get_valid_stage_records
from stormkin.operators.flights import (
    TYPED_FIELDS,
    fill_missing_delay,
    first_invalid_field,
    is_header,
    cast_flight_fields,
)
from stormkin.schemas import STAGE_SCHEMAS
from stormkin.scratch import materialize
from stormkin.sources.flight_files import split_flight_lines
from stormkin.sources.paths import SharedPath
from stormkin.sources.tables import write_table

FLIGHT_COLUMNS = ("line_no", *TYPED_FIELDS)


def load_flights(lines: DataFrame, output: str) -> DataFrame:
    """Write valid raw lines to ``flights`` and all others to ``quarantine``; return the flights.

    Lines are parsed once, and only rejected ones keep their text. Their ``reason`` is ``blank``,
    ``header``, or ``bad_<field>`` for the first field that is not a valid integer.
    """
    SharedPath(lines.sparkSession, output).require_unused()
    reason = (
        when(first_invalid_field().isNull(), None)
        .when(trim("line_text") == "", "blank")
        .when(is_header(), "header")
        .otherwise(concat(lit("bad_"), first_invalid_field()))
    )
    is_rejected = col("reason").isNotNull()
    validated = fill_missing_delay(
        cast_flight_fields(split_flight_lines(lines))
    ).withColumn("reason", reason)
    rejected_text = when(is_rejected, col("line_text")).alias("line_text")
    validated = materialize(
        validated.select(*FLIGHT_COLUMNS, "file_name", "reason", rejected_text)
    )

    rejected = validated.filter(is_rejected).select(
        "file_name", "line_no", "reason", "line_text"
    )
    write_table(rejected, f"{output}/quarantine")
    return write_table(
        validated.filter(~is_rejected).select(*FLIGHT_COLUMNS), f"{output}/flights"
    )


def load_stage_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write valid lines to a table named after their stage; write and return the ``quarantine`` table."""
    SharedPath(lines.sparkSession, output).require_unused()
    is_rejected = col("problem").isNotNull()
    validated = validate_stage_lines(lines).withColumn(
        "line_text", when(is_rejected, col("line_text"))
    )
    validated = materialize(validated)
    for stage in STAGE_SCHEMAS:
        write_table(get_valid_stage_records(validated, stage), f"{output}/{stage}")
    rejected = validated.filter(is_rejected).select(
        "line_no", "stage_name", "problem", "line_text"
    )
    return write_table(rejected, f"{output}/quarantine")
