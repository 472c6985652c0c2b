"""Parsing rules for series, term and matrix lines, shared by the readers and the validator."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size, when
from pyspark.sql.types import StructType

from stormkin.functions.parsing import (
    field_text,
    finite_number,
    split_raw_fields,
    strict_int,
)
from stormkin.schemas import DOUBLE, INT

# A mean delay may be negative; a squared difference or a distance may not.
_SIGNED_FIELDS = ("mean_delay",)


def split_records(lines: DataFrame, text_column: str, num_fields: int) -> DataFrame:
    """Add each line's field count as ``fields`` and its first ``num_fields`` fields as ``field_0`` onwards."""
    raw_fields = col("fields")
    field_columns = {
        f"field_{position}": field_text(raw_fields, position)
        for position in range(num_fields)
    }
    return lines.withColumn("fields", split_raw_fields(col(text_column))).withColumns(
        {**field_columns, "fields": size(raw_fields)}
    )


def parse_typed_fields(schema: StructType) -> dict[str, Column]:
    """Parse a split line into the columns of ``schema``; malformed numbers become null."""
    parsers = {INT: strict_int, DOUBLE: finite_number}
    return {
        field.name: parsers.get(field.dataType, lambda text: text)(
            col(f"field_{position}")
        )
        for position, field in enumerate(schema)
    }


def first_validation_error(typed_fields: dict[str, Column]) -> Column:
    """Return the first validation error code for a split line, or null if the line is valid."""
    *keys, value = typed_fields.values()
    return (
        when(col("fields") != len(typed_fields), "field_count")
        .when(reduce(or_, [key.isNull() for key in keys]), "bad_integer")
        .when(value.isNull(), "bad_number")
        .when(
            (value < 0) & lit(list(typed_fields)[-1] not in _SIGNED_FIELDS), "negative"
        )
    )
