"""Strict parsers for dirty text. Malformed values become null instead of raising an error."""

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

_DECIMAL = r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
_FIELD = r'(?:"[^"]*+")*+[^,]*+'
_NON_SEPARATORS = r'"[^"]*+"?|[^,"]++'

# Inside a quoted field, commas are literal and a quote is escaped by doubling it.
CSV_DIALECT = {"quote": '"', "escape": '"'}


def strict_int(text: Column) -> Column:
    """Parse a 32-bit integer consisting of an optional sign and ASCII digits, with no whitespace."""
    # The cast enforces this format but trims whitespace, so checking both ends avoids a regex.
    # Signs and digits sort between "+" and ":".
    has_valid_start = text.between("+", ":")
    ends_with_digit = lit(string.digits).contains(substring(text, -1, 1))
    return when(has_valid_start & ends_with_digit, text.try_cast("int"))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number, allowing an exponent and surrounding whitespace."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & is_finite(number), number)


def is_flag_set(text: Column) -> Column:
    """Check whether the text is a number equal to 1, such as ``1.00``. Never returns null."""
    # Most flags are unset, and looking for the digit is far cheaper than parsing them.
    return when(text.contains("1"), finite_number(text)).eqNullSafe(1.0)


def _as_single_row_generator(fields: Column) -> Column:
    """Wrap ``fields`` in a single-row generator so that predicate pushdown does not inline it in every filter."""
    return explode(array(fields))


def split_raw_fields(line: Column) -> Column:
    """Return a generator expression that splits a CSV record into an array of fields, preserving quotes."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return _as_single_row_generator(
        when(line.contains('"'), quoted_fields).otherwise(split(line, ","))
    )


def split_raw_fields_at(line: Column, positions: Collection[int]) -> Column:
    """Like :func:`split_raw_fields`, but extract only ``positions``, in record order; missing fields are empty."""
    patterns = (
        f"({_FIELD})" if index in positions else _FIELD
        for index in range(max(positions) + 1)
    )
    # Records never span lines, so newlines can safely delimit the fields extracted in a single regex pass.
    replacement = "\n".join(f"${group + 1}" for group in range(len(positions)))
    return _as_single_row_generator(
        split(
            regexp_replace(line, r"(?s)\A" + ",?+".join(patterns) + ".*+", replacement),
            "\n",
        )
    )


def field_text(fields: Column, index: int) -> Column:
    """Return the unquoted field at ``index``, or null if the index is out of range."""
    field = get(fields, index)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)


def field_count(line: Column) -> Column:
    """Count the fields in a CSV record; a blank line counts as one field."""
    return length(regexp_replace(line, _NON_SEPARATORS, "")) + 1
