"""Exhaustive tests for the strict parsers on short strings generated from edge-case characters."""

import csv
import itertools
import math
import re

import pytest
from pyspark.sql.functions import col

from stormkin.functions.parsing import (
    field_text,
    finite_number,
    is_flag_set,
    split_raw_fields,
    split_raw_fields_at,
    strict_int,
)
from stormkin.session import configured
from tests.support import assert_rows_equal

CHARACTERS = "01+-.e :\t\x00\x7fd٣"
TEXTS = [
    "".join(chars)
    for size in range(4)
    for chars in itertools.product(CHARACTERS, repeat=size)
]
TEXTS += [
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "0" * 30 + "7",
    "1e999",
    "NaN",
    "10e-1",
]


def reference_parse_int(text: str) -> int | None:
    if re.fullmatch(r"[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31:
        return int(text)
    return None


def reference_parse_number(text: str) -> float | None:
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    if re.fullmatch(pattern, text) and math.isfinite(float(text)):
        return float(text)
    return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_match_reference_grammar(spark, table, ansi):
    text_col = col("text")
    expected = [
        (
            t,
            reference_parse_int(t),
            reference_parse_number(t),
            reference_parse_number(t) == 1,
        )
        for t in TEXTS
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        texts_df = table("text STRING", zip([*TEXTS, None]))
        parsed_df = texts_df.select(
            text_col,
            strict_int(text_col),
            finite_number(text_col),
            is_flag_set(text_col),
        )
        assert_rows_equal(parsed_df, [*expected, (None, None, None, False)])


def test_field_splitting_matches_csv_module(table):
    raw_fields = ["", "a", " a ", '""', '"a,b"', '""""', '",""x"","', 'a"b', "$1\\"]
    lines = [
        ",".join(fields)
        for size in (1, 2, 3)
        for fields in itertools.product(raw_fields, repeat=size)
    ]
    records = [record or [""] for record in csv.reader(lines)]
    split_df = table("line STRING", zip(lines)).withColumns(
        {
            "all": split_raw_fields(col("line")),
            "some": split_raw_fields_at(col("line"), [0, 2]),
        }
    )
    all_fields, selected_fields = (
        [field_text(col(name), index) for index in range(3)] for name in ("all", "some")
    )
    assert_rows_equal(
        split_df.select("line", *all_fields),
        [(line, *r, None, None)[:4] for line, r in zip(lines, records)],
    )
    padded = ([*record, "", ""] for record in records)
    assert_rows_equal(
        split_df.select("line", *selected_fields[:2]),
        [(line, r[0], r[2]) for line, r in zip(lines, padded)],
    )
