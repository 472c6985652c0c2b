"""Shared test helpers for locating sample tables, querying them with SQL and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from stormkin.session import build_session
from stormkin.sources.store import Store


def build_local_session() -> SparkSession:
    spark_conf = {
        # Allow one retry per task, since tasks can also be retried on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("stormkin tests", spark_conf)


@contextmanager
def stopping(before_commit: bool) -> Iterator[None]:
    """Expect the block to be stopped by a made-up crash just before or after a store commits."""
    original_commit = Store.commit

    def failing_commit(store: Store, *args: int) -> None:
        if not before_commit:
            original_commit(store, *args)
        raise OSError("made-up crash")

    with mock.patch.object(Store, "commit", failing_commit), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


def data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, query)[1]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, comparing floats with ``rel_tol=1e-9``."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns, f"{df.columns} are not {columns}"
    assert_rows_equal(df, expected)
