"""Shared fixtures for the local Spark session and the input tables."""

from functools import partial

import pytest

from stormkin.sources.tables import literal_table
from tests.awkward import make_edge_case_rows, write_tables
from tests.support import data_dir, build_local_session


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture
def table(spark):
    """Build a small DataFrame from a schema and rows."""
    return partial(literal_table, spark)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request, tmp_path_factory):
    """Return a folder of all input tables: the smallest sample dataset or synthetic edge-case data."""
    if request.param == "sample":
        return data_dir("sf0.001")
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Return a folder with an empty version of every input table."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in make_edge_case_rows(0)}
    )
