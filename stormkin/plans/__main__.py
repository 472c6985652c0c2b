"""Command-line entry point: ``python -m stormkin.plans QUERY TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from stormkin.plans import (
    classification,
    distances,
    flights,
    learning,
    medoids,
    neighbors,
    quality,
    structure,
    weather,
)
from stormkin.session import build_session, enable_progress_logging
from stormkin.sources.paths import SharedPath
from stormkin.sources.tables import write_table

_MODULES = (
    quality,
    flights,
    distances,
    neighbors,
    medoids,
    structure,
    classification,
    learning,
    weather,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a query, writing its result to ``output/result`` as Parquet and any artifacts to ``output/files``."""
    SharedPath(spark, output).require_unused()
    query = QUERIES[name]
    writes_files = "output" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, f"{output}/files")
        if writes_files
        else query(spark, data_dir)
    )
    return write_table(result, f"{output}/result")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, exiting with a non-zero status if it fails."""
    query_help = [
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    ]
    parser = argparse.ArgumentParser(
        prog="stormkin-query",
        description="Run a ready-made query over a folder of Parquet tables.",
        epilog="\n".join(["queries:", *query_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="folder to write, which must not exist")
    args = parser.parse_args(argv)
    enable_progress_logging()
    spark = build_session(f"stormkin {args.query}")
    run_query(spark, args.query, args.tables, args.output)


if __name__ == "__main__":
    main()
