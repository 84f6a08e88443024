"""Run a predefined query on a directory of input tables, or list the queries if none is specified."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basketline.plans import (
    daily,
    diagnostics,
    histories,
    learning,
    loading,
    monthly,
    quality,
    reporting,
    scenarios,
    steps,
    streams,
    upkeep,
)
from basketline.session import build_session

_QUERY_MODULES = (
    loading,
    upkeep,
    daily,
    monthly,
    histories,
    diagnostics,
    reporting,
    quality,
    scenarios,
    learning,
    streams,
    steps,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    queries = discover_queries()
    parser = argparse.ArgumentParser(prog="basketline.plans", description=__doc__)
    parser.add_argument("query", nargs="?", choices=queries, metavar="query")
    parser.add_argument("--data", help="folder that holds the input tables")
    parser.add_argument(
        "--out",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    args = parser.parse_args(argv)
    if not args.query:
        for name, query in queries.items():
            print(f"{name}: {query.__doc__}")
        return
    if not args.data:
        parser.error("a query needs --data")
    result = queries[args.query](build_session(), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)
