"""Test every built-in query on edge-case tables, against reference SQL where available, and on empty tables."""

from __future__ import annotations

import importlib

import pyarrow.parquet as pq
import pytest

from basketline import limits
from basketline.plans import cli
from tests.comparison import assert_matches_sql


def get_reference_sql(query):
    """Return the query's reference SQL from its sibling ``_sql`` module, or None if it is not defined."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES = {
    name: (query, get_reference_sql(query))
    for name, query in cli.discover_queries().items()
}
SLOW_PLAN_OPERATORS = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables(spark, odd_dir, capsys, name):
    query, reference_sql = QUERIES[name]
    result = query(spark, odd_dir)
    result.explain()
    plan = capsys.readouterr().out
    assert not [node for node in SLOW_PLAN_OPERATORS if node in plan]
    row_count = (
        assert_matches_sql(result, reference_sql, odd_dir)
        if reference_sql
        else result.toArrow().num_rows
    )
    assert row_count > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    query, _ = QUERIES[name]
    rows = query(spark, empty_dir).collect()
    if name == "reset_and_rebuild":
        assert [row[1:] for row in rows] == [(0, 0)] * 3
    else:
        assert rows == []


@pytest.mark.parametrize(
    "name",
    [
        "apply_fact_corrections",
        "approx_inflation_quantiles",
        "core_inflation",
        "expand_calendar",
        "match_year_ago",
        "price_outliers",
        "quarantine_csv_lines",
        "scan_quotes_csv",
        "screened_yoy",
    ],
)
def test_query_with_broadcast_disabled_and_skew_handling_forced(
    spark, configure, odd_dir, name
):
    configure(
        {
            limits.BROADCAST_BYTES: 0,
            limits.ROWS_PER_TASK: 2,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    query, reference_sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_dir), reference_sql, odd_dir)


@pytest.mark.parametrize(
    "name", ["clean_quotes", "index_components", "scan_quotes_csv", "yoy_index"]
)
def test_query_without_ansi_mode_or_adaptive_execution(spark, configure, odd_dir, name):
    configure({"spark.sql.ansi.enabled": False, "spark.sql.adaptive.enabled": False})
    query, reference_sql = QUERIES[name]
    assert_matches_sql(query(spark, odd_dir), reference_sql, odd_dir)


def test_order_series_returns_sorted_rows(spark, odd_dir):
    rows = QUERIES["order_series"][0](spark, odd_dir).collect()
    keys = [(row.dimension, row.dimension_id, row.index_type, row.date) for row in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize(
    ("name", "order"),
    [("chart_series", ["series", "bucket"]), ("product_dimension", ["sku_id"])],
)
def test_output_files_are_globally_sorted(spark, configure, odd_dir, name, order):
    configure({"spark.sql.adaptive.enabled": False})
    files = sorted(QUERIES[name][0](spark, odd_dir).inputFiles())
    keys = [
        tuple(row.values())
        for file in files
        for row in pq.read_table(file, columns=order).to_pylist()
    ]
    assert len(files) > 1 and keys == sorted(keys)


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    cli.main([])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    cli.main(["jevons_mean", "--data", odd_dir, "--out", f"{tmp_path}/result"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), QUERIES["jevons_mean"][1], odd_dir
    )
