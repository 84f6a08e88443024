"""Helpers for comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketline.schemas import INPUT_SCHEMAS

# Decimal places of each rounded column. On a rounding tie, values may differ by one unit in the last place.
_DECIMALS_BY_COLUMN = {
    "yoy_pct": 4,
    "mom_pct": 4,
    "revenue_change": 4,
    "price_effect": 4,
    "volume_effect": 4,
    "index_value": 6,
    "contribution": 6,
    "effect": 6,
}
_MAX_ROUNDING_TIE_RATIO = 0.01


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, column types and rows match, ignoring row order, and return the row count."""
    actual, expected = result_df.toArrow(), run_sql(query, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(n, "ascending") for n in exact_cols + float_cols])
        for table in (actual, expected)
    )
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            assert (
                actual.select(exact_cols).to_pylist()
                == expected.select(exact_cols).to_pylist()
            )
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        _assert_close(name, actual[name].to_numpy(), expected[name].to_numpy())
    return actual.num_rows


def _assert_close(col_name: str, actual: np.ndarray, expected: np.ndarray) -> None:
    rounding_tolerance = (
        10.0 ** -_DECIMALS_BY_COLUMN[col_name] if col_name in _DECIMALS_BY_COLUMN else 0
    )
    np.testing.assert_allclose(
        actual, expected, rtol=1e-9, atol=1e-9 + rounding_tolerance, err_msg=col_name
    )
    tie_mask = ~np.isclose(actual, expected, rtol=1e-9, atol=1e-9, equal_nan=True)
    assert tie_mask.sum() <= max(
        2, _MAX_ROUNDING_TIE_RATIO * len(tie_mask)
    ), f"too many values of {col_name} are one unit off"
