"""Helpers for building small test DataFrames and collecting results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType
from pyspark.sql.pandas.types import to_arrow_schema

from basketline import schemas

day = dt.date.fromisoformat

_PARSERS_BY_TYPE = {
    DateType: day,
    TimestampNTZType: dt.datetime.fromisoformat,
    DecimalType: Decimal,
}


def make_arrow_table(schema, rows) -> pa.Table:
    """Build an Arrow table from tuples, parsing dates, timestamps and decimals from strings or numbers."""

    def parse_value(value, field):
        parser = _PARSERS_BY_TYPE.get(type(field.dataType))
        return parser(str(value)) if parser and value is not None else value

    records = [
        {f.name: parse_value(value, f) for value, f in zip(row, schema, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = schemas.INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def facts(spark, *rows):
    """Build a facts DataFrame from (date, sku_id, category_id, price, sales) tuples."""
    return make_df(spark, schemas.FACT_SCHEMA, rows)


def quotes(spark, *rows):
    """Rows of (product_id, category_id, name, price, change_date, sales)."""
    return make_df(spark, schemas.QUOTE_SCHEMA, rows)


def results(spark, *rows, index_type="fisher_yoy"):
    """Rows of (date, dimension, dimension_id, yoy_pct)."""
    return make_df(
        spark,
        schemas.RESULT_SCHEMA,
        [(*key, index_type, 100 + pct, pct, 0) for *key, pct in rows],
    )


def make_catalog_df(spark, *products):
    """Build a product catalog DataFrame from dicts. Omitted columns default to null."""
    columns = schemas.INPUT_SCHEMAS["product_catalog"].names
    return make_df(
        spark,
        "product_catalog",
        [[product.get(column) for column in columns] for product in products],
    )


def make_archive_rows(files):
    return [
        (key, line_number, line)
        for key, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]


def plain(df, *columns):
    """Collect rows as sorted tuples, with dates as strings and decimals and floats as floats rounded to 6 places."""

    def normalize_value(value):
        if isinstance(value, dt.date):
            return str(value)
        return round(float(value), 6) if isinstance(value, (Decimal, float)) else value

    rows = df.select(*columns or df.columns).collect()
    return sorted(
        (tuple(map(normalize_value, row)) for row in rows),
        key=lambda row: [(v is None, v) for v in row],
    )
