"""Explicit schemas and keys for every table that is read or written. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

PRICE = DecimalType(18, 4)
MONEY = DecimalType(38, 4)
# Enough precision for the ratio of any two prices, so bad data can't cause an overflow when writing results.
PERCENT = DecimalType(26, 4)
INDEX_VALUE = DecimalType(28, 6)

ITEM_KEY = ("sku_id", "category_id")
FACT_KEY = ("date", *ITEM_KEY)
LEVEL_KEY = ("date", "dimension", "dimension_id")
SERIES_KEY = ("dimension", "dimension_id", "index_type")

# Helper column marking rows already in suitably sized partitions, so they are grouped and written without a shuffle.
LOT = "_lot"


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``columns``."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


QUOTE_SCHEMA = build_schema(
    product_id=LONG,
    category_id=LONG,
    name=TEXT,
    price=DOUBLE,
    change_date=TEXT,
    sales=LONG,
)
VALID_QUOTE_SCHEMA = build_schema(
    file_key=TEXT,
    product_id=LONG,
    category_id=LONG,
    date=DATE,
    price=DOUBLE,
    sales=LONG,
)
REJECTED_LINE_SCHEMA = build_schema(
    file_key=TEXT, line_no=LONG, reason=TEXT, line_text=TEXT
)
LINE_COUNT_COLUMNS = (
    "line_count",
    "empty_lines",
    "accepted_lines",
    "rejected_lines",
    "accepted_sales",
)
LEDGER_SCHEMA = build_schema(
    file_key=TEXT,
    **dict.fromkeys(LINE_COUNT_COLUMNS, LONG),
    first_date=DATE,
    last_date=DATE,
)
FACT_SCHEMA = build_schema(
    date=DATE, sku_id=LONG, category_id=LONG, price=PRICE, sales=LONG
)
PRODUCT_SCHEMA = build_schema(
    sku_id=LONG, name=TEXT, category_id=LONG, category_name=TEXT
)
LEVEL_SCHEMA = build_schema(date=DATE, dimension=TEXT, dimension_id=TEXT)
RESULT_SCHEMA = build_schema(
    LEVEL_SCHEMA,
    index_type=TEXT,
    index_value=INDEX_VALUE,
    yoy_pct=PERCENT,
    mom_pct=PERCENT,
)
EXPORT_SCHEMA = build_schema(LEVEL_SCHEMA, yoy_pct=PERCENT)
CHART_SCHEMA = build_schema(series=TEXT, bucket=DATE, yoy_pct=DOUBLE)
CORRECTION_SCHEMA = build_schema(
    FACT_SCHEMA, correction_id=LONG, issued_at=TIMESTAMP, change_kind=TEXT
)

INPUT_SCHEMAS = {
    "price_quotes": build_schema(QUOTE_SCHEMA, landed_at=TIMESTAMP),
    "landed_lines": build_schema(file_key=TEXT, line_no=LONG, line_text=TEXT),
    "stored_facts": FACT_SCHEMA,
    "stored_results": build_schema(
        LEVEL_SCHEMA,
        index_type=TEXT,
        index_value=DecimalType(18, 6),
        yoy_pct=DecimalType(18, 4),
        mom_pct=DecimalType(18, 4),
    ),
    "stored_products": build_schema(
        PRODUCT_SCHEMA, insert_no=LONG, inserted_at=TIMESTAMP
    ),
    "fact_corrections": CORRECTION_SCHEMA,
    "product_catalog": build_schema(
        product_id=LONG,
        category_id=LONG,
        name=TEXT,
        brand=TEXT,
        pack_grams=INT,
        start_price=DOUBLE,
        base_sales=LONG,
        replaces_id=LONG,
    ),
    "category_tree": build_schema(
        category_id=LONG,
        parent_id=LONG,
        category_name=TEXT,
        tracked=BOOLEAN,
        basket_weight=DOUBLE,
    ),
    "category_rates": build_schema(category_id=LONG, date=DATE, rate=DOUBLE),
    "shop_quotes": build_schema(
        quote_id=LONG,
        shop_id=LONG,
        product_id=LONG,
        category_id=LONG,
        date=DATE,
        price=DOUBLE,
        sales=LONG,
    ),
    "quote_reviews": build_schema(quote_id=LONG, verdict=TEXT),
}
