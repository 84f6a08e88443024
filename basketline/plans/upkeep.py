"""Jobs that maintain and query the stored facts, product dimension and results."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from basketline.functions.dates import DateSpan
from basketline.operators import cleaning, products
from basketline.operators.grouping import repartition_by_month_bucket
from basketline.plans import common
from basketline.schemas import (
    BOOLEAN,
    CORRECTION_SCHEMA,
    FACT_SCHEMA,
    FACT_KEY,
    LONG,
    build_schema,
)
from basketline.sources.inputs import read_table
from basketline.sources.tables import Table
from basketline.sources.warehouse import (
    FACTS,
    PRODUCTS,
    RESULTS,
    Warehouse,
    query_temp_views,
)
from basketline.streaming.replay import split_by_time
from basketline.workflows import upkeep
from basketline.workflows.increments import IncrementalFactTable

FIRST_QUARTER_2025 = (dt.date(2025, 1, 1), dt.date(2025, 3, 31))

MONTHLY_SALES_BY_CATEGORY = """
WITH sku_months AS (
    SELECT trunc(date, 'month') AS month_start, sku_id, sum(sales) AS units, sum(price * sales) AS revenue
    FROM fact_price_daily
    GROUP BY month_start, sku_id
)
SELECT month_start, category_name, count(*) AS sku_count, sum(units) AS units, sum(revenue) AS revenue
FROM sku_months LEFT JOIN dim_product USING (sku_id)
GROUP BY month_start, category_name
"""


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from valid quotes, write it sorted by SKU and read it back."""
    table = Warehouse.temporary(spark).products
    quotes = common.read_valid_quotes(spark, data_dir)
    table.replace(
        products.derive_products(quotes.withColumnRenamed("product_id", "sku_id"))
    )
    return table.read()


def latest_product_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each SKU from the product dimension's insert history."""
    return products.get_current_products(read_table(spark, data_dir, "stored_products"))


def upsert_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fact table's SKUs into a copy of the stored product dimension."""
    table = Warehouse.temporary(spark).products
    table.replace(latest_product_row(spark, data_dir))
    return upkeep.upsert_products(
        table, products.derive_products(common.read_facts(spark, data_dir))
    )


def category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 dimension with the validity period of each SKU's category assignments."""
    return products.build_category_history(common.read_facts(spark, data_dir))


def merge_late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a fact table incrementally, merging late-arriving quotes into existing dates."""
    fact_table = IncrementalFactTable(spark, Warehouse.temporary(spark).facts.path)
    for batch_id, batch in enumerate(
        split_by_time(common.read_quotes(spark, data_dir), "landed_at")
    ):
        fact_table.absorb(cleaning.filter_valid_quotes(batch), batch_id)
    return fact_table.read()


def apply_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed of upserts and deletes into a copy of the fact table."""
    warehouse = Warehouse.temporary(spark)
    warehouse.facts.replace(common.read_facts(spark, data_dir))
    fact_table = replace(
        warehouse.facts, schema=build_schema(FACT_SCHEMA, corrected=BOOLEAN)
    )
    quarantine_table = Table(
        spark,
        f"{warehouse.root}/unusable_corrections",
        CORRECTION_SCHEMA,
        ("correction_id",),
    )
    upkeep.merge_corrections(
        fact_table, read_table(spark, data_dir, "fact_corrections"), quarantine_table
    )
    return fact_table.read().fillna({"corrected": False})


def compact_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored facts to one row per key, recording how many rows were merged into each."""
    fact_table = replace(
        Warehouse.temporary(spark).facts,
        schema=build_schema(FACT_SCHEMA, merged_rows=LONG),
    )
    fact_table.replace(
        cleaning.compact_facts(
            repartition_by_month_bucket(common.read_facts(spark, data_dir), FACT_KEY)
        )
    )
    return fact_table.read()


def backfill_index_months(
    spark: SparkSession, data_dir: str, span: DateSpan = FIRST_QUARTER_2025
) -> DataFrame:
    """Backfill ``span`` in a copy of the result table, running twice to simulate a job retry."""
    result_table = Warehouse.temporary(spark).results
    result_table.replace(common.read_results(spark, data_dir))
    for _ in range(2):
        upkeep.backfill(result_table, common.read_facts(spark, data_dir), span)
    return common.cast_decimals_to_double(result_table.read())


def query_stored_tables(
    spark: SparkSession,
    data_dir: str,
    text: str = MONTHLY_SALES_BY_CATEGORY,
    **params: object,
) -> DataFrame:
    """Run a SQL query on the stored tables. Defaults to monthly units and revenue by current category name."""
    tables = {
        FACTS: common.read_facts(spark, data_dir),
        PRODUCTS: latest_product_row(spark, data_dir),
        RESULTS: common.read_results(spark, data_dir),
    }
    return query_temp_views(spark, tables, text, params)
