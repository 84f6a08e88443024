"""Published labels for products, categories and index series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, when

from basketline.functions.columns import ColumnOrName, as_column

# Values of the result table's dimension, dimension_id and index_type columns.
OVERALL = "overall"
CATEGORY = "category"
SKU = "sku"
OVERALL_ID = "ALL"
FISHER_YOY, JEVONS = "fisher_yoy", "jevons"

# Dimension labels are "product_<serial number>" and "category<id>" in Chinese; SKU ids start at FIRST_SKU_ID.
PRODUCT_PREFIX = "商品_"
CATEGORY_PREFIX = "类目"
FIRST_SKU_ID = 290_000_000_000


def product_name(sku_id: ColumnOrName, first_sku_id: int = FIRST_SKU_ID) -> Column:
    serial = as_column(sku_id).cast("decimal(20,0)") - first_sku_id
    return concat(lit(PRODUCT_PREFIX), serial.cast("string"))


def category_name(category_id: ColumnOrName) -> Column:
    return concat(lit(CATEGORY_PREFIX), as_column(category_id).cast("string"))


def chart_label() -> Column:
    """Return the legend label for a result row: "Overall" or "Cat <id>"."""
    category_label = concat(lit("Cat "), "dimension_id")
    return when(col("dimension") == OVERALL, "Overall").otherwise(category_label)
