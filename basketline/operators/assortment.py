"""Assortment metrics for quoted products: churn, distinct counts and heavy hitters."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from basketline.functions.columns import sum_columns
from basketline.functions.dates import month_start
from basketline.operators.cleaning import has_ids

# Sketches of 2**14 hashes are exact up to that many products, with a relative error of about 0.8% above that.
_SKETCH_BITS = 14


def compute_monthly_churn(valid_quotes: DataFrame) -> DataFrame:
    """Count active, new, returning and lost products per category and month."""
    product_window = Window.partitionBy("category_id", "product_id").orderBy(
        "month_start"
    )
    category_window = Window.partitionBy("category_id").orderBy("month_start")
    prev_month = add_months("month_start", -1)
    prev_active = when(
        lag("month_start").over(category_window) == prev_month,
        lag("active_count").over(category_window),
    )
    retained_count = col("active_count") - col("new_count") - col("returned_count")
    return (
        valid_quotes.select(
            "category_id", "product_id", month_start("date").alias("month_start")
        )
        .distinct()
        .withColumn("last_active", lag("month_start").over(product_window))
        .groupBy("category_id", "month_start")
        .agg(
            count("*").alias("active_count"),
            count_if(isnull("last_active")).alias("new_count"),
            count_if(col("last_active") < prev_month).alias("returned_count"),
        )
        .withColumn("lost_count", prev_active.otherwise(0) - retained_count)
    )


def estimate_active_products(valid_quotes: DataFrame) -> DataFrame:
    """Estimate distinct products over a cube of category and month; a null key means "all".

    Quotes are sketched once and the roll-ups merge sketches. Theta sketches keep the smallest
    hashes, so neither duplicates nor row order affect the estimates.
    """
    estimate = theta_sketch_estimate(theta_union_agg("products", _SKETCH_BITS))
    return (
        valid_quotes.groupBy("category_id", month_start("date").alias("month_start"))
        .agg(
            count("*").alias("quote_count"),
            theta_sketch_agg("product_id", _SKETCH_BITS).alias("products"),
        )
        .cube("category_id", "month_start")
        .agg(*sum_columns("quote_count"), estimate.alias("product_estimate"))
    )


def find_heavy_hitters(quotes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return products with at least ``min_share`` of their category's quotes, using exact counts.

    At most 1/min_share products qualify, so each task emits only that many per category.
    """
    counts = quotes.filter(has_ids()).groupBy("category_id", "product_id").count()
    totals = counts.groupBy("category_id").agg(F.sum("count").alias("category_quotes"))
    rank = row_number().over(Window.partitionBy("category_id").orderBy(desc("count")))
    return (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= math.ceil(1 / min_share))
        .join(totals, "category_id")
        .filter(col("count") >= col("category_quotes") * lit(Decimal(str(min_share))))
        .select(
            "category_id",
            "product_id",
            "category_quotes",
            col("count").alias("quote_estimate"),
        )
    )
