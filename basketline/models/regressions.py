"""Least-squares regressions with too many fixed effects for an explicit design matrix."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    lower,
    trim,
    try_divide,
    when,
)

from basketline.functions.columns import sum_columns
from basketline.functions.prices import LOG_EPSILON, is_valid_price
from basketline.operators.additive_fit import fit_additive_model
from basketline.operators.joins import lookup_join
from basketline.schemas import ITEM_KEY
from basketline.sources.scratch import checkpoint

# Below this residual variance, log pack size is treated as collinear with category and brand.
_VARIANCE_EPSILON = 1e-16


def estimate_price_elasticities(facts: DataFrame, max_ratio: float = 4.0) -> DataFrame:
    """Estimate each category's elasticity by regressing log sales on log price with SKU fixed effects.

    Prices that differ from their SKU's geometric mean by more than a factor of ``max_ratio`` are excluded as data
    errors. The fixed effects are absorbed by centring sums of squares and cross products on each SKU's means.
    """
    row_count = col("rows")
    log_price = log("price")
    deviation = col("deviation")
    price_levels = checkpoint(
        facts.filter((col("price") > 0) & (col("sales") > 0))
        .groupBy(*ITEM_KEY, "price")
        .agg(count("*").alias("rows"), F.sum(log("sales")).alias("log_sales"))
    )
    mean_log_prices = price_levels.groupBy(*ITEM_KEY).agg(
        (F.sum(row_count * log_price) / F.sum(row_count)).alias("centre")
    )
    mean_deviation = F.sum(row_count * deviation) / F.sum(row_count)
    sum_squares = F.sum(row_count * deviation * deviation) - mean_deviation * F.sum(
        row_count * deviation
    )
    sum_cross_products = F.sum(deviation * col("log_sales")) - mean_deviation * F.sum(
        "log_sales"
    )
    price_varies = count("*") > 1
    return (
        lookup_join(price_levels, checkpoint(mean_log_prices), ITEM_KEY)
        .withColumn("deviation", log_price - col("centre"))
        .filter(F.abs(deviation) <= math.log(max_ratio) + LOG_EPSILON)
        .groupBy(*ITEM_KEY)
        .agg(
            *sum_columns("rows"),
            when(price_varies, sum_squares).alias("squares"),
            when(price_varies, sum_cross_products).alias("products"),
        )
        .groupBy("category_id")
        .agg(
            F.sum(row_count).alias("row_count"),
            count("*").alias("sku_count"),
            try_divide(F.sum("products"), F.sum("squares")).alias("elasticity"),
        )
    )


def fit_hedonic_model(catalog: DataFrame) -> DataFrame:
    """Predict each product's price from its category, brand and log pack size.

    Category and brand effects are first partialled out of both log price and log size. Regressing the price
    residuals on the size residuals gives the full model's size effect (the Frisch-Waugh-Lovell theorem).
    """
    outcomes = ["log_price", "log_size"]
    products = catalog.filter(
        col("category_id").isNotNull()
        & (col("pack_grams") > 0)
        & is_valid_price("start_price")
    ).select(
        "product_id",
        "start_price",
        lower(trim(coalesce("brand", lit("")))).alias("entity"),
        col("category_id").alias("slot"),
        log("start_price").alias("log_price"),
        log("pack_grams").alias("log_size"),
    )
    group_means = products.groupBy("entity", "slot").agg(
        count("*").cast("double").alias("weight"),
        *[avg(name).alias(name) for name in outcomes],
    )
    group_fits = checkpoint(fit_additive_model(group_means, outcomes))
    fitted_products = lookup_join(products, group_fits, ["entity", "slot"])
    price_residual, size_residual = (
        col(name) - col(f"fitted_{name}") for name in outcomes
    )
    covariance, variance = fitted_products.agg(
        avg(price_residual * size_residual), avg(size_residual * size_residual)
    ).first()
    size_effect = (
        covariance / variance if variance and variance > _VARIANCE_EPSILON else 0.0
    )
    fitted_price = exp(col("fitted_log_price") + size_effect * size_residual)
    return fitted_products.select(
        "product_id", "start_price", fitted_price.alias("fitted_price")
    )
