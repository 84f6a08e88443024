"""Multilateral monthly price indices, which compare many months at once to avoid chain drift.

All take the output of ``monthly_index.compute_unit_values``. ``two_way`` reduces each category to
a system with one equation per month, regardless of its SKU count.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, exp, lit, log, unix_date

from basketline.operators import matrices, two_way
from basketline.operators.joins import lookup_join
from basketline.sources.scratch import checkpoint


def compute_geks(months: DataFrame) -> DataFrame:
    """Compute the GEKS-Fisher index: the geometric mean of comparisons with the first month via each bridge month."""
    levels = two_way.solve(
        _compute_fisher_cross_products(months),
        matrices.geks_levels,
        "bridge_count long, level double",
    )
    return _as_index(levels, col("bridge_count"), col("level"))


def compute_rolling_geks(months: DataFrame, window: int = 13) -> DataFrame:
    """Compute GEKS over the last ``window`` calendar months, spliced onto earlier levels to avoid revisions.

    A month with no SKU linking it to its window carries the previous level forward, with ``splice_months`` set to 0.
    """
    solver = partial(matrices.spliced_geks_levels, window=window)
    levels = two_way.solve(
        _compute_fisher_cross_products(months),
        solver,
        "splice_months long, level double",
    )
    return _as_index(levels, col("splice_months"), col("level"))


def geary_khamis(months: DataFrame) -> DataFrame:
    """Solve jointly for index levels and one reference price per SKU, for months connected to the first."""
    share = col("sales") / F.sum("sales").over(Window.partitionBy("group", "entity"))
    totals = two_way.compute_cross_products(
        _as_cells(months).withColumn("share", share), {"flow": ("share", "revenue")}
    )
    levels = two_way.solve(
        totals, matrices.geary_khamis_levels, "members long, level double"
    )
    return _as_index(levels, col("members").alias("sku_count"), col("level"))


def time_product_dummy(months: DataFrame) -> DataFrame:
    """Estimate index levels by regressing log price on month and SKU fixed effects, weighted by revenue share."""
    cells = checkpoint(_as_cells(months))
    monthly_revenue = cells.groupBy("group", "slot").agg(
        F.sum("revenue").alias("month_revenue")
    )
    weighted_cells = lookup_join(
        cells, checkpoint(monthly_revenue), ["group", "slot"]
    ).withColumns(
        {"weight": col("revenue") / col("month_revenue"), "log_price": log("price")}
    )
    effects = two_way.fit_slot_effects(weighted_cells, ["log_price"]).filter(
        "joins_first"
    )
    return _as_index(effects, col("members").alias("sku_count"), exp("log_price"))


def _compute_fisher_cross_products(months: DataFrame) -> DataFrame:
    column_pairs = {"cost": ("price", "sales"), "revenue": ("revenue", "present")}
    return two_way.compute_cross_products(
        _as_cells(months).withColumn("present", lit(1.0)), column_pairs
    )


def _as_cells(months: DataFrame) -> DataFrame:
    return months.select(
        col("category_id").alias("group"),
        col("sku_id").alias("entity"),
        unix_date("month_start").cast("long").alias("slot"),
        "price",
        "sales",
        "revenue",
    )


def _as_index(levels: DataFrame, count: Column, level: Column) -> DataFrame:
    return levels.select(
        col("group").alias("category_id"),
        date_from_unix_date("slot").alias("month_start"),
        count,
        (100 * level).alias("index_value"),
    )
