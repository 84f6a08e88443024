"""Sampling of the SKU basket for manual price checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from basketline.functions.columns import deterministic_uniform
from basketline.operators.joins import lookup_join
from basketline.operators.ranking import with_running_totals
from basketline.schemas import MONEY
from basketline.sources.scratch import checkpoint

_BLOCK_BITS = 12


def sample_basket(facts: DataFrame, size: int = 20, seed: int = 42) -> DataFrame:
    """Select exactly ``size`` SKUs per category (all if fewer), with probability proportional to revenue.

    SKUs whose inclusion probability would exceed 1 are certainty units and are always selected. The
    rest use Madow's systematic sampling: probabilities are accumulated in a seeded random order and
    sampled at intervals of 1 from a random start, so each SKU has exactly its stated probability.
    """
    revenue = col("revenue")
    sku_revenue = checkpoint(
        facts.groupBy("category_id", "sku_id")
        .agg(F.sum((col("price") * col("sales")).cast(MONEY)).alias("revenue"))
        .filter(revenue > 0)
    )
    inclusion_probability = col("seats") * (
        revenue.cast("double") / col("pool").cast("double")
    )
    is_certainty_unit = coalesce(revenue > col("largest_in_pool"), lit(True))
    sampling_frame = lookup_join(
        sku_revenue,
        checkpoint(_compute_remaining_sample_size(sku_revenue, size)),
        ["category_id"],
        "left",
    ).withColumns(
        {
            "length": when(is_certainty_unit, 0).otherwise(revenue),
            "turn": xxhash64(lit(seed), "category_id", "sku_id"),
        }
    )
    block = shiftright("turn", 64 - _BLOCK_BITS)
    random_start = deterministic_uniform(lit(seed), "category_id")
    draws_before, draws_after = (
        floor(
            col("seats") * (bound.cast("double") / col("pool").cast("double"))
            + random_start
        )
        for bound in (col("length_before"), col("length_before") + col("length"))
    )
    return with_running_totals(
        sampling_frame, ["category_id"], ["turn", "sku_id"], ["length"], block
    ).select(
        "category_id",
        "sku_id",
        revenue.cast("double"),
        when(is_certainty_unit, 1.0)
        .otherwise(inclusion_probability)
        .alias("inclusion_chance"),
        (is_certainty_unit | (draws_after > draws_before)).alias("selected"),
    )


def _compute_remaining_sample_size(sku_revenue: DataFrame, size: int) -> DataFrame:
    """Compute each category's sample size (``seats``) and revenue (``pool``), excluding certainty units.

    In descending revenue order, the non-certainty units start at the first SKU whose inclusion
    probability is below 1, so only the top ``size`` SKUs need checking. Categories that contain only
    certainty units are omitted.
    """
    revenue_window = Window.partitionBy("category_id").orderBy(
        desc("revenue"), "sku_id"
    )
    category_totals = sku_revenue.groupBy("category_id").agg(
        F.sum("revenue").alias("total")
    )
    return (
        sku_revenue.withColumn("rank", row_number().over(revenue_window))
        .filter(col("rank") <= size)
        .join(category_totals, "category_id")
        .withColumn(
            "pool",
            col("total") - F.sum("revenue").over(revenue_window) + col("revenue"),
        )
        .withColumn("seats", size + 1 - col("rank"))
        .filter(col("revenue") * col("seats") < col("pool"))
        .groupBy("category_id")
        .agg(
            F.max("seats").alias("seats"),
            F.max("pool").alias("pool"),
            F.max("revenue").alias("largest_in_pool"),
        )
    )
