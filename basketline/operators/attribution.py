"""Diagnostics for a published index: match coverage, attribution and standard errors."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    row_number,
    sequence,
    stddev,
    try_divide,
    when,
)

from basketline.functions.columns import sum_columns, deterministic_uniform
from basketline.functions.dates import month_start
from basketline.functions.formulas import COMPONENTS, fisher
from basketline.functions.prices import LOG_EPSILON
from basketline.operators.daily_index import sum_by_category, level_sums
from basketline.operators.joins import repartition_for_fanout
from basketline.operators.matching import (
    get_date_span,
    aggregate_sides,
    build_year_ago_sides,
)
from basketline.sources.scratch import checkpoint


def compute_match_coverage(facts: DataFrame) -> DataFrame:
    """Compute the SKU count and revenue share with a year-ago match, per category and day."""
    is_matched = col("rows0") > 0
    matched_revenue = F.sum(when(is_matched, col("revenue1")).otherwise(0))
    return (
        aggregate_sides(build_year_ago_sides(facts, get_date_span(facts)))
        .filter(col("rows1") > 0)
        .groupBy("date", "category_id")
        .agg(
            F.count("*").alias("sku_count"),
            count_if(is_matched).alias("matched_skus"),
            try_divide(matched_revenue, F.sum("revenue1")).alias("matched_share"),
        )
    )


def compute_category_contributions(matched: DataFrame) -> DataFrame:
    """Compute each category's percentage-point contribution to overall inflation; each day's sum to Fisher minus 100.

    This is van IJzeren's decomposition: Fisher equals the price change of the basket q0 + q1/Q,
    where Q is the Fisher quantity index.
    """
    date_window = Window.partitionBy("date")
    daily_totals = {f"day_{name}": F.sum(name).over(date_window) for name in COMPONENTS}
    quantity_index = fisher("day_p_den", "day_l_den", "day_p_num", "day_l_num") / 100
    base_cost = col("l_den") + col("p_den") / quantity_index
    current_cost = col("l_num") + col("p_num") / quantity_index
    total_base_cost = col("day_l_den") + col("day_p_den") / quantity_index
    return (
        sum_by_category(matched, *COMPONENTS)
        .withColumns(daily_totals)
        .filter(least(*daily_totals) > 0)
        .select(
            "date",
            "category_id",
            (base_cost / total_base_cost).alias("weight_share"),
            F.round(100 * (current_cost - base_cost) / total_base_cost, 6).alias(
                "contribution"
            ),
        )
    )


def compute_diffusion_index(matched: DataFrame) -> DataFrame:
    """Count the matched items whose price rose or fell year over year, per date and level.

    ``diffusion_index`` scores a rise as 100, no change as 50 and a fall as 0, regardless of magnitude.
    """
    log_change = col("log_ratio_sum") / col("priced_pairs")
    flags = {
        "item_count": lit(True),
        "rising": log_change > LOG_EPSILON,
        "falling": log_change < -LOG_EPSILON,
    }
    items = matched.filter(col("priced_pairs") > 0).withColumns(
        {name: flag.cast("int") for name, flag in flags.items()}
    )
    net_rising_share = (col("rising") - col("falling")) / col("item_count")
    return level_sums(items, *flags).withColumn(
        "diffusion_index", 50 + 50 * net_rising_share
    )


def find_influential_skus(matched: DataFrame, top: int = 10) -> DataFrame:
    """Return each day's SKUs with the largest leave-one-out effect on the overall index.

    A SKU is excluded by subtracting its components from the daily totals, which avoids recomputing the index. For the
    largest contributor this risks catastrophic cancellation, so the other SKUs are summed directly instead.
    """

    def sum_excluding_largest(name: str) -> Column:
        is_largest = col(name) == col(f"most_{name}")
        return F.sum(when(is_largest, 0).otherwise(col(name))) + (
            count_if(is_largest) - 1
        ) * F.max(name)

    def sum_excluding_sku(name: str) -> Column:
        is_largest = col(name) == col(f"most_{name}")
        return when(is_largest, col(f"others_{name}")).otherwise(
            col(f"day_{name}") - col(name)
        )

    sku_totals = checkpoint(
        matched.groupBy("date", "sku_id").agg(*sum_columns(*COMPONENTS))
    )
    daily_max = sku_totals.groupBy("date").agg(
        *[F.max(name).alias(f"most_{name}") for name in COMPONENTS]
    )
    daily_totals = checkpoint(
        sku_totals.join(
            broadcast(daily_max), "date"
        )  # Safe to broadcast: one row per day
        .groupBy(*daily_max.columns)
        .agg(
            *[F.sum(name).alias(f"day_{name}") for name in COMPONENTS],
            *[
                sum_excluding_largest(name).alias(f"others_{name}")
                for name in COMPONENTS
            ],
        )
    )
    full_index = fisher(*[f"day_{name}" for name in COMPONENTS])
    index_without_sku = fisher(*map(sum_excluding_sku, COMPONENTS))
    # Spark applies the rank limit within each task before shuffling by date.
    rank = row_number().over(
        Window.partitionBy("date").orderBy(F.abs("effect").desc(), "sku_id")
    )
    return (
        sku_totals.join(
            broadcast(daily_totals), "date"
        )  # Safe to broadcast: one row per day
        .select(
            "date", "sku_id", F.round(full_index - index_without_sku, 6).alias("effect")
        )
        .select("date", rank.alias("effect_rank"), "sku_id", "effect")
        .filter((col("effect_rank") <= top) & col("effect").isNotNull())
    )


def estimate_bootstrap_error(
    matched: DataFrame, resamples: int = 400, seed: int = 42
) -> DataFrame:
    """Compute each month's pooled index and its bootstrap standard error, resampling at the SKU level.

    This is a Poisson bootstrap: each SKU's draw count is derived from a hash, independently of other SKUs.
    All resamples are therefore aggregated in one pass, and only their totals are shuffled.
    """
    is_original = col("resample") == 0
    indices = (
        repartition_for_fanout(
            matched.groupBy(month_start("date").alias("month_start"), "sku_id").agg(
                *sum_columns(*COMPONENTS)
            ),
            "sku_id",
        )
        .withColumn("resample", explode(sequence(lit(0), lit(resamples))))
        .withColumn(
            "uniform",
            deterministic_uniform(lit(seed), "month_start", "sku_id", "resample"),
        )
        .withColumn(
            "draws",
            when(is_original, 1).otherwise(_poisson_inverse_cdf(col("uniform"))),
        )
        .groupBy("month_start", "resample")
        .agg(
            *sum_columns("draws"),
            fisher(*[F.sum(col("draws") * col(name)) for name in COMPONENTS]).alias(
                "index"
            ),
        )
    )
    return (
        indices.groupBy("month_start")
        .agg(
            F.max(when(is_original, col("draws"))).alias("sku_count"),
            F.max(when(is_original, col("index"))).alias("index_value"),
            F.round(
                coalesce(stddev(when(~is_original, col("index"))), lit(0.0)), 9
            ).alias("std_error"),
        )
        .dropna(subset=["index_value"])
    )


def _poisson_inverse_cdf(uniform: Column) -> Column:
    """Map a uniform value to a Poisson(1) count by inverse transform sampling."""
    thresholds = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    return sum((uniform >= threshold).cast("int") for threshold in thresholds)
