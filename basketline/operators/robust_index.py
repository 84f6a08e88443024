"""Inflation measures that are robust to outlier price changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from basketline.functions.columns import sum_columns
from basketline.functions.dates import DateSpan, month_start
from basketline.functions.formulas import COMPONENTS, fisher
from basketline.operators import matching
from basketline.operators.daily_index import level_sums
from basketline.operators.ranking import covers, log_block, with_running_totals
from basketline.operators.relatives import get_relatives_at_positions
from basketline.schemas import FACT_KEY, LEVEL_KEY
from basketline.sources.scratch import checkpoint

_PAIR_SUMS = ("pair_count", *COMPONENTS)


def compute_screened_levels(
    facts: DataFrame, span: DateSpan | None = None, max_ratio: int = 4
) -> DataFrame:
    """Compute the Fisher index over all pairs and over those whose price changed at most ``max_ratio``-fold.

    A key's minimum and maximum prices are usually enough to classify all of its pairs. Only keys
    that may have pairs on both sides of the threshold are evaluated per price.
    """
    sides = matching.build_year_ago_sides(facts, span)
    all_within_ratio = (
        (col("low0") > 0)
        & (col("high0") <= max_ratio * col("low1"))
        & (col("high1") <= max_ratio * col("low0"))
    )
    unresolved_sku = when(
        ~col("all_kept") & ~matching.has_one_price_per_side(), col("sku_id")
    )
    screened_cols = [f"kept_{name}" for name in _PAIR_SUMS]
    partial_sums = checkpoint(
        matching.match_sides(sides)
        .withColumn("all_kept", all_within_ratio)
        .withColumns(
            {
                f"kept_{name}": col(name) * col("all_kept").cast("int")
                for name in _PAIR_SUMS
            }
        )
        .groupBy("date", unresolved_sku.alias("sku_id"), "category_id")
        .agg(*sum_columns(*_PAIR_SUMS, *screened_cols))
    )
    unresolved_prices = matching.aggregate_by_price(
        sides, partial_sums.select(*FACT_KEY).dropna()
    )
    remaining_sums = _sums_within_ratio(
        unresolved_prices, max_ratio
    ).withColumnsRenamed(dict(zip(_PAIR_SUMS, screened_cols)))
    return level_sums(
        partial_sums.unionByName(remaining_sums, allowMissingColumns=True),
        *_PAIR_SUMS,
        *screened_cols,
    ).select(
        *LEVEL_KEY,
        (col("pair_count") - col("kept_pair_count")).alias("dropped_pairs"),
        fisher().alias("raw_index"),
        fisher(*[f"kept_{name}" for name in COMPONENTS]).alias("screened_index"),
    )


def _sums_within_ratio(price_levels: DataFrame, max_ratio: int) -> DataFrame:
    """Compute pair sums for each current price over the base prices within ``max_ratio`` of it.

    Uses a sweep line over prices: each base price adds its totals at the start of its range and
    subtracts them at the end. The running total at a current price is then the sum over its matching
    base prices, in linear time. Positions are scaled by ``max_ratio`` and totals are decimals, so
    both are exact.
    """
    signs = when(col("is_base"), array(lit(1), lit(-1))).otherwise(array(lit(0)))
    sign, price = col("sign"), col("price")
    row_delta = sign * col("rows")
    sales_delta = (sign * col("sales")).cast("decimal(19,0)")
    base_deltas = {
        "rows0": row_delta,
        "sales0": sales_delta,
        "prices0": price * row_delta,
        "revenue0": price * sales_delta,
    }
    position = price * when(sign == 1, 1).when(sign == 0, max_ratio).otherwise(
        max_ratio**2
    )
    events = checkpoint(
        price_levels.filter(price > 0)
        .withColumn("sign", explode(signs))
        .withColumns({"place": position, "turn": -sign, **base_deltas})
    )
    current_totals = {
        "rows1": col("rows"),
        "sales1": col("sales"),
        "prices1": price.cast("double") * col("rows"),
        "revenue1": price.cast("double") * col("sales"),
    }
    return (
        with_running_totals(
            events,
            FACT_KEY,
            ["place", "turn"],
            list(base_deltas),
            log_block("place", 0.001),
        )
        .filter(sign == 0)
        .withColumns(
            {name: col(f"{name}_before") for name in base_deltas} | current_totals
        )
        .withColumns(matching.pair_sums())
        .select(*FACT_KEY, *_PAIR_SUMS)
    )


def core_inflation(
    facts: DataFrame, span: DateSpan | None = None, trim: float = 0.1
) -> DataFrame:
    """Compute the daily median and trimmed mean of price relatives, weighted by base revenue.

    ``trim`` is the fraction of the weight removed from each tail. A relative that straddles a cutoff
    contributes only the weight inside the cutoff.
    """
    sides = matching.build_year_ago_sides(facts, span).filter(
        ~col("is_base") | (col("sales") > 0)
    )
    relative = col("relative")
    weight_before = col("base_revenue_before")
    total_weight = col("base_revenue_total")
    lower = total_weight * trim
    midpoint = total_weight / 2
    upper = total_weight * (1 - trim)
    quantile_rows = get_relatives_at_positions(
        sides,
        {"date": col("date")},
        ["base_revenue", "moment", "pair_count"],
        [lower, midpoint, upper],
    )

    def cumulative_moment(position: Column) -> Column:
        return F.min(
            when(
                covers("base_revenue", position),
                col("moment_before") + (position - weight_before) * relative,
            )
        )

    return quantile_rows.groupBy("date").agg(
        F.max("pair_count_total").alias("pair_count"),
        F.min(when(covers("base_revenue", midpoint), relative)).alias("median_index"),
        (
            (cumulative_moment(upper) - cumulative_moment(lower)) / F.max(upper - lower)
        ).alias("trimmed_index"),
    )


def compute_relative_percentiles(
    facts: DataFrame,
    span: DateSpan | None = None,
    percentiles: Sequence[int] = (10, 50, 90),
) -> DataFrame:
    """Compute percentiles of unweighted price relatives per category and month, in columns such as ``p10``.

    Spark's quantile sketches don't support weights, and duplicate facts can give one relative a very
    high frequency. Ranking the relatives with their counts costs only slightly more and is exact.
    """
    group_cols = {"category_id": col("category_id"), "month_start": month_start("date")}
    total_pairs = col("pair_count_total")
    positions = {
        f"p{percentile}": total_pairs * (percentile / 100) for percentile in percentiles
    }
    return (
        get_relatives_at_positions(
            matching.build_year_ago_sides(facts, span),
            group_cols,
            ["pair_count"],
            list(positions.values()),
        )
        .groupBy(*group_cols)
        .agg(
            F.max(total_pairs).alias("pair_count"),
            *[
                F.min(when(covers("pair_count", position), col("relative"))).alias(name)
                for name, position in positions.items()
            ],
        )
    )
