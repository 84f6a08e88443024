"""Distinguish temporary discounts from changes in the regular price.

A promotion that runs on different days than last year's moves the daily index without any permanent
price change. No feed flags promotions, so they are detected as temporary dips in the price history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    least,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from basketline.functions.dates import month_start

# Discount bounds, in percent of the regular price. Smaller drops are noise; larger ones are decimal point errors.
_SHALLOWEST, _DEEPEST = 5, 75


def with_regular_price(panel: DataFrame, max_promo_days: int = 14) -> DataFrame:
    """Add ``regular_price`` to a ``build_sku_panel`` result, ignoring discounts lasting up to ``max_promo_days``.

    A day is on promotion if a higher price within the discount bounds was observed both before and after it, with at
    most ``max_promo_days`` days in between. The lower of those two prices is the regular price. Low launch prices and
    price cuts with no observed end (before a gap or at the end of the data) therefore count as regular.
    """
    sku_window = Window.partitionBy("sku_id").orderBy("day")
    price = col("price")
    observations = collect_list(struct("day", "price"))

    def higher_prices(start_offset: int, end_offset: int) -> Column:
        def in_discount_range(other: Column) -> Column:
            return (100 * (other["price"] - price)).between(
                _SHALLOWEST * other["price"], _DEEPEST * other["price"]
            )

        frame = sku_window.rangeBetween(start_offset, end_offset)
        return when(
            F.max(price).over(frame) > price,
            F.filter(observations.over(frame), in_discount_range),
        )

    def get_candidate_price(start: Column) -> Column:
        ends = F.filter(
            "after", lambda end: end["day"] - start["day"] <= max_promo_days + 1
        )
        return array_max(
            transform(ends, lambda end: least(start["price"], end["price"]))
        )

    inferred_price = array_max(transform("before", get_candidate_price))
    return (
        panel.withColumn("day", unix_date("date"))
        .withColumns(
            {
                "before": higher_prices(-max_promo_days, -1),
                "after": higher_prices(1, max_promo_days),
            }
        )
        .select(*panel.columns, coalesce(inferred_price, price).alias("regular_price"))
    )


def to_regular_price_facts(panel: DataFrame) -> DataFrame:
    """Return the panel with ``price`` replaced by the regular price."""
    return (
        with_regular_price(panel)
        .drop("price")
        .withColumnRenamed("regular_price", "price")
    )


def compute_monthly_intensity(panel: DataFrame) -> DataFrame:
    """Compute promoted SKU-days, promoted revenue share and mean discount per category and month."""
    price, regular_price = (
        col(name).cast("double") for name in ("price", "regular_price")
    )
    is_promoted = price < regular_price
    revenue = price * col("sales")
    return (
        with_regular_price(panel)
        .groupBy("category_id", month_start("date").alias("month_start"))
        .agg(
            count("*").alias("sku_days"),
            count_if(is_promoted).alias("promoted_days"),
            try_divide(F.sum(revenue * is_promoted.cast("int")), F.sum(revenue)).alias(
                "promoted_revenue_share"
            ),
            avg(when(is_promoted, 1 - price / regular_price)).alias("mean_discount"),
        )
    )
