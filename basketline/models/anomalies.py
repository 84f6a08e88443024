"""Distinguish feed errors from real promotions among quotes that pass cleaning."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    rint,
    sort_array,
    try_divide,
    when,
)

from basketline.operators.grouping import transform_by_key, with_group_totals
from basketline.operators.joins import lookup_join
from basketline.operators.quality import with_monthly_median
from basketline.sources.scratch import checkpoint, stage

# Log price change thresholds: the minimum discount, and the largest drop and rise considered normal.
_DISCOUNT_THRESHOLD = -0.1
_NORMAL_DROP_LIMIT = -0.5
_NORMAL_RISE_LIMIT = 0.35
# A price is persistent if it is within this tolerance of the median of the previous or next N quoted days.
_LEVEL_TOLERANCE = 0.1
_NEIGHBOUR_DAYS = 5

_PRIOR_LOG_ODDS = -6.0


def score_quotes(valid_quotes: DataFrame) -> DataFrame:
    """Every valid quote with its evidence, an ``error_score`` between 0 and 1 and a ``verdict``.

    The score is a scorecard on the log-odds scale, meant for ranking a review queue. The verdict is
    "error" above 0.5, else "promotion" for a discount, else "regular". A price that lasts
    for several days isn't odd, however far it is from its month's median.
    """
    score = 1 / (1 + exp(-_error_log_odds()))
    verdict = (
        when(col("error_score") > 0.5, "error")
        .when(col("price_deviation") < _DISCOUNT_THRESHOLD, "promotion")
        .otherwise("regular")
    )
    return (
        compute_quote_evidence(valid_quotes)
        .withColumn("error_score", score)
        .withColumn("verdict", verdict)
    )


def compute_quote_evidence(valid_quotes: DataFrame) -> DataFrame:
    """Compute features comparing each quote with its product-month, product-day and category-day groups.

    ``price_deviation`` and ``sales_lift`` are log ratios to the monthly median price and mean sales.
    ``peer_gap`` is the log ratio to the product's other same-day quotes, if any, and
    ``discount_share`` is the fraction of the category's quotes that are discounted that day.
    ``level_gap`` is the smaller log price distance to the median of the previous five or next five
    quoted days; it is null if neither side has five days.
    """
    columns = ["product_id", "category_id", "date", "price", "sales"]
    product_features = transform_by_key(
        valid_quotes.select(*columns),
        ["product_id"],
        partial(_compute_product_evidence, together=True),
        _compute_product_evidence,
    )
    quotes = stage(product_features)
    discount_shares = quotes.groupBy("category_id", "date").agg(
        avg((col("price_deviation") < _DISCOUNT_THRESHOLD).cast("double")).alias(
            "discount_share"
        )
    )
    return lookup_join(
        quotes, checkpoint(discount_shares), ["category_id", "date"]
    ).select(
        *columns,
        "price_deviation",
        "sales_lift",
        "peer_gap",
        "discount_share",
        "level_gap",
    )


def _compute_product_evidence(
    valid_quotes: DataFrame, together: bool = False
) -> DataFrame:
    """Compute per-product features. Set ``together`` to avoid joins when a product's quotes share one partition."""
    month_key = ["product_id", "month_start"]
    deviation = col("price_deviation")
    quotes = with_monthly_median(valid_quotes, together).withColumn(
        "price_deviation", log("price") - log("median_price")
    )
    if together:
        quotes = quotes.withColumn(
            "usual_sales", avg("sales").over(Window.partitionBy(*month_key))
        )
    else:
        quotes = stage(quotes)
        quotes = lookup_join(
            quotes,
            checkpoint(
                quotes.groupBy(*month_key).agg(avg("sales").alias("usual_sales"))
            ),
            month_key,
        )

    def with_neighbouring_medians(daily_stats: DataFrame) -> DataFrame:
        return daily_stats.withColumns(
            {
                "before": _neighbouring_median_level(-1),
                "after": _neighbouring_median_level(1),
            }
        ).drop("level")

    mean_log_price = avg(log("price")).alias("level")
    aggregates = (
        (count("*") - 1).alias("peers"),
        F.sum(deviation).alias("deviations"),
        mean_log_price,
    )
    return with_group_totals(
        quotes, ["product_id", "date"], aggregates, with_neighbouring_medians, together
    ).select(
        *valid_quotes.columns,
        deviation,
        (log1p("sales") - log1p("usual_sales")).alias("sales_lift"),
        (deviation - try_divide(col("deviations") - deviation, "peers")).alias(
            "peer_gap"
        ),
        least(*[F.abs(log("price") - col(side)) for side in ("before", "after")]).alias(
            "level_gap"
        ),
    )


def _neighbouring_median_level(direction: int) -> Column:
    """Return the median ``level`` of a product's previous (-1) or next (1) quoted days.

    There is one row per day, so the date range bounds the size of each window partition.
    """
    product_window = Window.partitionBy("product_id").orderBy("date")
    levels = [
        lead("level", direction * offset).over(product_window)
        for offset in range(1, _NEIGHBOUR_DAYS + 1)
    ]
    return when(
        levels[-1].isNotNull(), sort_array(array(*levels))[_NEIGHBOUR_DAYS // 2]
    )


def _error_log_odds() -> Column:
    deviation = col("price_deviation")
    log10_deviation = F.abs(deviation) / math.log(10)
    scaled_deviation = greatest(
        deviation / _NORMAL_DROP_LIMIT, deviation / _NORMAL_RISE_LIMIT
    )
    outlier_score = when(col("level_gap") < _LEVEL_TOLERANCE, 0).otherwise(
        scaled_deviation
    )
    is_decimal_shift = (log10_deviation > 0.5) & (
        F.abs(log10_deviation - rint(log10_deviation)) < 0.1
    )
    # Real discounts increase sales and tend to cluster on the same days.
    demand_response = _clip(try_divide("sales_lift", -deviation), -0.5, 1)
    promotion_score = when(
        deviation < _DISCOUNT_THRESHOLD, demand_response + col("discount_share")
    ).otherwise(0)
    peer_deviation = _clip(F.abs(coalesce("peer_gap", lit(0.0))), 0, 1)
    return (
        _PRIOR_LOG_ODDS
        + 3 * _clip(outlier_score, 0, 3)
        + 3 * is_decimal_shift.cast("int")
        + 2 * peer_deviation
        - 3 * promotion_score
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
