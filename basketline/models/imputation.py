"""Impute missing sales so that the affected quotes can be weighted in the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dayofmonth,
    dayofweek,
    floor,
    isnull,
    log,
)

from basketline.functions.columns import sum_columns
from basketline.operators.joins import lookup_join
from basketline.sources.scratch import checkpoint, stage

_PRICE_BUCKET_WIDTH = 0.05
# Pseudo-count added to both actual and expected units sold, shrinking each factor towards 1.
_PRIOR_UNITS = 500.0


def predict_sales(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add ``predicted_sales``: the product's mean sales times a weekday factor and a price response factor.

    The price response is estimated non-parametrically per category and 5% bucket relative to the product's
    baseline price, so decimal point errors don't distort it. Unseen products fall back to the global mean.
    """
    sales_stats = checkpoint(
        train_df.groupBy(
            "product_id",
            "category_id",
            dayofweek("date").alias("weekday"),
            _price_tick(),
        ).agg(
            count("*").alias("quotes"),
            F.sum(col("sales").cast("double")).alias("sales"),
        )
    )
    mean_sales = F.sum("sales") / F.sum("quotes")
    mean_tick = F.sum(col("quotes") * col("tick")) / F.sum("quotes")
    product_baselines = checkpoint(
        sales_stats.groupBy("product_id").agg(
            mean_sales.alias("level"), mean_tick.alias("usual_tick")
        )
    )
    totals = checkpoint(
        lookup_join(sales_stats, product_baselines, ["product_id"])
        .groupBy("category_id", "weekday", _price_bucket())
        .agg(
            *sum_columns("quotes", "sales"),
            F.sum(col("quotes") * col("level")).alias("expected"),
        )
    )
    weekday_factors = totals.groupBy("weekday").agg(
        _factor(col("expected")).alias("weekday_factor")
    )
    price_responses = (
        totals.join(
            broadcast(weekday_factors), "weekday"
        )  # Safe to broadcast: only seven rows
        .groupBy("category_id", "step")
        .agg(_factor(col("expected") * col("weekday_factor")).alias("response"))
    )
    features_df = lookup_join(
        target_df.select("*", _price_tick()), product_baselines, ["product_id"], "left"
    )
    features_df = features_df.select(
        "*", dayofweek("date").alias("weekday"), _price_bucket()
    )
    prediction = F.round(col("level") * col("weekday_factor") * col("response"), 4)
    return (
        lookup_join(features_df, price_responses, ["category_id", "step"], "left")
        .join(broadcast(weekday_factors), "weekday", "left")
        .fillna(
            {
                "level": totals.agg(mean_sales).first()[0] or 0.0,
                "weekday_factor": 1.0,
                "response": 1.0,
            }
        )
        .select(*target_df.columns, prediction.alias("predicted_sales"))
    )


def impute_with_holdout(priced_quotes: DataFrame, holdout_day: int = 15) -> DataFrame:
    """Predict all missing sales, plus known sales on one holdout day per month to evaluate the error."""
    quotes = stage(
        priced_quotes.select("product_id", "category_id", "date", "price", "sales")
    )
    has_valid_sales = col("sales") >= 0
    is_holdout = dayofmonth("date") == holdout_day
    return predict_sales(
        quotes.filter(has_valid_sales & ~is_holdout),
        quotes.filter(isnull("sales") | (has_valid_sales & is_holdout)),
    )


def _price_tick() -> Column:
    """Quantize the log price to integer hundredths so that sums are exact and order-independent."""
    return floor(100 * log("price")).alias("tick")


def _price_bucket() -> Column:
    return floor(
        (col("tick") - col("usual_tick")) / (100 * _PRICE_BUCKET_WIDTH) + 0.5
    ).alias("step")


def _factor(expected_sales: Column) -> Column:
    return (F.sum("sales") + _PRIOR_UNITS) / (F.sum(expected_sales) + _PRIOR_UNITS)
