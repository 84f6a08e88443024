"""Validate raw quotes and aggregate them into daily facts: one price and sales total per product, category and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from basketline.functions.columns import evaluate_once, sum_columns
from basketline.functions.dates import parse_quote_date
from basketline.functions.prices import (
    merge_price_summaries,
    geometric_mean,
    is_valid_price,
    rounded_geometric_mean,
    price_summary,
    summary_geometric_mean,
)
from basketline.operators.grouping import aggregate_by_key
from basketline.schemas import DATE, DOUBLE, FACT_KEY, LONG, LOT, PRICE, build_schema

QUOTE_KEY = ("date", "product_id", "category_id")
PRICE_SUMMARY = {
    "quote_count": LONG,
    "log_sum": DOUBLE,
    "min_price": DOUBLE,
    "max_price": DOUBLE,
}
FACT_SUMMARY = build_schema(
    date=DATE, sku_id=LONG, category_id=LONG, **PRICE_SUMMARY, sales=LONG
)


def has_ids() -> Column:
    return col("product_id").isNotNull() & col("category_id").isNotNull()


def has_valid_sales() -> Column:
    return col("sales").isNotNull() & (col("sales") >= 0)


def sales_or_zero() -> Column:
    """Return ``sales`` if valid, otherwise 0."""
    return when(has_valid_sales(), col("sales")).otherwise(0)


def rejection_reason(require_sales: bool = True) -> Column:
    """Return the first check that a dated quote fails ("id", "date", "sales" or "price"), or null if valid."""
    return (
        when(~has_ids(), "id")
        .when(col("date").isNull(), "date")
        .when(~has_valid_sales() & require_sales, "sales")
        .when(~is_valid_price("price"), "price")
    )


def with_quote_date(quotes: DataFrame) -> DataFrame:
    """Add ``date``, which is null if ``change_date`` doesn't start with a valid date."""
    return quotes.withColumn("date", evaluate_once(parse_quote_date("change_date")))


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with both ids, a valid price and a valid ``date``, regardless of sales."""
    return with_quote_date(quotes.filter(has_ids() & is_valid_price("price"))).filter(
        col("date").isNotNull()
    )


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep priced quotes with non-null, non-negative sales."""
    return filter_priced_quotes(quotes.filter(has_valid_sales()))


def summarise_quotes(
    valid_quotes: DataFrame, *extra_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded partial aggregates per fact key, which can be merged with later loads.

    ``extra_aggs`` are additional aggregates, and ``within`` lists additional grouping columns.
    """
    summaries = aggregate_by_key(
        valid_quotes,
        [*within, *QUOTE_KEY],
        *price_summary("price"),
        *sum_columns("sales"),
        *extra_aggs,
    )
    return summaries.withColumnRenamed("product_id", "sku_id")


def combine_summaries(summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial aggregates from separate loads, giving the same result as a single load."""
    return summaries.groupBy(*FACT_KEY).agg(
        *merge_price_summaries(), *sum_columns("sales"), *extra_aggs
    )


def finalise_facts(summaries: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert partial aggregates to facts. This is the only place where a quote's price is rounded."""
    lot_cols = [LOT] if LOT in summaries.columns else []
    return summaries.select(
        *FACT_KEY,
        summary_geometric_mean().cast(PRICE).alias("price"),
        "sales",
        *extra_cols,
        *lot_cols,
    )


def build_daily_facts(valid_quotes: DataFrame) -> DataFrame:
    """Compute the geometric mean price and total sales per product, category and day, without deduplicating quotes."""
    return finalise_facts(summarise_quotes(valid_quotes))


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Drop invalid quotes, including their sales, and aggregate the rest into daily facts."""
    return build_daily_facts(filter_valid_quotes(quotes))


def compact_facts(facts: DataFrame) -> DataFrame:
    """Aggregate facts with duplicate keys in the same way as quotes, dropping rows without a positive price."""
    aggs = (
        rounded_geometric_mean("price").alias("price"),
        *sum_columns("sales"),
        count("*").alias("merged_rows"),
    )
    return aggregate_by_key(facts.filter(col("price") > 0), FACT_KEY, *aggs)


def compute_category_price_levels(quotes: DataFrame) -> DataFrame:
    """Compute the geometric mean of valid prices per category and day, or null if there are none."""
    return (
        with_quote_date(quotes)
        .dropna(subset=["category_id", "date"])
        .groupBy("category_id", "date")
        .agg(
            count_if(is_valid_price("price")).alias("price_count"),
            geometric_mean("price").alias("mean_price"),
        )
    )
