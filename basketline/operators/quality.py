"""Data quality reports on raw quotes and stored facts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnull,
    lit,
    log,
    try_divide,
    when,
)

from basketline.functions.columns import sum_columns
from basketline.functions.dates import month_start
from basketline.operators.cleaning import with_quote_date, rejection_reason
from basketline.operators.grouping import transform_by_key
from basketline.operators.joins import lookup_join
from basketline.operators.products import get_expected_categories
from basketline.operators.ranking import compute_exact_medians
from basketline.schemas import FACT_KEY, ITEM_KEY, QUOTE_SCHEMA
from basketline.sources.scratch import checkpoint


def build_quality_report(quotes: DataFrame) -> DataFrame:
    """Count quotes per category and month, each as either valid or under its first rejection reason."""
    reason = col("fault")
    return (
        with_quote_date(quotes)
        .withColumn("fault", rejection_reason())
        .groupBy("category_id", month_start("date").alias("month_start"))
        .agg(
            count("*").alias("quote_count"),
            *[
                count_if(reason == name).alias(f"bad_{name}")
                for name in ("id", "date", "sales", "price")
            ],
            count_if(reason.isNull()).alias("valid_count"),
        )
    )


def compute_duplicate_impact(valid_quotes: DataFrame) -> DataFrame:
    """Count the extra quotes and units sold that exact duplicates add to each affected product."""
    occurrences = col("count")
    sales = col("sales")
    return (
        valid_quotes.groupBy(*QUOTE_SCHEMA.names)
        .count()
        .groupBy("product_id")
        .agg(
            F.sum(occurrences).alias("quote_count"),
            F.sum(occurrences * sales).alias("total_sales"),
            F.sum(occurrences - 1).alias("surplus_quotes"),
            F.sum((occurrences - 1) * sales).alias("surplus_sales"),
        )
        .filter(col("surplus_quotes") > 0)
    )


def with_monthly_median(valid_quotes: DataFrame, together: bool = False) -> DataFrame:
    """Add ``month_start`` and ``median_price``, the exact median of the product's quotes that month.

    Set ``together`` to avoid a shuffle when ``transform_by_key`` has already partitioned the input by product.
    """
    group_cols = ["product_id", "month_start"]
    quotes = valid_quotes.withColumn("month_start", month_start("date"))
    if together:
        return quotes.withColumn(
            "median_price", F.median("price").over(Window.partitionBy(*group_cols))
        )
    medians = compute_exact_medians(
        checkpoint(quotes.groupBy(*group_cols, "price").count()),
        group_cols,
        "price",
        "count",
    )
    return lookup_join(
        quotes,
        checkpoint(medians.withColumnRenamed("median", "median_price")),
        group_cols,
    )


def find_outlier_quotes(valid_quotes: DataFrame, max_ratio: float = 4.0) -> DataFrame:
    """Return quotes that differ from their product's monthly median by more than a factor of ``max_ratio``."""
    columns = ["product_id", "category_id", "date", "price"]
    price = col("price")
    median = col("median_price")
    return (
        transform_by_key(
            valid_quotes.select(*columns),
            ["product_id"],
            partial(with_monthly_median, together=True),
            with_monthly_median,
        )
        .filter((price > max_ratio * median) | (price < median / max_ratio))
        .select(*columns, median)
    )


def compute_same_day_dispersion(valid_quotes: DataFrame) -> DataFrame:
    """Compute the price range, median, geometric mean and unit value for each product and day with multiple quotes."""
    group_cols = ["product_id", "date"]
    price = col("price")
    quote_count = col("quote_count")
    price_levels = checkpoint(
        valid_quotes.groupBy(*group_cols, "price").agg(
            count("*").alias("quote_count"),
            F.sum(col("sales").cast("double")).alias("sales"),
        )
    )
    daily_stats = checkpoint(
        price_levels.groupBy(*group_cols)
        .agg(
            *sum_columns("quote_count"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            exp(F.sum(quote_count * log(price)) / F.sum(quote_count)).alias(
                "jevons_price"
            ),
            try_divide(F.sum(price * col("sales")), F.sum("sales")).alias("unit_value"),
        )
        .filter(quote_count > 1)
    )
    # Skip ranking for groups with two quotes or one distinct price: their median is the midpoint of the range.
    keys_to_rank = daily_stats.filter(
        (quote_count > 2) & (col("min_price") < col("max_price"))
    ).select(*group_cols)
    medians = compute_exact_medians(
        lookup_join(price_levels, keys_to_rank, group_cols, "left_semi"),
        group_cols,
        "price",
        "quote_count",
    )
    median = coalesce("median", (col("min_price") + col("max_price")) / 2).alias(
        "median_price"
    )
    return daily_stats.join(medians, group_cols, "left").select(
        *group_cols,
        "quote_count",
        "min_price",
        median,
        "max_price",
        "jevons_price",
        "unit_value",
    )


def audit_facts(
    facts: DataFrame, product_inserts: DataFrame, category_tree: DataFrame
) -> DataFrame:
    """Count fact rows per month with a duplicate key, zero price, unknown SKU or category, or category mismatch."""

    def aggregate_monthly_items(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*FACT_KEY)
            .agg(
                count("*").alias("fact_rows"),
                count_if(col("price") == 0).alias("zero_price_rows"),
            )
            .groupBy(month_start("date").alias("month_start"), *ITEM_KEY)
            .agg(
                *sum_columns("fact_rows", "zero_price_rows"),
                F.sum(col("fact_rows") - 1).alias("surplus_rows"),
            )
        )

    items = transform_by_key(facts, ["sku_id"], aggregate_monthly_items)
    expected_category = col("expected_category_id")
    checks = {
        "unknown_sku_rows": expected_category.isNull(),
        "unknown_category_rows": isnull("in_tree"),
        "moved_rows": expected_category != col("category_id"),
    }
    enriched_items = items.join(
        get_expected_categories(product_inserts), "sku_id", "left"
    )
    return (
        lookup_join(
            enriched_items, get_known_categories(category_tree), ["category_id"], "left"
        )
        .groupBy("month_start")
        .agg(
            *sum_columns("fact_rows", "surplus_rows", "zero_price_rows"),
            *[
                F.sum(when(failed, col("fact_rows")).otherwise(0)).alias(name)
                for name, failed in checks.items()
            ],
        )
    )


def get_known_categories(category_tree: DataFrame) -> DataFrame:
    return category_tree.select("category_id", lit(True).alias("in_tree"))


def check_referential_integrity(
    valid_quotes: DataFrame, product_inserts: DataFrame, category_tree: DataFrame
) -> DataFrame:
    """Return quotes with an unknown category or product, or a category that doesn't match the product dimension."""
    expected_categories = get_expected_categories(product_inserts).withColumnRenamed(
        "sku_id", "product_id"
    )
    finding = (
        when(isnull("in_tree"), "unknown_category")
        .when(isnull("expected_category_id"), "unknown_product")
        .when(col("expected_category_id") != col("category_id"), "category_mismatch")
    )
    quotes = lookup_join(
        valid_quotes.select("product_id", "category_id", "date"),
        expected_categories,
        ["product_id"],
        "left",
    )
    return (
        lookup_join(
            quotes, get_known_categories(category_tree), ["category_id"], "left"
        )
        .select(
            "product_id",
            "category_id",
            "date",
            "expected_category_id",
            finding.alias("finding"),
        )
        .dropna(subset=["finding"])
    )
