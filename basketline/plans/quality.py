"""Data quality and profiling reports for the quote feed and stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import assortment, quality, sampling
from basketline.plans import common
from basketline.sources.inputs import read_table


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected quotes per month and category, broken down by rejection reason."""
    return quality.build_quality_report(common.read_quotes(spark, data_dir))


def repeated_quote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate quotes, such as redelivered records, inflate each product's sales."""
    return quality.compute_duplicate_impact(common.read_valid_quotes(spark, data_dir))


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored facts by month for duplicate keys, zero prices and unknown IDs."""
    product_inserts = read_table(spark, data_dir, "stored_products")
    return quality.audit_facts(
        common.read_facts(spark, data_dir),
        product_inserts,
        common.read_tree(spark, data_dir),
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid quotes far from their product's monthly median price, such as decimal point errors."""
    return quality.find_outlier_quotes(common.read_valid_quotes(spark, data_dir))


def quote_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price dispersion per product and day, before cleaning aggregates the quotes."""
    return quality.compute_same_day_dispersion(
        common.read_valid_quotes(spark, data_dir)
    )


def product_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and lost products per month; this churn reduces the matched sample."""
    return assortment.compute_monthly_churn(common.read_valid_quotes(spark, data_dir))


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of quoted products by category and month, with rollups over each dimension."""
    return assortment.estimate_active_products(
        common.read_valid_quotes(spark, data_dir)
    )


def heavily_quoted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for at least 1% of their category's quotes."""
    return assortment.find_heavy_hitters(common.read_quotes(spark, data_dir))


def sample_price_basket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a revenue-weighted sample of 20 SKUs per category for price checks."""
    return sampling.sample_basket(common.read_facts(spark, data_dir))
