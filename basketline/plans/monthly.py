"""Monthly price indices per category, computed from each SKU's monthly unit value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import monthly_index, multilateral
from basketline.plans import common


def fixed_base_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Laspeyres, Paasche, Fisher and Tornqvist indices relative to each category's first month."""
    return monthly_index.compute_fixed_base_indices(
        _read_monthly_unit_values(spark, data_dir)
    )


def chained_monthly_fisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain month-over-month Fisher indices so that new products are included."""
    return monthly_index.compute_chained_fisher(
        _read_monthly_unit_values(spark, data_dir)
    )


def carry_over_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the chained index's year-over-year change into prior-year carry-over and current-year change."""
    return monthly_index.compute_base_effects(chained_monthly_fisher(spark, data_dir))


def geks_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GEKS-Fisher index, which avoids the chain drift caused by promotions."""
    return multilateral.compute_geks(_read_monthly_unit_values(spark, data_dir))


def rolling_geks_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GEKS over a rolling 13-month window, allowing monthly publication without revisions."""
    return multilateral.compute_rolling_geks(_read_monthly_unit_values(spark, data_dir))


def geary_khamis_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Geary-Khamis index by jointly solving for price levels and one reference price per SKU."""
    return multilateral.geary_khamis(_read_monthly_unit_values(spark, data_dir))


def time_product_dummy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the index using a regression with month and SKU fixed effects."""
    return multilateral.time_product_dummy(_read_monthly_unit_values(spark, data_dir))


def impute_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute gaps in each SKU's monthly prices from its category's price changes rather than forward-filling."""
    return monthly_index.impute_prices(_read_monthly_unit_values(spark, data_dir))


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the year-over-year revenue change into price, volume, SKU entry and SKU exit effects."""
    return monthly_index.compute_revenue_bridge(
        _read_monthly_unit_values(spark, data_dir)
    )


def _read_monthly_unit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_index.compute_unit_values(common.read_facts(spark, data_dir))
