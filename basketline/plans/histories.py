"""Queries over per-SKU price histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import daily_index, panel, promotions
from basketline.operators.matching import get_comparable_span, compute_year_ago_totals
from basketline.plans import common


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense panel, filling each SKU's missing dates with its last observed price and zero sales."""
    return panel.forward_fill(_read_panel(spark, data_dir))


def nearest_day_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index with a seven-day lookback from the year-ago date, to include sparsely quoted SKUs."""
    return panel.compute_nearest_day_fisher(_read_panel(spark, data_dir))


def filled_jevons_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted Jevons index on the forward-filled panel, keeping out-of-stock products in the sample."""
    return panel.compute_filled_jevons(_read_panel(spark, data_dir))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each SKU's history into price spells (consecutive observations at the same price)."""
    return panel.compute_price_spells(_read_panel(spark, data_dir))


def price_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and magnitude of price changes per category and month."""
    return panel.compute_change_frequency(_read_panel(spark, data_dir))


def promotion_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute promotion frequency, promoted revenue share and mean discount per category and month."""
    return promotions.compute_monthly_intensity(_read_panel(spark, data_dir))


def regular_price_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily index at regular prices to exclude the effect of temporary promotions."""
    regular_price_facts = promotions.to_regular_price_facts(
        _read_panel(spark, data_dir)
    )
    matched_totals = compute_year_ago_totals(
        regular_price_facts,
        span=get_comparable_span(common.read_facts(spark, data_dir)),
        measure=False,
    )
    return daily_index.drop_undefined(daily_index.compute_fisher_levels(matched_totals))


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.build_sku_panel(common.read_facts(spark, data_dir))
