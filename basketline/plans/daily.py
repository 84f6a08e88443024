"""Queries for the published daily year-over-year index, its variants and its components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketline.operators import (
    cleaning,
    daily_index,
    hierarchy,
    relaunches,
    robust_index,
)
from basketline.operators.matching import (
    get_comparable_span,
    build_matched_pairs,
    compute_year_ago_totals,
)
from basketline.plans import common
from basketline.sources.warehouse import Warehouse
from basketline.workflows import modes, stages


def yoy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published daily Fisher index per tracked category and overall, check for jumps and store it."""
    warehouse = Warehouse.temporary(spark)
    stages.index(
        warehouse,
        common.read_facts(spark, data_dir),
        common.read_tracked(spark, data_dir),
    )
    return common.cast_decimals_to_double(warehouse.results.read())


def publish_detailed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the index and report stages on a warehouse copy, with SKU rows and month-over-month changes."""
    warehouse = Warehouse.temporary(spark)
    warehouse.facts.replace(common.read_facts(spark, data_dir))
    warehouse.results.replace(common.read_results(spark, data_dir))
    settings = modes.Settings(
        common.read_tracked(spark, data_dir), sku_rows=True, month_over_month=True
    )
    for stage in ("index", "report"):
        modes.run_stage(warehouse, stage, settings)
    return common.cast_decimals_to_double(warehouse.results.read())


def annual_fisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one Fisher series for the whole panel, matching SKUs across category changes."""
    return daily_index.compute_overall_fisher(
        common.read_matched(spark, data_dir, ["sku_id"])
    )


def match_year_ago(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matched sample by pairing each fact with its year-ago price and sales."""
    return build_matched_pairs(common.read_facts(spark, data_dir))


def index_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four additive components and the Laspeyres, Paasche and Fisher indices per category and day."""
    return daily_index.compute_category_components(common.read_matched(spark, data_dir))


def yoy_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year index per SKU and day."""
    return daily_index.compute_sku_fisher(common.read_matched(spark, data_dir))


def jevons_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted price level per category and day directly from the quotes."""
    return cleaning.compute_category_price_levels(common.read_quotes(spark, data_dir))


def jevons_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted Jevons index from raw quotes, for feeds with missing or unreliable sales."""
    priced_quotes = cleaning.filter_priced_quotes(common.read_quotes(spark, data_dir))
    facts = cleaning.build_daily_facts(priced_quotes.withColumn("sales", lit(0)))
    return daily_index.compute_jevons_levels(
        compute_year_ago_totals(facts, measure=False)
    )


def index_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Fisher index, falling back to Jevons where sales are insufficient to reduce publication gaps."""
    return daily_index.compute_fisher_or_jevons_levels(
        common.read_matched(spark, data_dir)
    )


def mom_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Fisher price change against the same day of the previous month."""
    return daily_index.month_over_month(common.read_facts(spark, data_dir))


def basket_weighted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a CPI-style headline index from category indices, using household weights instead of revenue."""
    return daily_index.compute_basket_weighted_index(
        common.read_matched(spark, data_dir), common.read_tree(spark, data_dir)
    )


def category_tree_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index for every node in the category hierarchy."""
    return hierarchy.compute_hierarchy_fisher(
        common.read_matched(spark, data_dir), common.read_tree(spark, data_dir)
    )


def screened_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index with and without pairs whose price changed more than fourfold."""
    facts = common.read_facts(spark, data_dir)
    return robust_index.compute_screened_levels(facts, get_comparable_span(facts))


def core_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted-median and 10% trimmed-mean inflation, which are robust to outlier price changes."""
    facts = common.read_facts(spark, data_dir)
    return robust_index.core_inflation(facts, get_comparable_span(facts))


def relaunch_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products and their relaunches under new IDs into families."""
    return relaunches.build_product_families(common.read_catalog(spark, data_dir))


def relaunch_linked_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year index with products linked across relaunches."""
    facts = common.read_facts(spark, data_dir)
    return relaunches.compute_family_fisher(
        facts, common.read_catalog(spark, data_dir), get_comparable_span(facts)
    )
