"""Index diagnostics: jump alerts, revisions, coverage, attribution and sampling error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.operators import (
    attribution,
    daily_index,
    revisions,
    robust_index,
    series,
)
from basketline.operators.corrections import get_latest_corrections
from basketline.operators.matching import get_comparable_span, compute_year_ago_totals
from basketline.plans import common
from basketline.sources.inputs import read_table
from basketline.sources.scratch import checkpoint


def jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates when the overall index for the tracked categories changes by more than 50 points."""
    facts = common.read_facts(spark, data_dir)
    tracked_facts = daily_index.filter_by_categories(
        facts, common.read_tracked(spark, data_dir)
    )
    return series.find_overall_jumps(
        daily_index.compute_fisher_levels(
            compute_year_ago_totals(tracked_facts, span=get_comparable_span(facts))
        )
    )


def index_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the overall index's initial next-day release with its final value, including late-arriving quotes."""
    return revisions.compare_first_and_final_index(
        common.read_valid_quotes(spark, data_dir)
    )


def restate_corrected_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category index values that change after applying the latest corrections."""
    latest_corrections = checkpoint(
        get_latest_corrections(read_table(spark, data_dir, "fact_corrections"))
    )
    return revisions.find_restatements(
        common.read_facts(spark, data_dir), latest_corrections
    )


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index's SKU and revenue coverage per category and day."""
    return attribution.compute_match_coverage(common.read_facts(spark, data_dir))


def category_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day's overall inflation into percentage-point contributions by category."""
    return attribution.compute_category_contributions(
        common.read_matched(spark, data_dir)
    )


def inflation_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items whose prices rose or fell year over year, to distinguish broad inflation from a few large changes."""
    return attribution.compute_diffusion_index(common.read_matched(spark, data_dir))


def influential_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten SKUs with the largest effect on each day's overall index, for alert triage."""
    return attribution.find_influential_skus(common.read_matched(spark, data_dir))


def approx_inflation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of product-level inflation per category and month."""
    facts = common.read_facts(spark, data_dir)
    return robust_index.compute_relative_percentiles(facts, get_comparable_span(facts))


def bootstrap_index_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sampling error of each month's index by bootstrapping SKUs."""
    return attribution.estimate_bootstrap_error(common.read_matched(spark, data_dir))
