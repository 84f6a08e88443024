"""What-if scenarios on the product catalogue, and fault injection on the quote feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from basketline.operators import daily_index, faults
from basketline.operators.feed_lines import QUOTE_FIELDS
from basketline.operators.matching import compute_year_ago_totals
from basketline.operators.scenarios import Scenario
from basketline.plans import common
from basketline.sources.inputs import read_table
from basketline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def expand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenario rate for each product and day, and report days with a missing rate."""
    scenario = _read_scenario(spark, data_dir)
    catalog = common.read_catalog(spark, data_dir)
    _write_findings(
        scenario.category_rates(catalog).filter(isnull("rate")).drop("rate"),
        "days_without_rate",
    )
    return scenario.product_rates(catalog)


def attach_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scenario coverage: the rate and product count for each catalogue category and day."""
    return _read_scenario(spark, data_dir).category_rates(
        common.read_catalog(spark, data_dir)
    )


def compound_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice the catalogue by compounding daily rates, and report products that can't be repriced."""
    scenario = _read_scenario(spark, data_dir)
    catalog = common.read_catalog(spark, data_dir)
    _write_findings(scenario.rejected_products(catalog), "rejected_products")
    return scenario.prices(catalog)


def scenario_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repriced catalogue as a quote feed that can be landed and loaded in full mode."""
    return _read_scenario(spark, data_dir).quotes(common.read_catalog(spark, data_dir))


def scenario_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year index for the repriced catalogue."""
    facts = _read_scenario(spark, data_dir).category_facts(
        common.read_catalog(spark, data_dir)
    )
    return daily_index.drop_undefined(
        daily_index.compute_fisher_levels(
            compute_year_ago_totals(facts, ["category_id"], measure=False)
        )
    )


def corrupt_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with a seeded 1% sample of each month's prices corrupted."""
    return faults.corrupt_prices(
        common.read_quotes(spark, data_dir).select(*QUOTE_FIELDS)
    ).select(
        "ym",
        "product_id",
        "category_id",
        "change_date",
        "sales",
        "original_price",
        "price",
        "corrupted",
    )


def duplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed plus exact duplicates of a seeded 0.5% sample of each month's quotes."""
    quotes = common.read_quotes(spark, data_dir).select(*QUOTE_FIELDS)
    return faults.duplicate_quotes(quotes).select("ym", *QUOTE_FIELDS, "is_copy")


def fault_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in the overall and category indices when 1%, 5% and 20% of the quotes are faulty."""
    return faults.compute_index_sensitivity(common.read_quotes(spark, data_dir))


def _read_scenario(spark: SparkSession, data_dir: str) -> Scenario:
    return Scenario(read_table(spark, data_dir, "category_rates"))


def _write_findings(findings: DataFrame, name: str) -> None:
    """Write findings to an output folder and, if there are any, log a warning with the count and path."""
    spark = findings.sparkSession
    path = f"{Warehouse.temporary(spark).output}/{name}"
    findings.write.parquet(path)
    if count := spark.read.schema(findings.schema).parquet(path).count():
        log.warning("%s: %d, listed in %s", name.replace("_", " "), count, path)
