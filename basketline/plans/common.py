"""Input and output helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketline.operators.cleaning import filter_valid_quotes
from basketline.operators.daily_index import get_tracked_categories
from basketline.operators.matching import get_comparable_span, compute_year_ago_totals
from basketline.schemas import ITEM_KEY
from basketline.sources import archive
from basketline.sources.inputs import read_table
from basketline.sources.warehouse import Warehouse


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_facts")


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_results")


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_quotes")


def read_valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_quotes(read_quotes(spark, data_dir))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def read_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "category_tree")


def read_tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_tracked_categories(read_tree(spark, data_dir))


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.filter_landed_lines(read_table(spark, data_dir, "landed_lines"))


def read_matched(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Read all stored facts and compute their matched year-ago totals."""
    facts = read_facts(spark, data_dir)
    return compute_year_ago_totals(facts, keys, get_comparable_span(facts))


def create_warehouse_with_landed_files(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse and restore the archived files to its landing zone."""
    warehouse = Warehouse.temporary(spark)
    archive.restore_files(read_archive(spark, data_dir), warehouse.root)
    return warehouse


def cast_decimals_to_double(results: DataFrame) -> DataFrame:
    """Cast the decimal result columns to double."""
    return results.withColumns(
        {
            name: col(name).cast("double")
            for name in ("index_value", "yoy_pct", "mom_pct")
        }
    )
