"""Reports from the stored index results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.functions.dates import FREQUENCIES
from basketline.operators import series
from basketline.plans import common
from basketline.sources import csv_files
from basketline.sources.tables import conform_to_schema
from basketline.sources.warehouse import Warehouse


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inflation chart's labelled daily series to the output directory in date order and read them back."""
    chart = Warehouse.temporary(spark).chart
    chart.replace(series.build_chart_lines(common.read_results(spark, data_dir)))
    return chart.read()


def export_index_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all daily results as compressed CSV and read them back."""
    results = common.read_results(spark, data_dir)
    export_dir = Warehouse.temporary(spark).export
    csv_files.write_export(results, export_dir)
    exported = csv_files.read_export(spark, export_dir)
    return conform_to_schema(exported, results.select(*exported.columns).schema)


def resample_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each Fisher series to daily, weekly and monthly averages."""
    return series.resample(
        series.filter_by_index_type(common.read_results(spark, data_dir)), FREQUENCIES
    )


def max_yoy_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the largest jump in each published series and flag it if it exceeds the alert threshold."""
    return series.find_largest_steps(common.read_results(spark, data_dir))


def rolling_index_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 28-day moving average of each published series."""
    return series.compute_trailing_mean(common.read_results(spark, data_dir))
