"""Individual pipeline steps, in execution order, for tracing a published value back to its source quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from basketline.functions import dates, formulas, labels
from basketline.functions.prices import is_valid_price, summary_geometric_mean
from basketline.operators import cleaning, daily_index, matching, products, series
from basketline.plans import common
from basketline.plans.upkeep import query_stored_tables
from basketline.schemas import (
    FACT_SCHEMA,
    FACT_KEY,
    LEVEL_KEY,
    PRICE,
    QUOTE_SCHEMA,
    SERIES_KEY,
)
from basketline.sources import csv_files, landing
from basketline.sources.tables import conform_to_schema
from basketline.sources.warehouse import Warehouse
from basketline.workflows import stages

LATEST_FIGURES = """
SELECT dimension_id, index_type, max(date) AS date, max_by(yoy_pct, date) AS yoy_pct
FROM (
    SELECT dimension_id, index_type, date, double(avg(yoy_pct)) AS yoy_pct
    FROM index_result WHERE dimension = :dimension GROUP BY ALL
)
GROUP BY dimension_id, index_type
"""


def write_quotes_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to the landing area and return the quote count per monthly partition."""
    landing_dir = Warehouse.temporary(spark).landing
    csv_files.write_monthly_quotes(common.read_quotes(spark, data_dir), landing_dir)
    return (
        csv_files.read_monthly_quotes(spark, landing_dir)
        .groupBy("ym")
        .agg(count("*").alias("quote_count"))
    )


def source_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files and their sizes as reported by the file system."""
    return landing.create_files_df(
        spark,
        common.create_warehouse_with_landed_files(spark, data_dir).register.files(),
    )


def filter_valid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw quotes that have a valid price."""
    return (
        common.read_quotes(spark, data_dir)
        .filter(is_valid_price("price"))
        .select(*QUOTE_SCHEMA.names)
    )


def parse_quote_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the feed with its quote count and parsed date."""
    date_counts = (
        common.read_quotes(spark, data_dir)
        .groupBy("change_date")
        .agg(count("*").alias("quote_count"))
    )
    return cleaning.with_quote_date(date_counts)


def conform_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform valid quotes to the fact table schema without deduplicating them."""
    return conform_to_schema(
        common.read_valid_quotes(spark, data_dir).withColumnRenamed(
            "product_id", "sku_id"
        ),
        FACT_SCHEMA,
    )


def dedup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid quotes to one row per fact key, with the quote count and unrounded geometric mean price."""
    summaries = cleaning.summarise_quotes(common.read_valid_quotes(spark, data_dir))
    return summaries.select(
        *FACT_KEY, "quote_count", summary_geometric_mean().alias("mean_price"), "sales"
    )


def fixed_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and its stored four-decimal value for facts aggregated from multiple quotes."""
    multi_quote_facts = dedup_quotes(spark, data_dir).filter(col("quote_count") > 1)
    return multi_quote_facts.select(
        *FACT_KEY, "mean_price", col("mean_price").cast(PRICE).alias("price")
    )


def write_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned feed to a copy of the fact table and return monthly totals."""
    table = Warehouse.temporary(spark).facts
    table.replace(common.read_facts(spark, data_dir))
    table.append(cleaning.clean_quotes(common.read_quotes(spark, data_dir)))
    return _summarize_by_month(table.read())


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the fact table with the cleaned feed and return monthly totals."""
    table = Warehouse.temporary(spark).facts
    table.replace(common.read_facts(spark, data_dir))
    table.replace(cleaning.clean_quotes(common.read_quotes(spark, data_dir)))
    return _summarize_by_month(table.read())


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts for every day in the stored date range, with zero for missing days."""
    daily_counts = (
        common.read_facts(spark, data_dir)
        .groupBy("date")
        .agg(count("*").alias("fact_rows"))
    )
    calendar = daily_counts.select(
        explode(dates.date_range(F.min("date"), F.max("date"))).alias("date")
    )
    return calendar.join(daily_counts, "date", "left").fillna(0)


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts for every month in the stored date range, with zero for missing months."""
    by_month = common.read_facts(spark, data_dir).groupBy(
        dates.month_start("date").alias("month_start")
    )
    monthly_counts = by_month.agg(count("*").alias("fact_rows"))
    spine = dates.month_range(F.min("month_start"), F.max("month_start"))
    calendar = monthly_counts.select(spine.alias("spine")).select(
        explode("spine").alias("month_start")
    )
    return calendar.join(monthly_counts, "month_start", "left").fillna(0)


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (SKU, category) pairs in the stored facts with their last-seen dates."""
    return products.get_product_categories(common.read_facts(spark, data_dir))


def product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for every (SKU, category) pair, including historical pairs."""
    label_columns = {
        "name": labels.product_name("sku_id"),
        "category_name": labels.category_name("category_id"),
    }
    return (
        distinct_products(spark, data_dir).drop("last_seen").withColumns(label_columns)
    )


def write_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product dimension from the stored facts, write it and read it back."""
    table = Warehouse.temporary(spark).products
    table.replace(products.derive_products(common.read_facts(spark, data_dir)))
    return table.read()


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored facts to the tracked categories."""
    return daily_index.filter_by_categories(
        common.read_facts(spark, data_dir), common.read_tracked(spark, data_dir)
    )


def add_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored date to the date one year later, for which it is the base period."""
    fact_dates = common.read_facts(spark, data_dir).select("date").distinct()
    return fact_dates.withColumn("base_for", dates.year_later("date"))


def base_period_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts as base-period prices and sales, with dates shifted forward one year."""
    return matching.to_base_period(common.read_facts(spark, data_dir))


def match_year_ago_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matched sample by SKU only, so a SKU that changed category still matches."""
    return matching.build_matched_pairs(common.read_facts(spark, data_dir), ["sku_id"])


def price_math(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Fisher and Jevons index components for each SKU and day."""
    return common.read_matched(spark, data_dir).select(
        *FACT_KEY, *formulas.COMPONENTS, *formulas.JEVONS_COMPONENTS
    )


def laspeyres_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Laspeyres index (weighted by year-ago sales), per category and overall."""
    levels = daily_index.level_sums(
        common.read_matched(spark, data_dir), "l_num", "l_den"
    )
    return levels.select(*LEVEL_KEY, formulas.laspeyres().alias("index_value"))


def paasche_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Paasche index (weighted by current-period sales), per category and overall."""
    levels = daily_index.level_sums(
        common.read_matched(spark, data_dir), "p_num", "p_den"
    )
    return levels.select(*LEVEL_KEY, formulas.paasche().alias("index_value"))


def fisher_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled Fisher index per category and month. Unlike a mean of daily indices, it is sales-weighted."""
    grouped = common.read_matched(spark, data_dir).groupBy(
        "category_id", dates.month_start("date").alias("month_start")
    )
    return grouped.agg(formulas.pooled_fisher().alias("index_value"))


def union_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded Fisher series for every category and overall, including days with an undefined index."""
    return daily_index.compute_fisher_levels(common.read_matched(spark, data_dir))


def fisher_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category series from ``union_levels``."""
    return series.filter_by_dimension(union_levels(spark, data_dir), labels.CATEGORY)


def fisher_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall series from ``union_levels``."""
    return series.filter_by_dimension(union_levels(spark, data_dir), labels.OVERALL)


def drop_undefined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows from ``union_levels`` whose index is undefined and can't be published."""
    return daily_index.drop_undefined(union_levels(spark, data_dir))


def label_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and round the publishable rows of all categories to match the result table."""
    return common.cast_decimals_to_double(
        daily_index.to_result_rows(drop_undefined(spark, data_dir))
    )


def write_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the index stage for all categories with the Jevons calculator and return the result table."""
    warehouse = Warehouse.temporary(spark)
    stages.index(warehouse, common.read_facts(spark, data_dir), calculator="jevons")
    return common.cast_decimals_to_double(warehouse.results.read())


def query_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published value for each category using a parameterized SQL query."""
    return query_stored_tables(
        spark, data_dir, LATEST_FIGURES, dimension=labels.CATEGORY
    )


def select_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows of the overall series."""
    return series.filter_by_dimension(
        common.read_results(spark, data_dir), labels.OVERALL
    )


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all published rows sorted by series key and date."""
    return common.read_results(spark, data_dir).orderBy(*SERIES_KEY, "date")


def yoy_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published data point with its change from the previous point."""
    steps = series.with_steps(
        series.compute_daily_points(common.read_results(spark, data_dir), "yoy_pct"),
        "yoy_pct",
    )
    return steps.withColumns(
        {name: col(name).cast("double") for name in ("yoy_pct", "step")}
    )


def period_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each published date to its week, month and ``ym`` partition."""
    period_columns = {
        "week_start": dates.period_start("date", "W"),
        "month_start": dates.period_start("date", "M"),
        "ym": dates.year_month("date"),
    }
    return (
        common.read_results(spark, data_dir)
        .select("date")
        .distinct()
        .withColumns(period_columns)
    )


def _summarize_by_month(facts: DataFrame) -> DataFrame:
    return facts.groupBy(dates.year_month("date").alias("ym")).agg(
        count("*").alias("fact_rows"), F.sum("sales").alias("units")
    )
