"""In-place table maintenance. Each job is idempotent and rewrites only the data it needs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketline.functions.dates import DateSpan, span_to_months, span_bounds
from basketline.operators import corrections, daily_index
from basketline.operators.daily_index import Categories
from basketline.operators.matching import compute_year_ago_totals
from basketline.operators.products import merge_products
from basketline.sources.scratch import checkpoint
from basketline.sources.tables import PartitionedTable, Table


def backfill(
    result_table: PartitionedTable,
    facts_df: DataFrame,
    span: DateSpan,
    categories: Categories = None,
) -> None:
    """Recompute the index for the dates in ``span``, preserving other dates and rewriting only the affected months.

    ``facts_df`` only needs to cover the span's months and the same months a year earlier (``dates.with_base_months``).
    """
    months = span_to_months(span)
    levels_df = daily_index.compute_fisher_levels(
        compute_year_ago_totals(
            daily_index.filter_by_categories(facts_df, categories), span=span
        )
    )
    recomputed_df = daily_index.to_result_rows(daily_index.drop_undefined(levels_df))
    unchanged_df = result_table.read(months).filter(
        ~col("date").between(*span_bounds(span))
    )
    result_table.revise(months, unchanged_df.unionByName(recomputed_df))


def merge_corrections(
    fact_table: PartitionedTable, corrections_df: DataFrame, quarantine_table: Table
) -> None:
    """Apply upserts and deletes to the affected month partitions, and write invalid ones to ``quarantine_table``."""
    quarantine_table.replace(
        corrections_df.filter(~corrections.is_valid_correction()).distinct()
    )
    latest_corrections_df = checkpoint(
        corrections.get_latest_corrections(corrections_df)
    )
    months = fact_table.partitions_of(latest_corrections_df)
    fact_table.revise(
        months,
        corrections.apply_corrections(fact_table.read(months), latest_corrections_df),
    )


def upsert_products(products: Table, updates_df: DataFrame) -> DataFrame:
    """Upsert rows into the product dimension and return the full dimension with each row's ``outcome``."""
    merged_df = checkpoint(merge_products(products.read(), updates_df))
    products.replace(merged_df)
    return merged_df
