"""Apply a change feed of upserts and deletes to the facts. Delivery is at least once and may be out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from basketline.operators.joins import lookup_join
from basketline.schemas import FACT_SCHEMA, FACT_KEY

UPSERT, DELETE = "upsert", "delete"


def is_valid_correction() -> Column:
    """Return true for a delete, or for an upsert with a positive price and non-negative sales."""
    change_kind = col("change_kind")
    is_valid = (change_kind == DELETE) | (
        (change_kind == UPSERT) & (col("price") > 0) & (col("sales") >= 0)
    )
    return coalesce(is_valid, lit(False))


def get_latest_corrections(corrections: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the most recently issued valid correction per fact key, breaking ties by the highest id."""
    value_cols = [
        when(col("change_kind") == UPSERT, col(name)).alias(name)
        for name in ("price", "sales")
    ]
    latest = F.max(struct("issued_at", "correction_id", "change_kind", *value_cols))
    deduplicated = (
        corrections.filter(is_valid_correction())
        .groupBy(*FACT_KEY)
        .agg(latest.alias("winner"), *extra_aggs)
    )
    return deduplicated.select(
        [f"{name}.*" if name == "winner" else name for name in deduplicated.columns]
    )


def get_upserted_facts(latest_corrections: DataFrame) -> DataFrame:
    return latest_corrections.filter(col("change_kind") == UPSERT).select(
        *FACT_SCHEMA.names
    )


def apply_corrections(facts: DataFrame, latest_corrections: DataFrame) -> DataFrame:
    """Remove all rows for each corrected key and append the upserts, flagged as ``corrected``."""
    if "corrected" not in facts.columns:
        facts = facts.withColumn("corrected", lit(False))
    unchanged = lookup_join(
        facts, latest_corrections.select(*FACT_KEY), FACT_KEY, "left_anti"
    )
    return unchanged.unionByName(
        get_upserted_facts(latest_corrections).withColumn("corrected", lit(True))
    )
