"""Derive, deduplicate and upsert the product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from basketline.functions.labels import FIRST_SKU_ID, category_name, product_name

_ATTRIBUTES = ("name", "category_id", "category_name")


def get_product_categories(facts: DataFrame) -> DataFrame:
    """Return each distinct SKU and category pair with its ``last_seen`` date."""
    return facts.groupBy("sku_id", "category_id").agg(F.max("date").alias("last_seen"))


def derive_products(facts: DataFrame, first_sku_id: int = FIRST_SKU_ID) -> DataFrame:
    """Build one labelled row per SKU with its most recent category, breaking ties by the highest category id."""
    return (
        get_product_categories(facts)
        .groupBy("sku_id")
        .agg(
            F.max(struct("last_seen", "category_id"))["category_id"].alias(
                "category_id"
            )
        )
        .select(
            "sku_id",
            product_name("sku_id", first_sku_id).alias("name"),
            "category_id",
            category_name("category_id").alias("category_name"),
        )
    )


def get_current_products(inserts: DataFrame) -> DataFrame:
    """Return the latest record for each SKU by ``insert_no``, with its version count."""
    return (
        inserts.groupBy("sku_id")
        .agg(
            max_by(struct(*_ATTRIBUTES), "insert_no").alias("latest"),
            count("*").alias("version_count"),
        )
        .select("sku_id", "latest.*", "version_count")
    )


def get_expected_categories(inserts: DataFrame) -> DataFrame:
    """Return each SKU's current category in the product dimension."""
    return inserts.groupBy("sku_id").agg(
        max_by("category_id", "insert_no").alias("expected_category_id")
    )


def merge_products(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert by SKU; ``outcome`` records whether a row was "kept", "inserted" or "replaced"."""
    old = existing.select("sku_id", struct(*_ATTRIBUTES).alias("old"))
    new = incoming.select("sku_id", struct(*_ATTRIBUTES).alias("new"))
    outcome = (
        when(isnull("new"), "kept")
        .when(isnull("old"), "inserted")
        .otherwise("replaced")
    )
    return (
        old.join(new, "sku_id", "full")
        .withColumn("merged", coalesce("new", "old"))
        .select("sku_id", "merged.*", outcome.alias("outcome"))
    )


def build_category_history(facts: DataFrame) -> DataFrame:
    """Build each SKU's SCD Type 2 category history; ``valid_to`` is exclusive, or null for the current row."""
    sku_window = Window.partitionBy("sku_id").orderBy("valid_from")
    return (
        facts.groupBy("sku_id", col("date").alias("valid_from"))
        .agg(F.max("category_id").alias("category_id"))
        .withColumn("previous", lag("category_id").over(sku_window))
        .filter(~col("category_id").eqNullSafe(col("previous")))
        .select(
            "sku_id",
            "valid_from",
            lead("valid_from").over(sku_window).alias("valid_to"),
            "category_id",
        )
    )
