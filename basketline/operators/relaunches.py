"""Link products across relaunches, where a new product id often masks a price increase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if, least

from basketline.functions.columns import sum_columns
from basketline.functions.dates import DateSpan
from basketline.functions.formulas import pooled_fisher
from basketline.operators.joins import lookup_join
from basketline.operators.matching import (
    is_matched,
    pair_sums,
    aggregate_sides,
    build_year_ago_sides,
)
from basketline.sources.scratch import checkpoint


def find_family_origins(catalog: DataFrame) -> DataFrame:
    """Find each relaunched product's ``origin``: the root of its replacement chain, or the smallest id in its cycle.

    A product replaces at most one other, so a family has exactly one origin. Products that replace
    nothing are their own origin and are omitted.

    Uses pointer jumping: each product tracks an ancestor (``ahead``) and the minimum id visited (``lowest``),
    and each iteration doubles the distance covered. Once the distinct target count stops shrinking, all targets
    are roots or on cycles. Once no minimum id decreases either, every cycle has been fully traversed.
    """
    product_ids = catalog.select(col("product_id").alias("ahead"))
    edges = catalog.filter(col("replaces_id") != col("product_id")).select(
        "product_id",
        col("replaces_id").alias("ahead"),
        col("product_id").alias("lowest"),
    )
    pointers = checkpoint(lookup_join(edges, product_ids, ["ahead"], "left_semi"))
    previous_target_count = None
    while True:
        next_hops = pointers.select(
            col("product_id").alias("ahead"),
            col("ahead").alias("next"),
            col("lowest").alias("next_lowest"),
        )
        pointers = checkpoint(
            lookup_join(pointers, next_hops, ["ahead"], "left").select(
                "product_id",
                coalesce("next", "ahead").alias("ahead"),
                least("lowest", "next_lowest").alias("lowest"),
                coalesce("next_lowest", "ahead").alias("origin"),
                (col("next_lowest") < col("lowest")).alias("fell"),
            )
        )
        target_count, updated_count = pointers.agg(
            count_distinct("ahead"), count_if("fell")
        ).first()
        if target_count == previous_target_count and not updated_count:
            return pointers.select("product_id", "origin")
        previous_target_count = target_count


def build_product_families(catalog: DataFrame) -> DataFrame:
    """Return every product with its family's smallest id and size; an unlinked product forms its own family."""
    members = (
        catalog.select("product_id")
        .join(find_family_origins(catalog), "product_id", "left")
        .withColumn("origin", coalesce("origin", "product_id"))
    )
    families = members.groupBy("origin").agg(
        F.min("product_id").alias("family_id"), count("*").alias("family_size")
    )
    return lookup_join(members, checkpoint(families), ["origin"]).drop("origin")


def compute_family_fisher(
    facts: DataFrame, catalog: DataFrame, span: DateSpan | None = None
) -> DataFrame:
    """Compute the daily Fisher index, matching each row with all year-ago rows in its product family.

    SKU totals are summed per family before they are multiplied, so large families cause no join fan-out.
    """
    origins = find_family_origins(catalog).withColumnRenamed("product_id", "sku_id")
    additive_cols = [
        f"{name}{side}"
        for name in ("rows", "prices", "sales", "revenue")
        for side in (0, 1)
    ]
    sku_totals = aggregate_sides(build_year_ago_sides(facts, span), ["sku_id"]).select(
        "date", "sku_id", *additive_cols
    )
    return (
        lookup_join(sku_totals, origins, ["sku_id"], "left")
        .groupBy("date", coalesce("origin", "sku_id"))
        .agg(
            *sum_columns(*additive_cols),
            F.sum(col("rows0") * col("rows1")).alias("own_pairs"),
        )
        .filter(is_matched())
        .withColumns(pair_sums())
        .groupBy("date")
        .agg(
            *sum_columns("pair_count"),
            F.sum(col("pair_count") - col("own_pairs")).alias("linked_pairs"),
            pooled_fisher().alias("index_value"),
        )
    )
