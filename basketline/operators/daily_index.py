"""Daily indices per category and overall.

``matched`` is the output of ``matching.compute_year_ago_totals``. The overall index pools the components of
all categories, including those whose own index is undefined; it is never a mean of category indices.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, when

from basketline.functions import labels
from basketline.functions.columns import sum_columns
from basketline.functions.formulas import (
    COMPONENTS,
    JEVONS_COMPONENTS,
    fisher,
    jevons,
    laspeyres,
    paasche,
    pooled_fisher,
)
from basketline.functions.prices import is_finite
from basketline.operators.grouping import transform_by_key
from basketline.operators.joins import lookup_join
from basketline.operators.matching import (
    build_month_ago_sides,
    pair_sums,
    aggregate_sides,
)
from basketline.schemas import ITEM_KEY, LEVEL_KEY, RESULT_SCHEMA
from basketline.sources.tables import conform_to_schema

Categories = DataFrame | Collection[int] | None

_MAX_ISIN_CATEGORIES = 1000


def get_tracked_categories(hierarchy: DataFrame) -> DataFrame:
    """Return the ids of the categories included in the published index."""
    return hierarchy.filter("tracked").select("category_id")


def filter_by_categories(facts: DataFrame, categories: Categories) -> DataFrame:
    """Filter facts to ``categories``: a DataFrame or collection of ids, or None to keep all."""
    if categories is None:
        return facts
    if isinstance(categories, DataFrame):
        # Unlike a join, an isin filter on a short id list is pushed down to the Parquet scan.
        category_rows = categories.select("category_id").take(_MAX_ISIN_CATEGORIES + 1)
        if len(category_rows) <= _MAX_ISIN_CATEGORIES:
            return filter_by_categories(
                facts, [category_id for (category_id,) in category_rows]
            )
        filtered = lookup_join(
            facts, categories.select("category_id"), ["category_id"], "left_semi"
        )
        return filtered.select(*facts.columns)
    return facts.filter(col("category_id").isin(*categories))


def sum_by_category(matched: DataFrame, *measures: str) -> DataFrame:
    return matched.groupBy("date", "category_id").agg(*sum_columns(*measures))


def level_sums(
    matched: DataFrame, *measures: str, within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``measures`` per date at the category and overall levels, labelled with dimension and dimension_id."""
    is_overall = grouping("category_id") == 1
    overall_keys = [*within, "date"]
    category_keys = [*within, "date", "category_id"]
    return (
        matched.groupBy(*category_keys)
        .agg(*sum_columns(*measures))
        .groupingSets([category_keys, overall_keys], *category_keys)
        .agg(
            when(is_overall, labels.OVERALL)
            .otherwise(labels.CATEGORY)
            .alias("dimension"),
            *sum_columns(*measures),
        )
        .withColumn(
            "dimension_id",
            coalesce(col("category_id").cast("string"), lit(labels.OVERALL_ID)),
        )
        .select(*within, *LEVEL_KEY, *measures)
    )


def detailed_sums(matched: DataFrame, *measures: str) -> DataFrame:
    """Compute the ``level_sums`` totals plus totals per date and SKU in a single pass."""
    dimension = when(grouping("sku_id") == 0, labels.SKU).when(
        grouping("category_id") == 0, labels.CATEGORY
    )
    dimension_id = coalesce("sku_id", "category_id").cast("string")
    return (
        matched.groupingSets(
            [["date", "sku_id"], ["date", "category_id"], ["date"]],
            "date",
            "sku_id",
            "category_id",
        )
        .agg(
            dimension.otherwise(labels.OVERALL).alias("dimension"),
            *sum_columns(*measures),
        )
        .withColumn("dimension_id", coalesce(dimension_id, lit(labels.OVERALL_ID)))
        .select(*LEVEL_KEY, *measures)
    )


def compute_fisher_levels(matched: DataFrame) -> DataFrame:
    """Compute the unrounded Fisher ``index_value`` for each level and date with matched pairs, null where undefined."""
    return level_sums(matched, *COMPONENTS).select(
        *LEVEL_KEY, fisher().alias("index_value")
    )


def drop_undefined(levels: DataFrame) -> DataFrame:
    return levels.dropna(subset=["index_value"])


def to_result_rows(levels: DataFrame, index_type: str = labels.FISHER_YOY) -> DataFrame:
    """Conform index levels to the result schema. Rounding is deferred to this step; ``mom_pct`` is 0 if absent."""
    derived_cols = {"index_type": lit(index_type), "yoy_pct": col("index_value") - 100}
    if "mom_pct" not in levels.columns:
        derived_cols["mom_pct"] = lit(0)
    return conform_to_schema(levels.withColumns(derived_cols), RESULT_SCHEMA)


def compute_overall_fisher(matched: DataFrame) -> DataFrame:
    """Compute the daily Fisher index for the whole panel, keeping undefined days as nulls."""
    return (
        matched.groupBy("date")
        .agg(pooled_fisher().alias("index_value"))
        .withColumn("yoy_pct", F.round(col("index_value") - 100, 4))
    )


def compute_category_components(matched: DataFrame) -> DataFrame:
    """Sum the components per date and category, and derive the Laspeyres, Paasche and Fisher indices."""
    indices = {"laspeyres": laspeyres(), "paasche": paasche(), "fisher": fisher()}
    return sum_by_category(matched, "pair_count", *COMPONENTS).withColumns(indices)


def compute_sku_fisher(matched: DataFrame) -> DataFrame:
    """Compute the Fisher index per SKU and day, dropping rows where it is undefined."""
    indices = matched.groupBy("date", "sku_id").agg(
        pooled_fisher().alias("index_value")
    )
    return drop_undefined(indices).select(
        "date",
        lit(labels.SKU).alias("dimension"),
        col("sku_id").cast("string").alias("dimension_id"),
        lit(labels.FISHER_YOY).alias("index_type"),
        "index_value",
    )


def compute_jevons_levels(matched: DataFrame) -> DataFrame:
    """Compute the unweighted Jevons index per level and date, using pairs where both prices are positive."""
    return level_sums(
        matched.filter(col("priced_pairs") > 0), *JEVONS_COMPONENTS
    ).select(
        *LEVEL_KEY,
        lit(labels.JEVONS).alias("index_type"),
        col("priced_pairs").alias("pair_count"),
        jevons().alias("index_value"),
    )


def compute_fisher_or_jevons_levels(matched: DataFrame) -> DataFrame:
    """Compute the Fisher index, falling back to Jevons for rows that lack the sales to define it."""
    levels = level_sums(matched, *COMPONENTS, *JEVONS_COMPONENTS).select(
        *LEVEL_KEY,
        when(fisher().isNull(), labels.JEVONS)
        .otherwise(labels.FISHER_YOY)
        .alias("index_type"),
        coalesce(fisher(), jevons()).alias("index_value"),
    )
    return drop_undefined(levels)


def month_over_month(facts: DataFrame) -> DataFrame:
    """Compute the Fisher change from the same day of the previous month, for each level and date with facts."""
    both_sides = transform_by_key(
        facts,
        ITEM_KEY,
        lambda df: aggregate_sides(build_month_ago_sides(df), measure=False),
    )
    totals = both_sides.filter(col("rows1") > 0).withColumns(pair_sums())
    return level_sums(totals, "pair_count", *COMPONENTS).select(
        *LEVEL_KEY, "pair_count", F.round(fisher() - 100, 4).alias("mom_pct")
    )


def compute_basket_weighted_index(
    matched: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Average the category indices using fixed household weights, renormalised over the categories present."""
    weight = col("basket_weight")
    weights = hierarchy.filter((weight > 0) & is_finite(weight)).select(
        "category_id", weight
    )
    indices = drop_undefined(
        sum_by_category(matched, *COMPONENTS).withColumn("index_value", fisher())
    )
    return (
        indices.join(weights, "category_id")
        .groupBy("date")
        .agg(
            count("*").alias("category_count"),
            F.sum(weight).alias("weight_used"),
            (F.sum(weight * col("index_value")) / F.sum(weight)).alias("index_value"),
        )
    )
