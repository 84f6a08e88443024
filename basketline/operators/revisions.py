"""Index revisions after the first release, caused by late-arriving quotes or fact corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from basketline.functions.dates import anniversary, year_later
from basketline.functions.formulas import fisher, pair_components, pooled_fisher
from basketline.functions.prices import geometric_mean
from basketline.operators.corrections import get_upserted_facts
from basketline.operators.grouping import transform_by_key
from basketline.operators.joins import lookup_join
from basketline.operators.matching import (
    get_comparable_span,
    match_sides,
    build_year_ago_sides,
)
from basketline.schemas import FACT_KEY, ITEM_KEY, PRICE
from basketline.sources.scratch import checkpoint


def compare_first_and_final_index(
    valid_quotes: DataFrame, release_lag_days: int = 1
) -> DataFrame:
    """Compute the daily overall index from the quotes available at first release and from all quotes.

    A single aggregation builds three versions of each fact: final, as of its own release, and as of
    the release a year later. Within an item and anniversary partition, a fact's base-period rows are
    among the two preceding rows, so pairing them needs no extra shuffle.
    """
    landed_date = col("landed_at").cast("date")
    version_filters = {
        "final": lit(True),
        "at_release": landed_date <= date_add("date", release_lag_days),
        "a_year_on": landed_date <= date_add(year_later("date"), release_lag_days),
    }
    partition_cols = ["product_id", "anniversary", "category_id"]
    anniversary_window = Window.partitionBy(*partition_cols).orderBy("date")

    def build_pairs(quotes: DataFrame) -> DataFrame:
        return (
            quotes.groupBy(*partition_cols, "date")
            .agg(
                *[
                    _aggregate_fact_where(condition).alias(version)
                    for version, condition in version_filters.items()
                ]
            )
            .withColumn("row", struct("date", "a_year_on", "final"))
            .withColumn(
                "candidates",
                array(
                    *[lag("row", offset).over(anniversary_window) for offset in (1, 2)]
                ),
            )
            .withColumn("base", explode("candidates"))
            .filter(year_later("base.date") == col("date"))
        )

    in_first_release = isnotnull("base.a_year_on.price") & isnotnull("at_release.price")
    return (
        transform_by_key(
            valid_quotes.withColumn("anniversary", anniversary("date")),
            ["product_id", "anniversary"],
            build_pairs,
        )
        .groupBy("date")
        .agg(
            count_if(in_first_release).alias("first_pairs"),
            count("*").alias("final_pairs"),
            _fisher_between("base.a_year_on", "at_release", in_first_release).alias(
                "first_index"
            ),
            _fisher_between("base.final", "final", lit(True)).alias("final_index"),
        )
    )


def _aggregate_fact_where(condition: Column) -> Column:
    price = geometric_mean(when(condition, col("price"))).cast(PRICE)
    return struct(
        price.alias("price"), F.sum(when(condition, col("sales"))).alias("sales")
    )


def _fisher_between(base: str, current: str, condition: Column) -> Column:
    components = pair_components(
        f"{base}.price", f"{base}.sales", f"{current}.price", f"{current}.sales"
    )
    return fisher(
        **{
            name: F.sum(when(condition, component))
            for name, component in components.items()
        }
    )


def find_restatements(
    facts: DataFrame, corrections: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Return the daily category indices changed by the active corrections, including to or from null.

    Comparisons unaffected by any correction are aggregated once and shared by the old and new
    versions, so this costs only slightly more than a single index run.
    """
    span = get_comparable_span(facts.select("date").union(corrections.select("date")))
    sides, correction_sides = (
        build_year_ago_sides(df.withColumn("stored_on", col("date")), span)
        for df in (facts, corrections)
    )
    affected_keys = correction_sides.groupBy(*FACT_KEY).agg(
        collect_list("stored_on").alias("replaced")
    )  # At most three dates
    versions = (
        when(isnull("replaced"), lit(["both"]))
        .when(array_contains("replaced", col("stored_on")), lit(["old"]))
        .otherwise(lit(["old", "new"]))
    )
    stored_sides = (
        lookup_join(sides, checkpoint(affected_keys), FACT_KEY, "left")
        .withColumn("version", explode(versions))
        .drop("stored_on", "replaced")
    )
    upserted_sides = build_year_ago_sides(get_upserted_facts(corrections)).withColumn(
        "version", lit("new")
    )
    old_index = col("old_index")
    new_index = col("new_index")
    return (
        match_sides(
            stored_sides.unionByName(upserted_sides),
            (*ITEM_KEY, "version"),
            measure=False,
        )
        .groupBy("date", "category_id")
        .agg(
            pooled_fisher(col("version") != "new").alias("old_index"),
            pooled_fisher(col("version") != "old").alias("new_index"),
        )
        .filter(
            (F.abs(old_index - new_index) > tolerance)
            | (old_index.isNull() != new_index.isNull())
        )
    )
