"""Time-series operations on SKU prices: gap filling, price spells, price changes and indices.

All take the output of ``build_sku_panel``. It has one row per SKU and day, so window partitions are bounded
by the date range regardless of duplicate facts. It is partitioned by SKU, so those windows reuse its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    last,
    lead,
    lit,
    log,
    sequence,
    struct,
    when,
)

from basketline.functions.columns import sum_columns
from basketline.functions.dates import month_start, subtract_one_year, year_later
from basketline.functions.formulas import jevons, pair_components, pooled_fisher
from basketline.functions.prices import rounded_geometric_mean
from basketline.operators.grouping import transform_by_key


def _history() -> WindowSpec:
    return Window.partitionBy("sku_id").orderBy("date")


def build_sku_panel(facts: DataFrame) -> DataFrame:
    """Aggregate facts with a positive price per SKU and day: geometric mean price, total sales, max category id."""
    aggs = (
        F.max("category_id").alias("category_id"),
        rounded_geometric_mean("price").alias("price"),
        *sum_columns("sales"),
    )
    priced_facts = facts.filter(col("price") > 0)
    return transform_by_key(
        priced_facts, ["sku_id"], lambda df: df.groupBy("date", "sku_id").agg(*aggs)
    )


def forward_fill(panel: DataFrame) -> DataFrame:
    """Forward-fill price and category for missing days within each SKU's date range, with zero sales."""
    days_valid = coalesce(datediff(lead("date").over(_history()), "date"), lit(1))
    is_filled = col("age") > 0
    return (
        panel.withColumn("days_valid", days_valid)
        .withColumn("age", explode(sequence(lit(0), col("days_valid") - 1)))
        .select(
            date_add("date", "age").alias("date"),
            "sku_id",
            "category_id",
            "price",
            when(is_filled, 0).otherwise(col("sales")).alias("sales"),
            is_filled.alias("is_filled"),
        )
    )


def with_price_changes(panel: DataFrame) -> DataFrame:
    """Add the date and price of the SKU's previous row, and ``log_change`` from that price."""
    lag_columns = {
        f"previous_{name}": lag(name).over(_history()) for name in ("date", "price")
    }
    ratio = col("price").cast("double") / col("previous_price").cast("double")
    return panel.withColumns(lag_columns).withColumn("log_change", log(ratio))


def compute_price_spells(panel: DataFrame) -> DataFrame:
    """Return each SKU's runs of unchanged price, with the next run's price. Missing days don't end a run."""
    price_changed = ~col("price").eqNullSafe(col("previous_price"))
    return (
        with_price_changes(panel)
        .withColumn(
            "spell",
            count_if(price_changed).over(
                _history().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("sku_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.min("price").alias("price"),
            count("*").alias("observed_days"),
        )
        .withColumn(
            "next_price",
            lead("price").over(Window.partitionBy("sku_id").orderBy("spell")),
        )
        .drop("spell")
    )


def compute_change_frequency(panel: DataFrame) -> DataFrame:
    """Compute the frequency and mean size of day-over-day price changes per category and month."""
    price = col("price")
    previous_price = col("previous_price")
    return (
        with_price_changes(panel)
        .filter(datediff("date", "previous_date") == 1)
        .groupBy("category_id", month_start("date").alias("month_start"))
        .agg(
            count("*").alias("comparisons"),
            count_if(price > previous_price).alias("rises"),
            count_if(price < previous_price).alias("cuts"),
            avg(when(price != previous_price, F.abs("log_change"))).alias(
                "mean_change"
            ),
        )
    )


def compute_nearest_day_fisher(panel: DataFrame, tolerance_days: int = 7) -> DataFrame:
    """Compute the daily Fisher index against each SKU's latest row as of a year ago, within ``tolerance_days``.

    The as-of match uses a window instead of a join: every row is duplicated as a probe dated one year
    earlier, which takes the last observation on or before that date.
    """
    is_probe = col("is_probe")
    window = (
        Window.partitionBy("sku_id")
        .orderBy("day", "is_probe")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    base_columns = {"base_date": "date", "p0": "p1", "q0": "q1"}
    latest = {
        name: last(when(~is_probe, col(source)), True).over(window)
        for name, source in base_columns.items()
    }
    return (
        panel.select(
            "sku_id",
            "date",
            col("price").cast("double").alias("p1"),
            col("sales").alias("q1"),
        )
        .repartition("sku_id")
        .withColumn("is_probe", explode(array(lit(False), lit(True))))
        .withColumn(
            "day", when(is_probe, subtract_one_year("date")).otherwise(col("date"))
        )
        .withColumns(latest)
        .filter(is_probe & (datediff("day", "base_date") <= tolerance_days))
        .withColumns(pair_components())
        .groupBy("date")
        .agg(
            count("*").alias("pair_count"),
            count_if(col("day") == col("base_date")).alias("exact_count"),
            pooled_fisher().alias("index_value"),
        )
    )


def compute_filled_jevons(panel: DataFrame) -> DataFrame:
    """Compute the unweighted year-over-year Jevons index per category on the forward-filled panel.

    With no gaps, the year-ago row is at a lag of 365 or 366, so no additional shuffle is needed to find it.
    """
    row = struct("date", "category_id", "price", "is_filled")
    price = col("price")
    base_price = col("base.price")
    log_ratio = log(price.cast("double") / base_price.cast("double"))
    return (
        forward_fill(panel)
        .withColumn("row", row)
        .withColumn(
            "candidates",
            array(*[lag("row", days).over(_history()) for days in (365, 366)]),
        )
        .withColumn("base", explode("candidates"))
        .filter(
            (year_later("base.date") == col("date"))
            & (col("base.category_id") == col("category_id"))
        )
        .groupBy("date", "category_id")
        .agg(
            count("*").alias("pair_count"),
            count_if(col("is_filled") | col("base.is_filled")).alias("filled_pairs"),
            count_if(price > base_price).alias("rising_pairs"),
            jevons(F.sum(log_ratio), count("*")).alias("index_value"),
        )
    )
