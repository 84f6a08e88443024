"""Bilateral monthly price indices per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    first,
    lag,
    lead,
    lit,
    log,
    map_from_entries,
    posexplode,
    product,
    struct,
    trunc,
    try_element_at,
    unix_date,
    when,
)

from basketline.functions.columns import sum_columns
from basketline.functions.dates import month_range, month_start, subtract_one_year
from basketline.functions.formulas import (
    COMPONENTS,
    fisher,
    laspeyres,
    paasche,
    pair_components,
    pooled_fisher,
)
from basketline.operators.joins import lookup_join
from basketline.operators.matching import aggregate_sides, build_year_ago_sides
from basketline.schemas import ITEM_KEY
from basketline.sources.scratch import checkpoint


def _history() -> WindowSpec:
    return Window.partitionBy(*ITEM_KEY).orderBy("month_start")


def compute_unit_values(facts: DataFrame) -> DataFrame:
    """Compute revenue, sales and unit value (``price``) per category, SKU and month.

    Only facts with a positive price and positive sales are included.
    """
    price = col("price").cast("double")
    sales = col("sales").cast("double")
    return (
        facts.filter((col("price") > 0) & (col("sales") > 0))
        .groupBy(*ITEM_KEY, month_start("date").alias("month_start"))
        .agg(F.sum(price * sales).alias("revenue"), F.sum(sales).alias("sales"))
        .withColumn("price", col("revenue") / col("sales"))
    )


def impute_prices(unit_values: DataFrame) -> DataFrame:
    """Impute missing prices between each item's first and last month, flagging them with ``is_imputed``.

    A missing price is the previous price scaled by the geometric mean change of the category's items observed in both
    months. If there are none, it is carried forward unchanged. Imputed prices are excluded from that mean.
    """
    month = col("month_start")
    log_price = log("price")
    is_consecutive = add_months(lag(month).over(_history()), 1) == month
    window_columns = {
        "change": when(is_consecutive, log_price - lag(log_price).over(_history())),
        "until": coalesce(add_months(lead(month).over(_history()), -1), month),
    }
    filled = checkpoint(
        unit_values.withColumns(window_columns)
        .select(
            *ITEM_KEY,
            "price",
            "change",
            posexplode(month_range(month, "until")).alias("age", "month_start"),
        )
        .withColumn("is_imputed", col("age") > 0)
    )
    mean_log_change = coalesce(avg(when(~col("is_imputed"), col("change"))), lit(0.0))
    category_changes = filled.groupBy("category_id", "month_start").agg(
        mean_log_change.alias("link")
    )
    gap_window = Window.partitionBy(*ITEM_KEY, add_months(month, -col("age"))).orderBy(
        "age"
    )
    cumulative_change = F.sum(when(col("is_imputed"), col("link")).otherwise(0.0)).over(
        gap_window
    )
    return lookup_join(
        filled, checkpoint(category_changes), ["category_id", "month_start"]
    ).select(
        "category_id",
        "sku_id",
        "month_start",
        (col("price") * exp(cumulative_change)).alias("price"),
        "is_imputed",
    )


def compute_fixed_base_indices(unit_values: DataFrame) -> DataFrame:
    """Compute Laspeyres, Paasche, Fisher and Tornqvist indices against each category's earliest month.

    Every SKU is compared with its own first month. The filter on the category's first month is
    applied after aggregation, so it runs on a small table.
    """
    base_columns = {"base_month": "month_start", "p0": "price", "q0": "sales"}
    log_ratio = log(col("p1") / col("p0"))
    base_mean, current_mean = (
        F.sum(col(weight) * log_ratio) / F.sum(weight) for weight in ("l_den", "p_num")
    )
    return (
        unit_values.withColumns(
            {
                name: first(source).over(_history())
                for name, source in base_columns.items()
            }
        )
        .withColumnsRenamed({"price": "p1", "sales": "q1"})
        .withColumns(pair_components())
        .groupBy("category_id", "base_month", "month_start")
        .agg(
            count("*").alias("matched_skus"),
            *sum_columns(*COMPONENTS),
            (100 * exp((base_mean + current_mean) / 2)).alias("tornqvist"),
        )
        .withColumn(
            "earliest", F.min("base_month").over(Window.partitionBy("category_id"))
        )
        .filter(col("base_month") == col("earliest"))
        .withColumns(
            {"laspeyres": laspeyres(), "paasche": paasche(), "fisher": fisher()}
        )
        .select(
            "category_id",
            "month_start",
            "matched_skus",
            "laspeyres",
            "paasche",
            "fisher",
            "tornqvist",
        )
    )


def compute_chained_fisher(unit_values: DataFrame) -> DataFrame:
    """Compute a chained Fisher index that starts at 100 and links each month to the category's previous month.

    A month with no SKUs in common with the previous one has a null link and carries the index forward.
    """
    lag_columns = {"base_month": "month_start", "p0": "price", "q0": "sales"}
    category_window = Window.partitionBy("category_id").orderBy(
        unix_date("month_start")
    )
    previous_month = F.max("month_start").over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_linked = col("base_month") == col("month_before")
    return (
        unit_values.withColumns(
            {name: lag(source).over(_history()) for name, source in lag_columns.items()}
        )
        .withColumnsRenamed({"price": "p1", "sales": "q1"})
        .withColumns(pair_components())
        .groupBy("category_id", "base_month", "month_start")
        .agg(count("*").alias("skus"), *sum_columns(*COMPONENTS))
        .withColumn("month_before", previous_month)
        .groupBy("category_id", "month_start")
        .agg(
            F.sum(when(is_linked, col("skus")).otherwise(0)).alias("matched_skus"),
            (pooled_fisher(is_linked) / 100).alias("link_ratio"),
        )
        .withColumn(
            "index_value",
            100 * product(coalesce("link_ratio", lit(1.0))).over(category_window),
        )
    )


def compute_revenue_bridge(unit_values: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into price, volume, entry and exit effects.

    Price and volume effects use the Bennet decomposition: each change is weighted by the mean of the other factor.
    """
    in_base = col("rows0") > 0
    in_current = col("rows1") > 0
    p0, q0, p1, q1 = map(col, ("prices0", "sales0", "prices1", "sales1"))
    effects = {
        "revenue_change": col("revenue1") - col("revenue0"),
        "price_effect": when(in_base & in_current, (p1 - p0) * (q0 + q1) / 2).otherwise(
            0
        ),
        "volume_effect": when(
            in_base & in_current, (q1 - q0) * (p0 + p1) / 2
        ).otherwise(0),
        "entry_revenue": when(in_base, 0).otherwise(col("revenue1")),
        "exit_revenue": when(in_current, 0).otherwise(col("revenue0")),
    }
    return (
        aggregate_sides(
            build_year_ago_sides(unit_values.withColumnRenamed("month_start", "date")),
            measure=False,
        )
        .groupBy("category_id", col("date").alias("month_start"))
        .agg(
            (F.max(in_base) & F.max(in_current)).alias("comparable"),
            *[
                F.round(F.sum(effect), 4).alias(name)
                for name, effect in effects.items()
            ],
        )
        .filter("comparable")
        .drop("comparable")
    )


def compute_base_effects(levels: DataFrame) -> DataFrame:
    """Decompose a monthly index's year-over-year change into carry-over and current-year effects.

    ``carry_over_pct`` is the change from the year-ago month to last December, and
    ``new_change_pct`` is the change since December. Compounded, they give ``yoy_pct``.
    """
    history = collect_list(struct("month_start", "index_value")).over(
        Window.partitionBy("category_id")
    )
    level = col("index_value")
    year_ago = try_element_at("history", subtract_one_year("month_start"))
    december = try_element_at("history", add_months(trunc("month_start", "year"), -1))
    ratios = {
        "yoy_pct": level / year_ago,
        "carry_over_pct": december / year_ago,
        "new_change_pct": level / december,
    }
    return (
        levels.withColumn("history", map_from_entries(history))
        .select(
            "category_id",
            "month_start",
            *[(100 * ratio - 100).alias(name) for name, ratio in ratios.items()],
        )
        .dropna()
    )
