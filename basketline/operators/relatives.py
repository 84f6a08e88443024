"""Quantiles of the price relatives ``100 * p1 / p0``, without enumerating every pair of a hot key.

Most keys have few pairs, so their relatives are enumerated directly. For a hot key, one pass over its sorted
prices gives the total pair weight in each bin of relatives. These bins are ranked alongside the enumerated
relatives, and bins containing a target position are split until they are small enough to enumerate.
The cost is linear in a key's distinct prices, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    exists,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from basketline.functions.columns import sum_columns
from basketline.limits import ROWS_PER_TASK, get_limit
from basketline.operators import matching
from basketline.operators.joins import lookup_join, repartition_for_fanout
from basketline.operators.ranking import (
    log_block,
    with_running_totals,
    get_values_at_positions,
)
from basketline.schemas import FACT_KEY
from basketline.sources.scratch import checkpoint, stage

_MAX_ENUMERATED_PAIRS = 16_384
_SPLITS_PER_RANGE = 16
# Relatives closer than this ratio differ only by floating-point error.
_EQUAL_RATIO_THRESHOLD = 1 + 1e-12


def get_relatives_at_positions(
    sides: DataFrame,
    group_exprs: Mapping[str, Column],
    weights: Sequence[str],
    positions: Sequence[Column],
) -> DataFrame:
    """Apply ``ranking.get_values_at_positions`` to the ``relative`` of pairs where both prices are positive.

    ``group_exprs`` must be derived from the fact key. ``weights`` are chosen from ``pair_count``, ``base_revenue``
    (the exact sum of ``p0 * q0``) and ``moment`` (the sum of relatives weighted by base revenue).
    """

    def rank_relatives(*extra_dfs: DataFrame) -> DataFrame:
        combined = enumerated
        for df in extra_dfs:
            combined = combined.union(df.select(*enumerated.columns))
        return get_values_at_positions(
            combined, list(group_exprs), "relative", weights, positions
        )

    sides = sides.filter(col("price") > 0)
    max_pairs = min(_MAX_ENUMERATED_PAIRS, get_limit(sides, ROWS_PER_TASK))
    kind = (
        when(matching.has_one_price_per_side(), "plain")
        .when(col("pair_count") <= max_pairs, "few")
        .otherwise("many")
    )
    prices = [col("low0").alias("price0"), col("low1").alias("price1")]
    totals = matching.match_sides(sides)
    keys = checkpoint(
        totals.select(
            *FACT_KEY, kind.alias("kind"), *prices, "rows0", "rows1", "sales0"
        )
    )

    def get_price_levels(kind: str) -> DataFrame:
        return checkpoint(
            matching.aggregate_by_price(
                sides, keys.filter(col("kind") == kind).select(*FACT_KEY)
            )
        )

    small_key_levels = get_price_levels("few")
    pairs = _select_side(small_key_levels, 0).join(
        _select_side(small_key_levels, 1).hint("merge"), list(FACT_KEY)
    )
    pairs = keys.filter("kind = 'plain'").unionByName(pairs, allowMissingColumns=True)
    enumerated = (
        _with_relative_and_weights(pairs)
        .withColumns(dict(group_exprs))
        .select(*group_exprs, "relative", *weights)
    )
    hot_keys = keys.filter("kind = 'many'")
    if hot_keys.isEmpty():
        return rank_relatives()
    return rank_relatives(
        *_narrow_hot_key_pairs(
            get_price_levels("many").withColumns(dict(group_exprs)),
            list(group_exprs),
            weights,
            rank_relatives,
        )
    )


def _select_side(price_levels: DataFrame, suffix: int) -> DataFrame:
    side = price_levels.filter(col("is_base") == (suffix == 0)).drop("is_base")
    return side.withColumnsRenamed(
        {name: f"{name}{suffix}" for name in ("price", "rows", "sales")}
    )


def _pair_totals(current_price_sum: Column) -> dict[str, Column]:
    """Return the weights for one base price paired with ``rows1`` current rows, given the sum of their prices."""
    return {
        "pair_count": col("rows0") * col("rows1"),
        "base_revenue": col("price0")
        * (col("sales0") * col("rows1")).cast("decimal(19,0)"),
        "moment": 100 * col("sales0") * current_price_sum.cast("double"),
    }


def _with_relative_and_weights(pairs: DataFrame) -> DataFrame:
    price0 = col("price0").cast("double")
    price1 = col("price1").cast("double")
    return pairs.withColumns(
        {"relative": 100 * price1 / price0} | _pair_totals(price1 * col("rows1"))
    )


def _narrow_hot_key_pairs(
    price_levels: DataFrame,
    group_cols: list[str],
    weights: Sequence[str],
    rank_relatives: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the hot keys' pairs near the target positions, and aggregated bins for their remaining pairs."""
    low, high = col("low"), col("high")
    bin_key = [*group_cols, "low", "high"]
    target_bins = initial_ranges = checkpoint(
        _compute_initial_ranges(price_levels, group_cols)
    )
    while True:
        edges = (
            _compute_bin_edges(target_bins, group_cols)
            .union(initial_ranges.select(*group_cols, "high"))
            .distinct()
        )
        edge_totals = stage(
            _compute_totals_at_edges(price_levels, checkpoint(edges), group_cols)
        )
        bin_totals = _compute_bin_totals(edge_totals)
        bins = checkpoint(
            bin_totals.groupBy(*bin_key).agg(
                *sum_columns(*weights), avg("partners").alias("partners")
            )
        )
        bins = bins.withColumn("relative", high)
        quantiles = (
            rank_relatives(bins)
            .groupBy(*group_cols)
            .agg(collect_list("relative").alias("cuts"))
        )
        contains_quantile = exists(
            "cuts", lambda quantile: (low < quantile) & (quantile <= high)
        )
        bins = checkpoint(
            bins.join(quantiles, group_cols).withColumn("wanted", contains_quantile)
        )
        target_bins = bins.filter("wanted")
        if target_bins.filter(
            (col("partners") > _SPLITS_PER_RANGE)
            & (high > low * _EQUAL_RATIO_THRESHOLD)
        ).isEmpty():
            break

    ranks = explode(
        sequence(col("first_rank"), col("first_rank") + col("partners") - 1)
    )
    candidates = (
        lookup_join(bin_totals, target_bins.select(*bin_key), bin_key)
        .withColumn("rank", ranks)
        .drop("rows1")
    )
    current = _select_side(edge_totals, 1).select(
        *FACT_KEY, col("prices_before").alias("rank"), "price1", "rows1"
    )
    return checkpoint(
        _with_relative_and_weights(
            candidates.join(current.hint("merge"), [*FACT_KEY, "rank"])
        )
    ), bins.filter(~col("wanted"))


def _compute_initial_ranges(
    price_levels: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    base, current = (
        when(col("is_base") == is_base, col("price").cast("double"))
        for is_base in (True, False)
    )
    low = 100 * F.min(current) / F.max(base) / _EQUAL_RATIO_THRESHOLD
    high = 100 * F.max(current) / F.min(base) * _EQUAL_RATIO_THRESHOLD
    return price_levels.groupBy(*group_cols).agg(low.alias("low"), high.alias("high"))


def _compute_bin_edges(ranges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return log-spaced bin edges for each range, including both endpoints."""
    low, high = col("low"), col("high")
    inner_edges = [
        low * (high / low) ** (i / _SPLITS_PER_RANGE)
        for i in range(1, _SPLITS_PER_RANGE)
    ]
    return ranges.select(
        *group_cols, explode(array(low, *inner_edges, high)).alias("high")
    )


def _compute_totals_at_edges(
    price_levels: DataFrame, edges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """For each base price and edge, compute totals over the key's current prices whose relative is at most the edge."""
    price = col("price")
    measures = {
        "prices": lit(1),
        "quotes": col("rows"),
        "amount": price * col("rows").cast("decimal(19,0)"),
    }
    current = price_levels.filter(~col("is_base")).withColumns(
        {"place": price.cast("double")} | measures
    )
    probes = lookup_join(
        repartition_for_fanout(price_levels.filter("is_base"), "price"),
        edges,
        group_cols,
    )
    probes = probes.withColumns(
        {"place": price * col("high") / 100} | dict.fromkeys(measures, lit(0))
    )
    events = probes.unionByName(current, allowMissingColumns=True)
    totals = with_running_totals(
        events,
        FACT_KEY,
        ["place", "is_base", "price"],
        list(measures),
        log_block("place", 0.001),
    )
    return totals.select(
        *price_levels.columns, "high", *[f"{name}_before" for name in measures]
    )


def _compute_bin_totals(edge_totals: DataFrame) -> DataFrame:
    """Compute the number of matching current prices (``partners``) and their weights per base price and bin."""
    edge_window = Window.partitionBy(*FACT_KEY, "price0").orderBy("high")

    def diff_from_previous_edge(name: str) -> Column:
        return col(f"{name}_before") - lag(f"{name}_before", default=0).over(
            edge_window
        )

    bin_columns = {
        "low": lag("high", default=0).over(edge_window),
        "first_rank": lag("prices_before", default=0).over(edge_window),
        "partners": diff_from_previous_edge("prices"),
        "rows1": diff_from_previous_edge("quotes"),
        "prices1": diff_from_previous_edge("amount"),
    }
    return (
        _select_side(edge_totals, 0)
        .withColumns(bin_columns)
        .filter("partners > 0")
        .withColumns(_pair_totals(col("prices1")))
    )
