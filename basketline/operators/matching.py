"""Matching facts with those of the same item in an earlier period.

Every current row pairs with every base row of its key, so a key with n rows on each side has n^2
pairs. Index sums factorise, though: sum(p1 * q0) over a key's pairs equals sum(p1) * sum(q0).
``compute_year_ago_totals`` therefore co-locates an item's facts, emits each for both of its comparison
dates and aggregates once. Each fact is shuffled once, with no join and no materialised pairs.

The base side is shifted forward by one calendar year. As a result, 28 February also pairs with the
previous year's 29 February, and 29 February has no year-ago match.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    date_add,
    explode,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from basketline.functions.dates import (
    DateSpan,
    next_month_comparison_dates,
    span_bounds,
    subtract_one_year,
    year_later,
)
from basketline.limits import ROWS_PER_TASK, get_limit
from basketline.operators.grouping import transform_by_key, aggregate_by_key
from basketline.operators.joins import lookup_join, repartition_for_fanout
from basketline.schemas import FACT_KEY, ITEM_KEY, LOT
from basketline.sources.scratch import checkpoint

_CHUNKS_PER_BUCKET = 16


def get_date_span(df: DataFrame) -> DateSpan | None:
    """Return the earliest and latest ``date``, or None if the input is empty."""
    start, end = df.agg(F.min("date"), F.max("date")).first()
    return None if start is None else (start, end)


def get_comparable_span(facts_df: DataFrame) -> DateSpan | None:
    """Return the range of dates that can have a year-ago match.

    This scans one column and avoids shuffling the first year as current rows and the last year as base rows.
    """
    return trim_first_year(get_date_span(facts_df))


def trim_first_year(span: DateSpan | None) -> DateSpan | None:
    if span is None:
        return None
    start, end = span
    return start + min(dt.timedelta(days=365), end - start), end


def build_year_ago_sides(
    facts_df: DataFrame, span: DateSpan | None = None
) -> DataFrame:
    """Emit each fact as a current row and as a base row (``is_base``) dated one year later.

    If ``span`` is given, only comparisons within it are kept, and the scan skips all other facts.
    """
    base_flag = explode(array(lit(False), lit(True)))
    comparison_date = when(col("is_base"), year_later("date")).otherwise(col("date"))
    sides_df = (
        _filter_to_comparison_dates(facts_df, span)
        .withColumn("is_base", base_flag)
        .withColumn("date", comparison_date)
    )
    return (
        sides_df
        if span is None
        else sides_df.filter(col("date").between(*span_bounds(span)))
    )


def _filter_to_comparison_dates(
    facts_df: DataFrame, span: DateSpan | None
) -> DataFrame:
    """Keep facts dated within ``span`` or the same period one year earlier."""
    if span is None:
        return facts_df
    date, (start, end) = col("date"), span_bounds(span)
    return facts_df.filter(
        date.between(start, end)
        | date.between(subtract_one_year(start), date_add(subtract_one_year(end), 1))
    )


def build_month_ago_sides(
    facts_df: DataFrame, span: DateSpan | None = None
) -> DataFrame:
    """Like ``build_year_ago_sides``, but compare with the same day of the previous month, clamped to month end."""
    comparison_dates = concat(
        array("date"), coalesce(next_month_comparison_dates("date"), array())
    )
    exploded_df = facts_df.select(
        "*", posexplode(comparison_dates).alias("_place", "_day")
    )
    sides_df = exploded_df.withColumns(
        {"date": col("_day"), "is_base": col("_place") > 0}
    ).drop("_place", "_day")
    return (
        sides_df
        if span is None
        else sides_df.filter(col("date").between(*span_bounds(span)))
    )


def aggregate_sides(
    sides_df: DataFrame, keys: Sequence[str] = ITEM_KEY, *, measure: bool = True
) -> DataFrame:
    """Aggregate each side by date and key, including unmatched keys. Suffix 0 is the base side and 1 the current.

    Spark prunes unused aggregates. Estimating the partition count evaluates the input an extra time, so pass
    ``measure=False`` if it is expensive to compute.
    """
    price = col("price").cast("double")
    sales = col("sales").cast("double")
    additive_metrics = {
        "rows": lit(1),
        "prices": price,
        "sales": sales,
        "revenue": price * sales,
        "priced": (price > 0).cast("int"),
        "logs": when(price > 0, log(price)).otherwise(0.0),
    }
    aggs = []
    for suffix, side_filter in enumerate((col("is_base"), ~col("is_base"))):
        for name, value in additive_metrics.items():
            aggs.append(
                F.sum(when(side_filter, value).otherwise(0)).alias(f"{name}{suffix}")
            )
        aggs.append(F.min(when(side_filter, col("price"))).alias(f"low{suffix}"))
        aggs.append(F.max(when(side_filter, col("price"))).alias(f"high{suffix}"))
    if not measure:
        return sides_df.groupBy("date", *keys).agg(*aggs)
    return aggregate_by_key(sides_df, ["date", *keys], *aggs, rows_per_group=2)


def is_matched() -> Column:
    return (col("rows0") > 0) & (col("rows1") > 0)


def pair_sums() -> dict[str, Column]:
    """Return expressions for the pair count and the four index components of an ``aggregate_sides`` row."""
    return {
        "pair_count": col("rows0") * col("rows1"),
        "l_num": col("prices1") * col("sales0"),
        "l_den": col("revenue0") * col("rows1"),
        "p_num": col("revenue1") * col("rows0"),
        "p_den": col("prices0") * col("sales1"),
    }


def match_sides(
    sides_df: DataFrame, keys: Sequence[str] = ITEM_KEY, *, measure: bool = True
) -> DataFrame:
    """Return ``aggregate_sides`` totals for keys present on both sides, with Fisher and Jevons components."""
    jevons_sums = {
        "priced_pairs": col("priced0") * col("priced1"),
        "log_ratio_sum": col("logs1") * col("priced0") - col("logs0") * col("priced1"),
    }
    return (
        aggregate_sides(sides_df, keys, measure=measure)
        .filter(is_matched())
        .withColumns(pair_sums() | jevons_sums)
    )


def compute_year_ago_totals(
    facts_df: DataFrame,
    keys: Sequence[str] = ITEM_KEY,
    span: DateSpan | None = None,
    *,
    measure: bool = True,
) -> DataFrame:
    """Compute sums over the year-ago pairs of each date and key. These are the input to every daily index."""
    if not measure or not keys or LOT in facts_df.columns:
        return match_sides(build_year_ago_sides(facts_df, span), keys, measure=measure)

    def compute_totals(df: DataFrame) -> DataFrame:
        return match_sides(build_year_ago_sides(df, span), keys, measure=False)

    return transform_by_key(
        _filter_to_comparison_dates(facts_df, span), keys, compute_totals
    )


def compute_month_ago_totals(
    facts_df: DataFrame, span: DateSpan | None = None
) -> DataFrame:
    """Like ``compute_year_ago_totals``, but over each item's month-ago pairs."""
    if span is not None:
        start, end = span_bounds(span)
        facts_df = facts_df.filter(col("date").between(add_months(start, -1), end))
    return transform_by_key(
        facts_df,
        ITEM_KEY,
        lambda df: match_sides(build_month_ago_sides(df, span), measure=False),
    )


def to_base_period(facts_df: DataFrame, keys: Sequence[str] = ITEM_KEY) -> DataFrame:
    """Return facts as base-period (p0, q0) rows, shifted forward one year to their comparison date."""
    return facts_df.select(year_later("date").alias("date"), *keys, *_period_columns(0))


def build_matched_pairs(
    facts_df: DataFrame, keys: Sequence[str] = ITEM_KEY
) -> DataFrame:
    """Build the matched sample for inspection, with one row per pair. No index depends on it.

    A key with few input rows can produce many pairs, which Spark's skew join handling doesn't detect. Pairs are
    therefore counted per key first, and keys that exceed the per-task limit are split into tiles.
    """

    def join_sides(df: DataFrame, *tile_keys: str) -> DataFrame:
        current_df = df.filter(~col("is_base")).select(
            *join_keys, *tile_keys, *_period_columns(1)
        )
        base_df = df.filter("is_base").select(
            *join_keys, *tile_keys, *_period_columns(0)
        )
        if tile_keys:
            current_df = repartition_for_fanout(current_df, *join_keys, *tile_keys)
            base_df = repartition_for_fanout(base_df, *join_keys, *tile_keys)
        # Force a sort-merge join: facts compress so well that Spark would broadcast millions based on their size on disk.
        return current_df.join(base_df.hint("merge"), [*join_keys, *tile_keys]).select(
            *join_keys, "p0", "q0", "p1", "q1"
        )

    join_keys = ["date", *keys]
    pairs_per_task = get_limit(facts_df, ROWS_PER_TASK)
    sides_df = build_year_ago_sides(facts_df, get_comparable_span(facts_df))
    counts_df = match_sides(sides_df, keys)
    hot_keys_df = checkpoint(
        counts_df.filter(col("pair_count") > pairs_per_task).select(
            *join_keys, "rows0", "rows1"
        )
    )
    if hot_keys_df.isEmpty():
        return join_sides(sides_df)
    tiled_df = _replicate_into_tiles(
        lookup_join(sides_df, hot_keys_df, join_keys),
        join_keys,
        math.isqrt(pairs_per_task) // 2 + 1,
    )
    return join_sides(lookup_join(sides_df, hot_keys_df, join_keys, "left_anti")).union(
        join_sides(tiled_df, "base_lot", "current_lot")
    )


def _replicate_into_tiles(
    sides_df: DataFrame, join_keys: Sequence[str], bucket_size: int
) -> DataFrame:
    """Hash each side of a key into buckets, and replicate every row for each bucket of the other side.

    Exact duplicates have the same hash, so they are counted and distributed in numbered chunks.
    """
    is_base = col("is_base")
    chunk_size = max(1, bucket_size // _CHUNKS_PER_BUCKET)
    num_base_buckets, num_current_buckets = (
        ceil(col(name) / bucket_size) for name in ("rows0", "rows1")
    )
    counts_df = sides_df.groupBy(
        *join_keys, "rows0", "rows1", "is_base", "price", "sales"
    ).count()
    chunks_df = counts_df.withColumn(
        "dealt", explode(sequence(lit(0), col("count") - 1, lit(chunk_size)))
    )
    own_bucket = pmod(
        xxhash64("price", "sales", "dealt"),
        when(is_base, num_base_buckets).otherwise(num_current_buckets),
    )
    other_bucket = col("other")
    copies = least(col("count") - col("dealt"), lit(chunk_size))
    return (
        checkpoint(
            repartition_for_fanout(chunks_df, *join_keys, "price", "sales", "dealt")
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(is_base, num_current_buckets).otherwise(num_base_buckets) - 1,
                )
            ),
        )
        .withColumn("copy", explode(sequence(lit(1), copies)))
        .withColumn("base_lot", when(is_base, own_bucket).otherwise(other_bucket))
        .withColumn("current_lot", when(is_base, other_bucket).otherwise(own_bucket))
    )


def has_one_price_per_side() -> Column:
    return (col("low0") == col("high0")) & (col("low1") == col("high1"))


def aggregate_by_price(sides_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Compute the row count and total sales by side and price for the fact keys in ``keys_df``."""
    return (
        lookup_join(sides_df, keys_df, FACT_KEY)
        .groupBy(*keys_df.columns, "is_base", "price")
        .agg(
            count("*").alias("rows"), F.sum(col("sales").cast("double")).alias("sales")
        )
    )


def _period_columns(suffix: int) -> list[Column]:
    return [
        col("price").cast("double").alias(f"p{suffix}"),
        col("sales").alias(f"q{suffix}"),
    ]
