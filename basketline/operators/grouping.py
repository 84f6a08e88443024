"""Grouping by high-cardinality keys, with task sizes that stay bounded as the table grows.

Spark pre-aggregates in the scan task and sizes tasks by bytes. Quotes and facts are small on disk and rarely share
a key, so that task would hold millions of groups and still shuffle just as many rows, each of them wider.
This module shuffles the raw rows first, estimating the partition count from a sample. The sample affects only
partitioning, not results. Sampling evaluates the input, so the input should come directly from a scan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_arrays,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from basketline.functions.dates import year_month
from basketline.limits import GROUPS_PER_TASK, get_limit
from basketline.operators.joins import lookup_join
from basketline.schemas import LOT
from basketline.sources.scratch import checkpoint

Transform = Callable[[DataFrame], DataFrame]

_SAMPLED_PER_TASK = 100
# Inputs that fit in this many tasks keep Spark's default partitioning.
_FEW_TASKS = 4
# An item's rows for a month stay in one bucket only if they fill at most this fraction of a task.
_LIGHT_ITEM = 0.25


def transform_by_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    fallback: Transform | None = None,
    rows_per_group: int = 1,
) -> DataFrame:
    """Apply a ``transform`` that never combines rows across ``keys``, reusing one shuffle for all its groupings.

    Small tables and hot keys (those with too many rows for one task) are not repartitioned. Their rows go
    through ``fallback``, which defaults to ``transform`` and must pre-aggregate them.
    """
    key_hash = xxhash64(*keys)
    fallback = fallback or transform
    loads_df = _estimate_group_loads(df, key_hash.alias("key"))
    load = col("load") / rows_per_group
    total_load, hot_keys = loads_df.agg(
        F.sum(load), collect_list(when(load > 1, col("key")))
    ).first()
    if (total_load or 0) <= _FEW_TASKS:
        return fallback(df)
    num_partitions = max(
        math.ceil(total_load), df.sparkSession.sparkContext.defaultParallelism
    )
    if not hot_keys:
        return transform(df.repartition(num_partitions, *keys))
    is_hot_key = key_hash.isin(hot_keys)  # Bounded list: fewer hot keys than partitions
    return transform(
        df.filter(~is_hot_key).repartition(num_partitions, *keys)
    ).unionByName(fallback(df.filter(is_hot_key)))


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggs: Column, rows_per_group: int = 1
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggs)`` with bounded task sizes. Bucketed input is also grouped by ``LOT`` and keeps it."""
    if LOT in df.columns:
        return df.groupBy(LOT, *keys).agg(*aggs)
    return transform_by_key(
        df,
        keys,
        lambda subset_df: subset_df.groupBy(*keys).agg(*aggs),
        rows_per_group=rows_per_group,
    )


def repartition_by_month_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition each month into task-sized buckets (``LOT``), so one shuffle serves both the merge and the write.

    ``keys`` must include ``date``. If any key would overload its task, the input is returned unchanged.
    All days of a non-skewed item share a bucket. Each file then holds few items regardless of the total item count,
    so compression and pre-aggregation by item are as effective in a large table as in a small one. Only hot items
    are distributed by day.
    """
    month = year_month("date")
    key_hash = xxhash64(*keys)
    item_hash = xxhash64(*[name for name in keys if name != "date"] or keys)
    daily_loads_df = _estimate_group_loads(
        df, month.alias("month"), item_hash.alias("item"), key_hash
    )
    item_loads_df = daily_loads_df.groupBy("month", "item").agg(
        F.sum("load").alias("load"), F.max("load").alias("day_load")
    )
    hot_items_agg = collect_list(when(col("load") > _LIGHT_ITEM, col("item")))
    monthly_loads_df = item_loads_df.groupBy("month").agg(
        ceil(F.sum("load")), F.max("day_load"), hot_items_agg
    )
    month_stats = (
        monthly_loads_df.collect()
    )  # Safe to collect: one row per calendar month
    if any(max_day_load > 1 for _, _, max_day_load, _ in month_stats):
        return df
    hot_items = sorted(
        {item for *_, items in month_stats for item in items}
    )  # At most a few per task
    key_hash = (
        when(item_hash.isin(hot_items), key_hash).otherwise(item_hash)
        if hot_items
        else item_hash
    )
    buckets_per_month = {ym: count for ym, count, *_ in month_stats if ym is not None}
    num_partitions = max(
        sum(buckets_per_month.values()), df.sparkSession.sparkContext.defaultParallelism
    )

    def lookup_by_month(monthly_values: Sequence[int]) -> Column:
        months, values = (
            lit(list(elements)).cast("array<int>")
            for elements in (buckets_per_month, monthly_values)
        )
        return try_element_at(map_from_arrays(months, values), month)

    month_bucket = (
        lookup_by_month(list(accumulate(buckets_per_month.values())))
        - 1
        - pmod(key_hash, lookup_by_month(list(buckets_per_month.values())))
    )
    bucket_id = coalesce(
        month_bucket,
        pmod(month, lit(num_partitions)),
        pmod(key_hash, lit(num_partitions)),
    )
    return df.withColumn(LOT, bucket_id.cast("int")).repartitionById(
        num_partitions, LOT
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    enrich_groups: Transform,
    together: bool,
) -> DataFrame:
    """Attach each group's ``aggs``, and any columns added by ``enrich_groups``, to the group's rows.

    Set ``together`` for rows co-located by ``transform_by_key`` to collect and re-explode them instead of joining.
    """
    if not together:
        return lookup_join(
            df, checkpoint(enrich_groups(df.groupBy(*keys).agg(*aggs))), keys
        )
    members = collect_list(struct(*df.drop(*keys).columns)).alias("_members")
    groups_df = enrich_groups(df.groupBy(*keys).agg(*aggs, members)).dropna(
        subset=list(keys)
    )
    return groups_df.select("*", inline("_members")).drop("_members")


def _estimate_group_loads(df: DataFrame, *group_columns: Column) -> DataFrame:
    """Estimate each sampled group's ``load``, the number of tasks its rows would fill."""
    groups_per_task = get_limit(df, GROUPS_PER_TASK)
    samples_per_task = min(groups_per_task, _SAMPLED_PER_TASK)
    return (
        df.sample(samples_per_task / groups_per_task, seed=0)
        .groupBy(*group_columns)
        .agg((F.count("*") / samples_per_task).alias("load"))
    )
