"""Exact running totals and quantiles within groups that are too large for one task.

Each group is range-partitioned into a bounded number of blocks. The block sums, which benefit from
map-side aggregation, give the cumulative weight before each block. Blocks are then sorted
independently, and a quantile only requires sorting the block that contains it.

The input is read twice, and group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, log, when

from basketline.functions.columns import ColumnOrName, sum_columns
from basketline.limits import ROWS_PER_TASK, get_limit
from basketline.operators.joins import lookup_join
from basketline.sources.scratch import checkpoint

_PARTS_PER_BLOCK = 1024


def log_block(value: ColumnOrName, width: float = 0.01) -> Column:
    """Assign positive values to log-scale blocks, each about 1% wide by default."""
    return floor(log(value) / width)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weights: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``.

    ``block`` must be non-decreasing when rows are sorted by ``order_cols``.
    """
    with_blocks = df.withColumn("_block", block)
    offsets = checkpoint(
        _compute_block_offsets(with_blocks, group_cols, weights).drop(*weights)
    )
    return _accumulate_within_blocks(
        lookup_join(with_blocks, offsets, [*group_cols, "_block"]),
        group_cols,
        order_cols,
        weights,
    ).drop("_block")


def get_values_at_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weights: Sequence[str],
    positions: Sequence[Column],
    block: Column | None = None,
) -> DataFrame:
    """Return the distinct values at the given ``positions`` in the cumulative sum of the first weight.

    Each row includes its summed weights and the ``with_running_totals`` columns. A position may reference
    ``<weight>_total``. If ``block`` is omitted, values must be positive. Oversized blocks are repeatedly
    split between their minimum and maximum, which handles arbitrarily skewed distributions.
    """
    block_key = [*group_cols, "_block"]
    offset_cols = [
        f"{weight}_{suffix}" for weight in weights for suffix in ("before", "total")
    ]
    block_stats = [
        count("*").alias("_rows"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    ]
    low, high = col("_low"), col("_high")
    is_target = reduce(or_, [covers(weights[0], position) for position in positions])
    is_oversized = (col("_rows") > get_limit(df, ROWS_PER_TASK)) & (low < high)
    sub_block = when(
        low < high, floor((col(value_col) - low) / (high - low) * _PARTS_PER_BLOCK)
    ).otherwise(0)

    with_blocks = df.select(
        *group_cols,
        value_col,
        *weights,
        (log_block(value_col) if block is None else block).alias("_block"),
    )
    blocks = checkpoint(
        _compute_block_offsets(with_blocks, group_cols, weights, *block_stats)
        .filter(is_target)
        .drop(*weights)
    )
    values = (
        lookup_join(with_blocks, blocks, block_key)
        .groupBy(*blocks.columns, value_col)
        .agg(*sum_columns(*weights))
    )
    while not blocks.filter(is_oversized).isEmpty():
        values = checkpoint(values.withColumn("_part", sub_block))
        sub_blocks = values.groupBy(*block_key, "_part", *offset_cols).agg(
            *sum_columns(*weights), *block_stats
        )
        blocks = checkpoint(
            _accumulate_within_blocks(sub_blocks, group_cols, ["_part"], weights)
            .filter(is_target)
            .drop(*weights)
        )
        candidates = lookup_join(
            values.select(*block_key, "_part", value_col, *weights),
            blocks,
            [*block_key, "_part"],
        )
        values = candidates.withColumn("_block", low)
    return (
        _accumulate_within_blocks(values, group_cols, [value_col], weights)
        .filter(is_target)
        .select(*group_cols, value_col, *weights, *offset_cols)
    )


def covers(weight: str, position: Column) -> Column:
    """Check whether a row's cumulative weight interval contains ``position``, bounds included."""
    offset = col(f"{weight}_before")
    return position.between(offset, offset + col(weight))


def compute_exact_medians(
    value_counts: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` from positive values and their counts.

    With an even number of observations, the median is the mean of the middle two.
    """
    middle_values = get_values_at_positions(
        value_counts,
        group_cols,
        value_col,
        [count_col],
        [col(f"{count_col}_total") / 2],
    )
    return middle_values.groupBy(*group_cols).agg(avg(value_col).alias("median"))


def _compute_block_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    weights: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    offsets = {
        f"{weight}_before": F.sum(weight).over(running_window) - col(weight)
        for weight in weights
    }
    totals = {f"{weight}_total": F.sum(weight).over(group_window) for weight in weights}
    return (
        df.groupBy(*group_cols, "_block")
        .agg(*sum_columns(*weights), *extra_aggs)
        .withColumns(offsets | totals)
    )


def _accumulate_within_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Add the sum of the block's preceding rows to each row's ``<weight>_before`` block offset."""
    running_window = (
        Window.partitionBy(*group_cols, "_block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = {
        f"{w}_before": col(f"{w}_before") + (F.sum(w).over(running_window) - col(w))
        for w in weights
    }
    return df.withColumns(offsets)
