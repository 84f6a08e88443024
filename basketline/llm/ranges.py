"""Partition keys into contiguous ranges of bounded weight using weighted sampling.

As with Spark's range partitioning, little data reaches the driver: only the splitters and one summary per range.
Unlike Spark's ranges, these are known up front, so they can be measured, indexed and reused.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    floor,
    from_json,
    get,
    greatest,
    lag,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, LongType

from basketline.functions.columns import deterministic_uniform
from basketline.sources.scratch import checkpoint

_SAMPLES_PER_RANGE = 16
_OVERFULL = 2.0


@dataclass(frozen=True)
class KeyRanges:
    """Range boundaries and statistics. Range ``n`` starts at ``splitters[n - 1]``. ``summaries`` lists the non-empty
    ranges in key order, each with its ``number``, ``rows``, ``weight`` and its ``low`` and ``high`` keys.
    """

    splitters: list[Row]
    key_type: DataType
    summaries: list[Row]

    def number_of(self, key: Column) -> Column:
        return find_range_index(
            key, [splitter.asDict() for splitter in self.splitters], self.key_type
        )

    def lookup(self, number: Column, values: Sequence[int]) -> Column:
        """Return the value for range ``number``. ``values`` must be aligned with ``summaries``."""
        values_by_range = [0] * (len(self.splitters) + 1)
        for summary, value in zip(self.summaries, values):
            values_by_range[summary.number] = value
        return get(constant_array(values_by_range, LongType()), number)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def constant_array(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal with one call and one plan node, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), ArrayType(element_type))


def find_range_index(key: Column, splitters: Sequence, key_type: DataType) -> Column:
    """Count the ``splitters`` less than or equal to ``key`` by binary search. They must be sorted ascending."""
    bounds = constant_array(splitters, key_type)
    strides = lit([1 << bit for bit in range(len(splitters).bit_length(), -1, -1)])

    def advance(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride - 1) <= key, index + stride).otherwise(
            index
        )

    return aggregate(strides, lit(0), advance)


def compute_balanced_ranges(
    rows: DataFrame,
    key: Column,
    weight: Column,
    n_ranges: int,
    max_weight: float = math.inf,
) -> KeyRanges:
    """Split ``rows`` into about ``n_ranges`` ranges of equal weight, or more if needed to stay near ``max_weight`` each.

    ``key`` must be a struct of non-null numbers and strings, and ``weight`` must be positive. Keys are sampled in
    proportion to their weight, and the sample quantiles become splitters. Exact range weights are then computed, and
    any range over twice the target weight is resampled and split until it fits or contains a single key. Sampling
    uses key hashes, so it is deterministic across partitionings and retries.
    """
    keyed_df = checkpoint(
        rows.select(key.alias("key"), weight.cast("long").alias("weight"))
    )
    ranges = _summarize_ranges(keyed_df, [])
    target_weight = min(
        sum(summary.weight for summary in ranges.summaries) / n_ranges, max_weight
    )
    attempt, split_threshold = 0, target_weight
    while oversized := [
        summary
        for summary in ranges.summaries
        if summary.weight > split_threshold and summary.low != summary.high
    ]:
        # Fall back to splitting at a range's highest key if the sample misses everything but the lowest.
        sampled_splitters = _sample_splitters(
            keyed_df, ranges, oversized, target_weight, attempt
        )
        fallback_splitters = [
            s.high for s in oversized if not sampled_splitters.get(s.number)
        ]
        ranges = _summarize_ranges(
            keyed_df,
            sorted(
                {
                    *ranges.splitters,
                    *fallback_splitters,
                    *(k for keys in sampled_splitters.values() for k in keys),
                }
            ),
        )
        attempt, split_threshold = attempt + 1, _OVERFULL * target_weight
    return ranges


def _summarize_ranges(keyed_df: DataFrame, splitters: list[Row]) -> KeyRanges:
    key_type = keyed_df.schema["key"].dataType
    range_index = KeyRanges(splitters, key_type, []).number_of(col("key"))
    summaries_df = keyed_df.groupBy(range_index.alias("number")).agg(
        count("*").alias("rows"),
        F.sum("weight").alias("weight"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return KeyRanges(splitters, key_type, sorted(summaries_df.collect()))


def _sample_splitters(
    keyed_df: DataFrame,
    ranges: KeyRanges,
    oversized: list[Row],
    share: float,
    seed: int,
) -> dict[int, list[Row]]:
    """Return the sampled keys that split each oversized range into subranges of equal estimated weight."""
    subrange_weights: list[float | None] = [None] * (len(ranges.splitters) + 1)
    for summary in oversized:
        subrange_weights[summary.number] = summary.weight / math.ceil(
            summary.weight / share
        )
    weight_per_sample = share / _SAMPLES_PER_RANGE
    samples_df = (
        keyed_df.filter(
            deterministic_uniform("key", lit(seed)) * weight_per_sample < col("weight")
        )
        .groupBy("key")
        .agg(
            F.sum(greatest("weight", lit(math.ceil(weight_per_sample)))).alias(
                "stands_for"
            )
        )
        .withColumn("number", ranges.number_of(col("key")))
        .withColumn(
            "part_weight", get(constant_array(subrange_weights, DoubleType()), "number")
        )
        .filter(col("part_weight").isNotNull())
    )
    range_window = Window.partitionBy("number").orderBy("key")
    subrange_index = floor(
        (F.sum("stands_for").over(range_window) - col("stands_for"))
        / col("part_weight")
    )
    flagged_df = samples_df.withColumn("part", subrange_index).withColumn(
        "starts", col("part") > lag("part").over(range_window)
    )
    return dict(
        flagged_df.filter("starts").groupBy("number").agg(collect_list("key")).collect()
    )
