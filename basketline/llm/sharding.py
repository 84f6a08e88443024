"""Partition documents into shards of near-equal byte size using sampled range boundaries."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import col, floor, octet_length, row_number, struct, xxhash64

from basketline.llm.expressions import fill_null_id, text_or_empty
from basketline.llm.ranges import compute_balanced_ranges

_RANGES_PER_SHARD = 128
_RANGE_BYTES = 256 * 1024 * 1024


def assign_shards(
    docs: DataFrame, n_shards: int, key: Column | None = None, tolerance: float = 0.02
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus 1), ``shard`` (from 0) and ``slot`` (consecutive within the shard).

    Shards and slots are ordered by ``key`` and then ``doc_id``. The key must be a non-null number or string. It
    defaults to a hash of the text, which shuffles the corpus and keeps identical texts adjacent. Rows with the same
    key share a shard unless that would shift the shard boundary by more than ``tolerance`` of the shard size, so
    shards stay balanced even if a hot key holds a third of all rows. Each shard consists of many small ranges, and
    no task sorts more than one range at a time.

    Null text has size 1, and null ids sort last within their key. Duplicate rows get separate slots in the same
    shard. With fewer documents than shards, some shards stay empty; empty input returns no rows. Texts are never
    split, so a very long one enlarges its shard. Existing columns with the output names are overwritten.
    ``docs`` is read twice.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = octet_length(text_or_empty()).cast("long") + 1
    sort_key = struct(
        (xxhash64(text_or_empty()) if key is None else key).alias("group"),
        fill_null_id().alias("id"),
    )
    ranges = compute_balanced_ranges(
        docs, sort_key, size, n_shards * _RANGES_PER_SHARD, _RANGE_BYTES
    )

    starts = _find_shard_starts(ranges.summaries, n_shards, tolerance)
    shard_by_range = [
        bisect_right(starts, index) - 1 for index in range(len(ranges.summaries))
    ]
    row_offsets = [0, *accumulate(summary.rows for summary in ranges.summaries)]
    slot_offsets = [
        row_offsets[index] - row_offsets[starts[shard]]
        for index, shard in enumerate(shard_by_range)
    ]

    # To avoid column name collisions, ``shard`` temporarily holds the range index and ``slot`` the sort key.
    keyed_df = docs.withColumns({"size": size, "slot": sort_key}).withColumn(
        "shard", ranges.number_of(col("slot"))
    )
    range_index = col("shard")
    slot = (
        ranges.lookup(range_index, slot_offsets)
        + row_number().over(Window.partitionBy("shard").orderBy("slot"))
        - 1
    )
    return keyed_df.withColumn("slot", slot).withColumn(
        "shard", ranges.lookup(range_index, shard_by_range).cast("int")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard with each file sorted by slot."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _find_shard_starts(
    summaries: list[Row], n_shards: int, tolerance: float
) -> list[int]:
    """Return each shard's first range index, closest to an even split but preferring key boundaries within tolerance."""
    cumulative_weights = [0, *accumulate(summary.weight for summary in summaries)]
    weight_per_shard = cumulative_weights[-1] / n_shards
    max_deviation = tolerance * weight_per_shard
    mid_key_boundaries = {
        i
        for i in range(1, len(summaries))
        if summaries[i - 1].high.group == summaries[i].low.group
    }
    starts = [0]
    for shard in range(1, n_shards):
        target = shard * weight_per_shard
        first = max(
            starts[-1], bisect_left(cumulative_weights, target - max_deviation) - 1
        )
        last = min(
            len(summaries), bisect_right(cumulative_weights, target + max_deviation)
        )
        candidates = range(first, max(first, last) + 1)
        key_boundaries = [
            i
            for i in candidates
            if i not in mid_key_boundaries
            and abs(cumulative_weights[i] - target) <= max_deviation
        ]
        starts.append(
            min(
                key_boundaries or candidates,
                key=lambda i: abs(cumulative_weights[i] - target),
            )
        )
    return starts
