"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from basketline.llm.configurations import Pattern, plan_sequences
from basketline.llm.ranges import constant_array, get_shuffle_partitions
from basketline.operators.joins import lookup_join
from basketline.sources.scratch import checkpoint, stage

_TOKENS_PER_BUCKET = 32_000_000
_BUCKETS_PER_TASK = 4
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    encoded_df: DataFrame, capacity: int, id_bytes: int = 4
) -> DataFrame:
    """Split the packed ``ids`` from ``token_ids`` into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Documents without tokens
    produce no rows. Each row is split independently, regardless of its ``doc_id``.
    """
    n_tokens = (octet_length("ids") / id_bytes).cast("int")
    starts = when(n_tokens > 0, sequence(lit(0), n_tokens - 1, lit(capacity)))
    chunks = transform(
        starts,
        lambda start: substring("ids", start * id_bytes + 1, capacity * id_bytes),
    )
    pieces_df = encoded_df.select("doc_id", posexplode(chunks).alias("piece", "ids"))
    start = col("piece").cast("long") * capacity
    return pieces_df.select(
        "doc_id",
        "piece",
        start.alias("start"),
        n_tokens.cast("long").alias("length"),
        "ids",
    )


def assign_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` (the piece's position in that sequence).

    ``pieces_df`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Only the length histogram
    is collected to the driver, and the size of the resulting packing plan depends only on ``capacity``. The n-th
    piece of each length is assigned the plan's n-th slot for that length. Ties and duplicate rows each get their
    own slot, and empty input returns no rows. Existing columns with the output names are overwritten.
    """
    staged_df = stage(
        pieces_df.drop("sequence_id", "offset").select(
            "length", struct("*").alias("row")
        )
    )
    histogram = dict(staged_df.groupBy("length").count().collect())
    slots_df = staged_df.sparkSession.createDataFrame(
        _build_slot_runs(plan_sequences(histogram, capacity))
    ).alias("slots")

    ranked_df = _rank_within_length(staged_df, histogram).alias("ranked")
    rank = col("rank")
    length = col("ranked.length")
    join_condition = (
        (length == col("slots.length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    rank_in_run = rank - col("first_rank")
    return ranked_df.join(broadcast(slots_df), join_condition).select(
        "row.*",
        (
            col("first_sequence") + call_function("div", rank_in_run, col("copies"))
        ).alias("sequence_id"),
        (col("first_offset") + rank_in_run % col("copies") * length).alias("offset"),
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its ordered ``pieces``, used to build attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _rank_within_length(staged_df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are salted into separately ranked buckets to limit skew."""
    tokens_by_length = [
        length * histogram.get(length, 0)
        for length in range(max(histogram, default=0) + 1)
    ]
    bucket_size = max(
        1,
        min(
            _TOKENS_PER_BUCKET,
            sum(tokens_by_length)
            // (_BUCKETS_PER_TASK * get_shuffle_partitions(staged_df)),
        ),
    )
    bucket_counts = [math.ceil(count / bucket_size) for count in tokens_by_length]
    n_buckets = get(
        constant_array(bucket_counts, LongType()), col("length").cast("int")
    )
    bucket = pmod(xxhash64("row.doc_id", "row.piece"), n_buckets)
    bucketed_df = staged_df.withColumn("lot", bucket)
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - col("count")
    offsets_df = checkpoint(
        bucketed_df.groupBy("length", "lot")
        .count()
        .select("length", "lot", bucket_offset.alias("earlier"))
    )
    # Order by the full row content so ranks are deterministic across task retries, even for rows that share an id.
    row_schema = staged_df.schema["row"].dataType
    sort_columns = [
        col("row")[field.name]
        for field in row_schema
        if "map<" not in field.simpleString()
    ]
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lot").orderBy(*sort_columns)
    )
    return lookup_join(bucketed_df, offsets_df, ["length", "lot"]).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )


def _build_slot_runs(patterns: Sequence[Pattern]) -> pa.Table:
    """Return the rank range, first sequence and first offset for each run of equal lengths in each pattern."""
    runs, next_rank, first_sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, group in groupby(pattern.lengths):
            copies = len(list(group))
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.repeats
            runs.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            copies,
                            first_sequence,
                            offset,
                        ),
                    )
                )
            )
            offset += copies * length
        first_sequence += pattern.repeats
    return pa.Table.from_pylist(
        runs, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
