"""Build a capture index across archives, ordered by URL key and time, using an external merge sort.

Each archive's captures are sorted in the partition that reads them and stored as a run. Sampled boundaries then
partition the key space into bounded-size ranges, and each task merges its range of every run with a loser tree.
Concatenating the ranges in order gives the index. A URL with very many captures spans multiple ranges.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    when,
)

from basketline.llm.batches import find_run_starts
from basketline.llm.loser_tree import merge_runs
from basketline.llm.ranges import compute_balanced_ranges, get_shuffle_partitions
from basketline.operators.joins import lookup_join, repartition_for_fanout
from basketline.sources.scratch import checkpoint, stage
from basketline.sources.tasks import ship_package

# Archive and offset break ties, giving a total order.
_SORT_KEY = ["url_key", "fetched_at", "archive", "offset"]
_PASSTHROUGH_COLUMNS = [
    "page_id",
    "url",
    "record_type",
    "refers_to",
    "payload_bytes",
    "payload_digest",
    "length",
]
_RANGES_PER_TASK = 4
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www[0-9]*\.)?"  # scheme, user and www
    r"([^/?#:]*)(?::(?:80|443)(?![^/?#]))?([^/?#]*)"  # host and port
    r"([^?#]*)\??([^#]*)"  # path and query
)


def url_key(url: Column) -> Column:
    """The sort-friendly form of a URL that web archives index by, such as ``com,example)/a?x=1&y=2``.

    It is in lower case, with the host reversed and the query's parameters sorted. The scheme, user, a leading
    ``www``, a default port, a trailing slash and the fragment are left out. A null URL has the empty key.
    """
    host, port, path, query = (
        regexp_extract(lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query != "", concat(lit("?"), sorted_query)).otherwise(""),
    )
    return coalesce(key, lit(""))


def build_capture_histories(
    captures: DataFrame, captures_per_range: int = 200_000
) -> DataFrame:
    """Add each capture's global index position and per-URL sequence number to the output of ``read_archives``.

    ``position`` is the zero-based global row number, ordered by ``url_key``, ``fetched_at``, archive and offset.
    ``capture_no`` is the zero-based row number among the ``n_captures`` of a URL key. Payloads and any columns not
    produced by ``read_archives`` are dropped. Empty input returns no rows.
    """
    ship_package(captures.sparkSession)
    runs = stage(
        _build_sorted_runs(
            captures.withColumn("url_key", url_key(col("url"))).select(
                *_SORT_KEY, *_PASSTHROUGH_COLUMNS
            )
        )
    )
    ranges = compute_balanced_ranges(
        runs,
        struct(*_SORT_KEY),
        lit(1),
        _RANGES_PER_TASK * get_shuffle_partitions(runs),
        captures_per_range,
    )
    range_offsets = list(
        accumulate((summary.rows for summary in ranges.summaries), initial=0)
    )
    ranged_runs = runs.withColumn(
        "position", ranges.lookup(ranges.number_of(struct(*_SORT_KEY)), range_offsets)
    )
    by_range = repartition_for_fanout(ranged_runs, "position").groupBy("position")
    index = checkpoint(
        by_range.applyInArrow(_merge_range, ranged_runs.drop("run", "line").schema)
    )

    url_stats = index.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("n_captures")
    )
    return lookup_join(
        index, checkpoint(url_stats.filter("n_captures > 1")), ["url_key"], "left"
    ).select(
        *index.columns,
        (col("position") - coalesce("first", "position")).alias("capture_no"),
        coalesce("n_captures", lit(1)).alias("n_captures"),
    )


def _build_sorted_runs(captures: DataFrame) -> DataFrame:
    """Sort each partition without a shuffle, adding its id as ``run`` and an increasing row id as ``line``."""
    id_columns = {"run": spark_partition_id(), "line": monotonically_increasing_id()}
    return captures.sortWithinPartitions(*_SORT_KEY).withColumns(id_columns)


def _merge_range(range_table: pa.Table) -> pa.Table:
    """Merge one key range across all runs. Shuffles don't preserve order, so each run is first sorted by ``line``."""
    rows = range_table.sort_by([("run", "ascending"), ("line", "ascending")])
    keys = list(zip(*(rows[name].to_pylist() for name in _SORT_KEY), range(len(rows))))
    runs = [
        keys[start:stop]
        for start, stop in pairwise(
            [*find_run_starts(rows["run"].to_numpy()), len(keys)]
        )
    ]
    merged = rows.take([key[-1] for key in merge_runs(runs)]).drop_columns(
        ["run", "line", "position"]
    )
    return merged.append_column(
        "position", pa.array(rows["position"].to_numpy() + np.arange(len(rows)))
    )
