from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, struct

from basketline.llm import ranges
from basketline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert (
            row.slot == len(shards[row.shard])
            and row.size == len((row.text or "").encode()) + 1
        )
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_despite_hot_key(spark):
    rng = random.Random(0)
    texts = [f"{i} " + "é" * int(rng.lognormvariate(4, 0.8)) for i in range(3000)]
    rows = list(enumerate([*texts, *texts[:1000], *["hot " * 40] * 2000]))
    shards = group_by_shard(assign_shards(documents(spark, rows), 8))

    shard_sizes = [
        sum(row.size for row in shard_rows) for shard_rows in shards.values()
    ]
    assert list(shards) == list(range(8)) and max(shard_sizes) < 1.05 * min(shard_sizes)
    shard_count_by_text = Counter(
        text
        for shard_rows in shards.values()
        for text in {row.text for row in shard_rows}
    )
    assert [text for text, count in shard_count_by_text.items() if count > 1] == [
        "hot " * 40
    ]
    assert (
        group_by_shard(assign_shards(documents(spark, reversed(rows), 7), 8)) == shards
    )


def test_shards_are_sorted_by_custom_key_and_written_in_slot_order(spark, tmp_path):
    docs_df = documents(
        spark, [(doc_id, f"{doc_id % 50:02d}\"'") for doc_id in range(600)]
    )
    sharded_df = assign_shards(docs_df, 4, key=col("text"))
    sort_keys = [
        (row.text, row.doc_id)
        for shard_rows in group_by_shard(sharded_df).values()
        for row in shard_rows
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == 600
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards" / "shard=2")).collect()
    assert [row.slot for row in written_rows] == list(
        range(len(group_by_shard(sharded_df)[2]))
    )


@pytest.mark.parametrize(
    "rows",
    [
        [*make_edge_case_rows(), *[(1, "same")] * 40, (None, None), (None, "x")],
        [(1, "only")],
    ],
    ids=["odd", "one"],
)
def test_assigns_every_row_to_a_slot(spark, rows):
    shards = group_by_shard(
        assign_shards(
            with_conflicting_columns(
                documents(spark, rows), "shard", "slot", "size", "key"
            ),
            16,
        )
    )
    assert set(shards) <= set(range(16))
    assigned_rows = Counter(
        (row.doc_id, row.text, row.key)
        for shard_rows in shards.values()
        for row in shard_rows
    )
    assert assigned_rows == Counter((*row, "mine") for row in rows)


def test_splits_oversized_ranges_caused_by_undersampling(spark, monkeypatch):
    monkeypatch.setattr(ranges, "_SAMPLES_PER_RANGE", 1)
    balanced_ranges = ranges.compute_balanced_ranges(
        spark.range(20_000), struct("id"), lit(1), 100
    )
    assert sum(summary.rows for summary in balanced_ranges.summaries) == 20_000
    assert max(summary.rows for summary in balanced_ranges.summaries) <= 400
