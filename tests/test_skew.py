import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from basketline import limits
from basketline.operators import joins, ranking
from basketline.schemas import DOUBLE, LONG, build_schema
from tests.rows import make_df, plain


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows are exact duplicates with key 0 and a few have a null key."""
    return spark.range(0, 900, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 50, 7)) AS key", "id % 3 AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_lookup_join_matches_standard_join(spark, configure, how, broadcast_bytes):
    configure({limits.BROADCAST_BYTES: broadcast_bytes, limits.ROWS_PER_TASK: 20})
    lookup_df = spark.range(60).selectExpr("id % 30 AS key", "string(id) AS label")
    skewed_df = make_skewed_df(spark)
    assert plain(joins.lookup_join(skewed_df, lookup_df, ["key"], how)) == plain(
        skewed_df.join(lookup_df, "key", how)
    )


def test_large_lookup_is_not_broadcast_and_hot_key_spans_partitions(spark, configure):
    configure(
        {
            limits.BROADCAST_BYTES: 2000,
            limits.ROWS_PER_TASK: 20,
            "spark.sql.adaptive.enabled": False,
        }
    )
    large_lookup_df = spark.range(3).selectExpr(
        "id AS key", "repeat('x', 1000) AS label"
    )
    joined_df = joins.lookup_join(
        make_skewed_df(spark), large_lookup_df, ["key"]
    ).withColumn("task", spark_partition_id())
    assert len({row.task for row in joined_df.collect() if row.key == 0}) > 1


def test_running_totals_accumulate_across_blocks(spark):
    df = spark.range(1, 200).selectExpr("id % 2 AS side", "id", "id % 7 AS weight")
    totals = ranking.with_running_totals(
        df, ["side"], ["id"], ["weight"], floor(col("id") / 16)
    )
    weights = [row_id % 7 for row_id in range(1, 200, 2)]
    expected = zip(
        range(1, 200, 2), accumulate(weights, initial=0), [sum(weights)] * len(weights)
    )
    assert plain(
        totals.filter("side = 1"), "id", "weight_before", "weight_total"
    ) == list(expected)


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_medians_are_exact_for_tightly_clustered_values(
    spark, configure, rows_per_task
):
    configure({limits.ROWS_PER_TASK: rows_per_task})
    samples = [
        [5],
        [1, 9],
        [1, 1, 9],
        [1, 1, 9, 9],
        [2, 2.00001, 2.00002, 700],
        [3] * 6 + [1e-9, 1e13],
    ]
    samples += [
        [7.01, *(7 + step * 1e-12 for step in range(size))] for size in (40, 41)
    ]
    value_counts = [
        (group, *value_count)
        for group, sample in enumerate(samples)
        for value_count in Counter(sample).items()
    ]
    medians = ranking.compute_exact_medians(
        make_df(spark, build_schema(g=LONG, value=DOUBLE, n=LONG), value_counts),
        ["g"],
        "value",
        "n",
    )
    assert dict(medians.collect()) == dict(enumerate(map(statistics.median, samples)))
