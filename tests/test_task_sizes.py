"""Tests that large inputs aggregate with more tasks, fewer shuffles and identical results. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import gzip
import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest

from basketline.models import anomalies
from basketline.operators import (
    cleaning,
    daily_index,
    faults,
    matching,
    panel,
    promotions,
    quality,
    revisions,
)
from basketline.plans import histories, upkeep
from basketline.sources import csv_files
from basketline.sources.warehouse import Warehouse
from basketline.streaming.facts import YoyIndexJob
from basketline.streaming.products import LatestPricesJob
from basketline.workflows import modes
from basketline.workflows.increments import IncrementalFactTable
from tests.rows import make_df, plain

SMALL_TASK_CONFIG = {"spark.basketline.groupsPerTask": 60}


@pytest.fixture(scope="module")
def feed(spark):
    """Build quotes around 29 February for three years. Product 0 has 10% of the rows and a few prices are invalid."""
    return spark.range(0, 1800, 1, 2).selectExpr(
        "IF(id % 50 < 5, 0, id % 50) AS product_id",
        "1101010001 + id % 2 AS category_id",
        "'rice' AS name",
        "double(pmod(hash(id), 40)) AS price",
        "string(date_add(make_date(2023 + int(id div 600), 2, 24), int(id div 50 % 12))) AS change_date",
        "id % 7 AS sales",
        "cast(date_add(date(change_date), int(id % 3)) AS timestamp_ntz) AS landed_at",
    )


@pytest.fixture(scope="module")
def stored(feed):
    columns = (
        "date(change_date) AS date",
        "product_id AS sku_id",
        "category_id",
        "price::decimal(18,4) AS price",
    )
    return feed.selectExpr(*columns, "sales")


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the task count of each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_counts.extend(
        info.numTasks
        for info in map(tracker.getStageInfo, stages)
        if info and info.numCompletedTasks
    )


@pytest.fixture
def assert_scales(spark, configure):
    """Assert that a computation uses more tasks and returns the same rows when its input is treated as large."""

    def check(compute):
        with stages_run(spark) as baseline_task_counts:
            expected = plain(compute())
        configure(SMALL_TASK_CONFIG)
        with stages_run(spark) as scaled_task_counts:
            assert plain(compute()) == expected
        assert expected and max(scaled_task_counts) > max(baseline_task_counts)

    return check


def test_index_sensitivity_scales_task_count(feed, assert_scales):
    assert_scales(lambda: faults.compute_index_sensitivity(feed))


def test_clean_quotes_scales_task_count_with_skewed_key(feed, assert_scales):
    skewed_df = feed.filter("sales < 3").selectExpr(
        "7L", "1L", "name", "price", "'2024-02-29'", "sales", "landed_at"
    )
    assert_scales(lambda: cleaning.clean_quotes(feed.union(skewed_df)))


def test_import_recognizes_compressed_files_landed_by_reset(spark, feed, tmp_path):
    Warehouse(spark, str(tmp_path)).register.land(feed, keep_other_months=False)
    reopened_warehouse = Warehouse(spark, str(tmp_path))
    landed = reopened_warehouse.register.landed()
    assert not landed.delivered and {
        Path(file.key).suffix for file in landed.monthly
    } == {".gz"}
    modes.run_stage(reopened_warehouse, "load")
    assert plain(reopened_warehouse.facts.read()) == plain(cleaning.clean_quotes(feed))


def test_reset_writes_large_months_directly_from_merge_tasks(
    spark, configure, feed, tmp_path
):
    expected = plain(cleaning.clean_quotes(feed))
    warehouse = Warehouse(spark, str(tmp_path))
    configure(SMALL_TASK_CONFIG)
    modes.run(warehouse, "reset", feed)
    assert len(list(Path(warehouse.facts.path).glob("ym=202402/*.parquet"))) == 5
    assert plain(warehouse.facts.read()) == expected


def test_full_run_writes_each_product_month_to_one_file(
    spark, configure, feed, tmp_path
):
    quotes_df = feed.filter("product_id > 0")
    warehouse = Warehouse(spark, str(tmp_path))
    expected = plain(cleaning.clean_quotes(quotes_df))
    configure(SMALL_TASK_CONFIG)
    modes.run(warehouse, "full", quotes_df)
    sku_files = set(
        spark.read.parquet(warehouse.facts.path)
        .select("ym", "sku_id", "_metadata.file_name")
        .collect()
    )
    assert len({file for month, _, file in sku_files if month == 202402}) > 1
    assert len(sku_files) == len({(month, sku_id) for month, sku_id, _ in sku_files})
    assert plain(warehouse.facts.read()) == expected


def test_reset_splits_only_skewed_product_across_files(
    spark, configure, feed, tmp_path
):
    quotes_df = feed.union(feed.filter("product_id = 0"))
    warehouse = Warehouse(spark, str(tmp_path))
    expected = plain(cleaning.clean_quotes(quotes_df))
    configure(SMALL_TASK_CONFIG)
    modes.run(warehouse, "reset", quotes_df)
    sku_files_df = (
        spark.read.parquet(warehouse.facts.path)
        .select("ym", "sku_id", "_metadata.file_name")
        .distinct()
    )
    assert {
        row.sku_id
        for row in sku_files_df.groupBy("ym", "sku_id")
        .count()
        .filter("count > 1")
        .collect()
    } == {0}
    assert plain(warehouse.facts.read()) == expected


def test_index_stage_scales_task_count(spark, stored, tmp_path, assert_scales):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.facts.replace(stored)

    def run_index_stage():
        modes.run_stage(warehouse, "index")
        return warehouse.results.read()

    assert_scales(run_index_stage)


def test_filled_jevons_scales_task_count(stored, assert_scales):
    assert_scales(lambda: panel.compute_filled_jevons(panel.build_sku_panel(stored)))


def test_quote_evidence_matches_with_and_without_joins(feed, assert_scales):
    assert_scales(
        lambda: anomalies.compute_quote_evidence(cleaning.filter_valid_quotes(feed))
    )


def test_fact_audit_scales_task_count(spark, stored, assert_scales):
    products_df = spark.range(0, 40, 1, 1).selectExpr(
        "id AS sku_id", "1101010001L AS category_id", "id AS insert_no"
    )
    category_tree_df = make_df(
        spark, "category_tree", [(1101010001, None, "grain", True, 1.0)]
    )
    assert_scales(lambda: quality.audit_facts(stored, products_df, category_tree_df))


def test_streaming_index_scales_task_count(
    spark, feed, tmp_path_factory, assert_scales
):
    def run_index_job():
        job = YoyIndexJob(spark, str(tmp_path_factory.mktemp("index")))
        job.absorb(feed, 0)
        return job.read()

    assert_scales(run_index_job)


def test_forward_fill_uses_one_shuffle(configure, stored, capsys):
    facts_df = stored.filter("sku_id > 0")
    expected = plain(panel.forward_fill(panel.build_sku_panel(facts_df)))
    configure(SMALL_TASK_CONFIG)
    filled_df = panel.forward_fill(panel.build_sku_panel(facts_df))
    filled_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert plain(filled_df) == expected and filled_df.rdd.getNumPartitions() > 20


@pytest.mark.parametrize("named, used", [(None, "32m"), ("256m", "256m")])
def test_max_partition_bytes_is_capped_unless_configured(
    spark, configure, stored, tmp_path, named, used
):
    stored.write.parquet(f"{tmp_path}/stored_facts.parquet")
    config_key = "spark.sql.files.maxPartitionBytes"
    configure({config_key: named or "1m"})
    if not named:
        spark.conf.unset(config_key)
    assert plain(histories.forward_fill(spark, str(tmp_path))) == plain(
        panel.forward_fill(panel.build_sku_panel(stored))
    )
    assert spark.conf.get(config_key) == used


def test_promotion_intensity_scales_task_count(stored, assert_scales):
    assert_scales(
        lambda: promotions.compute_monthly_intensity(panel.build_sku_panel(stored))
    )


def test_price_change_frequency_scales_task_count(stored, assert_scales):
    assert_scales(lambda: panel.compute_change_frequency(panel.build_sku_panel(stored)))


def test_index_revisions_scale_task_count(feed, assert_scales):
    assert_scales(
        lambda: revisions.compare_first_and_final_index(
            cleaning.filter_valid_quotes(feed)
        )
    )


def test_month_over_month_scales_task_count(stored, assert_scales):
    next_month_df = stored.selectExpr(
        "add_months(date, 1)", "sku_id", "category_id", "price", "sales + 1"
    )
    assert_scales(lambda: daily_index.month_over_month(stored.union(next_month_df)))


def test_month_over_month_shuffles_before_explode(configure, stored, capsys):
    next_month_df = stored.selectExpr(
        "add_months(date, 1)", "sku_id", "category_id", "price", "sales + 1"
    )
    facts_df = stored.union(next_month_df).filter("sku_id > 0")
    date_range = (dt.date(2024, 3, 28), dt.date(2025, 3, 26))
    expected = plain(
        matching.match_sides(matching.build_month_ago_sides(facts_df, date_range))
    )
    configure({"spark.basketline.groupsPerTask": 100})
    daily_index.month_over_month(facts_df).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Generate") < plan.rindex("Exchange")
    assert (
        expected
        and plain(matching.compute_month_ago_totals(facts_df, date_range)) == expected
    )


def test_latest_prices_scale_task_count(spark, feed, tmp_path_factory, assert_scales):
    def run_latest_prices_job():
        job = LatestPricesJob(spark, str(tmp_path_factory.mktemp("prices")))
        job.absorb(feed, 0)
        return job.read()

    assert_scales(run_latest_prices_job)


@pytest.mark.parametrize("compression, opened", [("gzip", gzip.open), ("none", open)])
def test_monthly_quotes_round_trip_as_csv_with_header(
    feed, tmp_path, compression, opened
):
    csv_files.write_monthly_quotes(feed, str(tmp_path), compression=compression)
    with opened(min(tmp_path.glob("ym=202402/part-*")), "rt", encoding="utf-8") as file:
        assert (
            file.readline() == "product_id,category_id,name,price,change_date,sales\n"
        )
    landed_df = csv_files.read_monthly_quotes(feed.sparkSession, str(tmp_path))
    assert plain(landed_df.drop("ym")) == plain(feed.drop("landed_at"))


def test_year_ago_totals_scale_task_count(stored, assert_scales):
    assert_scales(lambda: matching.compute_year_ago_totals(stored))


def test_year_ago_totals_shuffle_before_explode(configure, stored, capsys):
    configure(SMALL_TASK_CONFIG)
    matching.compute_year_ago_totals(stored.filter("sku_id > 0")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index(
        "Exchange"
    )


def test_write_monthly_quotes_avoids_shuffle_and_preserves_config(
    spark, feed, tmp_path
):
    original_config = spark.conf.getAll
    with stages_run(spark) as task_counts:
        csv_files.write_monthly_quotes(feed, str(tmp_path))
    assert task_counts == [2] and spark.conf.getAll == original_config


def test_compaction_scales_task_count(spark, stored, tmp_path, assert_scales):
    stored.write.parquet(f"{tmp_path}/stored_facts.parquet")
    assert_scales(lambda: upkeep.compact_stored_facts(spark, str(tmp_path)))


def test_late_quote_merge_scales_task_count(
    spark, feed, tmp_path_factory, assert_scales
):
    def merge_batches():
        table = IncrementalFactTable(spark, str(tmp_path_factory.mktemp("facts")))
        for batch_id in range(2):
            table.absorb(
                cleaning.filter_valid_quotes(feed.filter(f"sales % 2 = {batch_id}")),
                batch_id,
            )
        return table.read()

    assert_scales(merge_batches)
