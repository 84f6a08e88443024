"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from basketline.streaming.facts import (
    FactCorrectionsJob,
    LandedFileFactsJob,
    YoyIndexJob,
)
from basketline.streaming.monitors import FeedHealthJob, JumpAlertsJob, QuoteChecksJob
from basketline.streaming.products import LatestPricesJob, QuoteSessionsJob
from tests.odd_tables import HEADER
from tests.rows import make_df, plain, results


def run_with_crash_and_restart(job, stream):
    """Fail the job after it writes a batch but before the checkpoint commit, then restart it."""
    original_absorb = job.absorb

    def process_batch_and_fail(batch_df, batch_id):
        original_absorb(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.absorb = process_batch_and_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.start(stream).awaitTermination()
    job.absorb = original_absorb
    job.start(stream).awaitTermination()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    def run_batch(job, df, crash=False):
        df.write.parquet(f"{tmp_path}/inbox", mode="append")
        stream = spark.readStream.schema(df.schema).parquet(f"{tmp_path}/inbox")
        if crash:
            run_with_crash_and_restart(job, stream)
        else:
            job.start(stream).awaitTermination()
        return job.read()

    return run_batch


def feed(spark, *rows):
    """Build quotes for product 1 in category 7 from (price, date, landed_at) tuples."""
    return make_df(
        spark,
        "price_quotes",
        [(1, 7, "", price, date, 1, landed_at) for price, date, landed_at in rows],
    )


def test_landed_files_merge_into_existing_daily_facts(spark, folder, tmp_path):
    bronze_dir = Path(tmp_path, "bronze")
    bronze_dir.mkdir()
    job = LandedFileFactsJob(spark, folder, str(tmp_path))
    (bronze_dir / "a.csv").write_text(f"{HEADER}\n1,7,a,2,2025-01-01,1\n")
    job.start(job.arrivals.stream()).awaitTermination()
    # The last line is intentionally malformed.
    (bronze_dir / "b.csv").write_text(
        "sales,price,change_date,category_id,product_id\n3,8,20250101,7,1\nbroken\n"
    )
    run_with_crash_and_restart(job, job.arrivals.stream())
    assert plain(job.read()) == [("2025-01-01", 1, 7, 4, 4)]
    assert plain(job.quarantine.read()) == [("bronze/b.csv", 3, "fields", "broken")]

    (bronze_dir / "_late.csv").write_text(f"{HEADER}\n1,7,a,4,2025-01-01,5\n")
    for _ in range(2):
        job.start(job.arrivals.stream()).awaitTermination()
    assert plain(job.read()) == [("2025-01-01", 1, 7, 4, 9)]


def test_late_quote_revises_index_for_its_date_and_one_year_later(
    spark, folder, deliver
):
    job = YoyIndexJob(spark, folder)
    on_time_df = feed(
        spark, *[(10, f"{year}-05-01", f"{year}-05-01") for year in (2023, 2024, 2025)]
    )
    assert plain(deliver(job, on_time_df), "index_value") == [(100,)] * 4
    revised_df = deliver(job, feed(spark, (40, "2024-05-01", "2025-07-01")), crash=True)
    assert plain(revised_df.filter("dimension = 'overall'"), "date", "index_value") == [
        ("2024-05-01", 200),
        ("2025-05-01", 50),
    ]


def test_alert_is_retracted_when_late_point_fills_gap(spark, folder, deliver):
    job = JumpAlertsJob(spark, folder)
    jump_rows = [
        (date, "sku", sku, pct)
        for sku in "12"
        for date, pct in [("2025-01-01", 0), ("2025-03-01", 100)]
    ]
    assert plain(deliver(job, results(spark, *jump_rows)), "dimension_id", "step") == [
        ("1", 100),
        ("2", 100),
    ]
    active_alerts_df = deliver(
        job, results(spark, ("2025-02-01", "sku", "1", 50)), crash=True
    )
    assert plain(active_alerts_df, "dimension_id", "previous_date") == [
        ("2", "2025-01-01")
    ]


def corrupt_files(folder, pattern):
    """Zero out the matching Parquet files so that any batch that reads them fails."""
    files = list(Path(folder).glob(f"{pattern}/*.parquet"))
    assert files
    for path in files:
        path.write_bytes(bytes(path.stat().st_size))


def test_new_point_reads_only_current_and_previous_month_partitions(spark, folder):
    job = JumpAlertsJob(spark, folder)
    job.absorb(
        results(
            spark,
            *[
                (f"2025-0{month}-01", "sku", "1", 99 * (month == 1))
                for month in range(1, 7)
            ],
        ),
        0,
    )
    corrupt_files(folder, "points/layers/*/ym=20250[1-5]")
    job.absorb(results(spark, ("2025-09-01", "sku", "1", 70)), 1)
    assert plain(job.read(), "previous_date", "step") == [
        ("2025-01-01", -99),
        ("2025-06-01", 70),
    ]


@pytest.mark.parametrize("job_type", [LatestPricesJob, QuoteSessionsJob])
def test_quote_batch_does_not_read_existing_state(spark, folder, job_type):
    job = job_type(spark, folder)
    job.absorb(feed(spark, (2, "2025-01-02", "2025-01-02")), 0)
    corrupt_files(folder, "**")
    job.absorb(feed(spark, (3, "2025-01-03", "2025-01-03")), 1)


def test_older_quote_does_not_overwrite_latest_price(spark, folder, deliver):
    job = LatestPricesJob(spark, folder)
    deliver(job, feed(spark, (2, "2025-01-02", "2025-01-02")))
    late_df = feed(
        spark,
        *[
            (price, f"2025-01-0{day}", "2025-02-01")
            for day, price in enumerate([99, 8, 0], 1)
        ],
    )
    assert plain(deliver(job, late_df, crash=True)) == [(1, "2025-01-02", 4, 2)]


def test_late_row_merges_two_sessions_at_exactly_72_hour_gap(spark, folder, deliver):
    job = QuoteSessionsJob(spark, folder)
    timestamps = ["2025-10-30 12:00", "2025-11-05 12:00", "2025-11-08 12:00:00.000001"]
    assert (
        deliver(
            job, feed(spark, *[(None, None, landed_at) for landed_at in timestamps])
        ).count()
        == 3
    )
    sessions_df = deliver(
        job, feed(spark, (None, None, "2025-11-02 12:00")), crash=True
    )
    assert plain(sessions_df, "last_landed", "quote_count") == [
        ("2025-11-05 12:00:00", 3),
        (timestamps[2], 1),
    ]


def test_feed_health_counts_each_quote_in_seven_sliding_windows(spark, folder, deliver):
    job = FeedHealthJob(spark, folder)
    deliver(
        job,
        feed(
            spark,
            (5, "2025-01-07", "2025-01-07 23:59"),
            (0, "2020-01-01", "2025-01-07"),
        ),
    )
    windows_df = deliver(job, feed(spark, (5, "2025-01-04", "2025-01-07")), crash=True)
    assert plain(windows_df) == [
        (f"2025-01-0{start}", 7, 3, 1, 1, 3) for start in range(1, 8)
    ]


def test_findings_are_appended_exactly_once(spark, folder, deliver):
    products_df = make_df(spark, "stored_products", [(1, "", 8, "", 1, "2025-01-01")])
    job = QuoteChecksJob(
        spark,
        folder,
        products_df,
        make_df(spark, "category_tree", [(7, None, "", True, None)]),
    )
    quote_df = feed(spark, (5, "2025-01-07", "2025-01-07"))
    deliver(job, quote_df)
    assert (
        plain(deliver(job, quote_df, crash=True))
        == [(1, 7, "2025-01-07", 8, "category_mismatch")] * 2
    )


def test_older_upsert_does_not_restore_deleted_fact(spark, folder, deliver):
    job = FactCorrectionsJob(spark, folder)
    delete = ("2025-01-01", 1, 7, 3, 3, 1, "2025-06-02", "delete")
    older_upsert = ("2025-01-01", 1, 7, 5, 5, 2, "2025-06-01", "upsert")
    deliver(job, make_df(spark, "fact_corrections", [delete]))
    latest_df = deliver(
        job,
        make_df(spark, "fact_corrections", [older_upsert, older_upsert, delete]),
        crash=True,
    )
    assert plain(latest_df) == [("2025-01-01", 1, 7, 1, "delete", None, None, 2)]
