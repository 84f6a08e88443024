"""Replay recorded tables through the streaming jobs in several batches, restarting the job before each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketline.plans import common
from basketline.sources.inputs import read_table
from basketline.sources.scratch import ScratchFolder
from basketline.sources.warehouse import Warehouse
from basketline.streaming.facts import (
    FactCorrectionsJob,
    LandedFileFactsJob,
    YoyIndexJob,
)
from basketline.streaming.monitors import FeedHealthJob, JumpAlertsJob, QuoteChecksJob
from basketline.streaming.products import LatestPricesJob, QuoteSessionsJob
from basketline.streaming.replay import (
    split_by_time,
    split_by_hash,
    replay,
    replay_files,
)

# The feed health job keeps one state row per day and category, regardless of feed size.
_HEALTH_STATE_PARTITIONS = 2


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the fact table incrementally as CSV files arrive in the landing folder."""
    warehouse = Warehouse.temporary(spark)
    archive_batches = split_by_hash(common.read_archive(spark, data_dir), "file_key")
    return replay_files(
        LandedFileFactsJob(spark, warehouse.root, warehouse.root),
        archive_batches,
        warehouse.root,
    )


def stream_yoy_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily index from the quote feed, recomputing days affected by late-arriving quotes."""
    return replay(
        YoyIndexJob(spark, ScratchFolder(spark).path),
        _quote_deliveries(spark, data_dir),
    )


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current jump alerts for published series whose rows arrive out of order."""
    results = common.read_results(spark, data_dir)
    return replay(
        JumpAlertsJob(spark, ScratchFolder(spark).path),
        split_by_hash(results, *results.columns),
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest price for each product from an out-of-order feed."""
    return replay(
        LatestPricesJob(spark, ScratchFolder(spark).path),
        _quote_deliveries(spark, data_dir),
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quote feed's volume, reject count and delay over sliding seven-day windows."""
    scratch_dir = ScratchFolder(spark).path
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", _HEALTH_STATE_PARTITIONS)
    return replay(
        FeedHealthJob(spark, scratch_dir), _quote_deliveries(stream_session, data_dir)
    )


def stream_quote_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize quotes by product to reveal stock-outs and feed outages."""
    return replay(
        QuoteSessionsJob(spark, ScratchFolder(spark).path),
        _quote_deliveries(spark, data_dir),
    )


def stream_quote_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review table of incoming quotes that don't match the product dimension or the category list."""
    product_inserts = read_table(spark, data_dir, "stored_products")
    category_tree = common.read_tree(spark, data_dir)
    return replay(
        QuoteChecksJob(
            spark, ScratchFolder(spark).path, product_inserts, category_tree
        ),
        _quote_deliveries(spark, data_dir),
    )


def stream_fact_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest correction for each fact from an out-of-order, at-least-once feed."""
    batches = split_by_hash(
        read_table(spark, data_dir, "fact_corrections"), "correction_id"
    )
    return replay(FactCorrectionsJob(spark, ScratchFolder(spark).path), batches)


def _quote_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_time(common.read_quotes(spark, data_dir).drop("name"), "landed_at")
