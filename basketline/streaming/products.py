"""Streaming jobs that track per-product state from a live quote feed.

Quotes are pre-aggregated to one row per product and day before the shuffle, so a high-volume product
does not cause skew. ``buckets`` hash-partitions a job's table by product and must not change once the table exists.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, max_by

from basketline.functions.columns import sum_columns
from basketline.functions.prices import (
    merge_price_summaries,
    price_summary,
    summary_geometric_mean,
)
from basketline.operators.cleaning import PRICE_SUMMARY, filter_valid_quotes
from basketline.operators.grouping import transform_by_key
from basketline.schemas import DATE, LONG, PRICE, TIMESTAMP, build_schema
from basketline.sources.tables import partition_by_hash
from basketline.streaming.job import StreamingJob
from basketline.workflows.increments import IncrementalTable


class LatestPricesJob(StreamingJob):
    """Maintains each product's price on its latest quote date, regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 8):
        super().__init__(folder)
        schema = build_schema(product_id=LONG, last_date=DATE, **PRICE_SUMMARY)
        partitioning = partition_by_hash("product_id", buckets=buckets)
        self._prices = IncrementalTable(
            spark,
            f"{folder}/prices",
            schema,
            ("product_id",),
            partitioning,
            _get_latest_daily_summaries,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        def summarize_latest_prices(valid_quotes: DataFrame) -> DataFrame:
            daily_groups = valid_quotes.groupBy(
                "product_id", col("date").alias("last_date")
            )
            return _get_latest_daily_summaries(
                daily_groups.agg(*price_summary("price"))
            )

        self._prices.absorb(
            transform_by_key(
                filter_valid_quotes(batch_df), ["product_id"], summarize_latest_prices
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        price = summary_geometric_mean().cast(PRICE).alias("price")
        return self._prices.read().select(
            "product_id", "last_date", price, "quote_count"
        )


class QuoteSessionsJob(StreamingJob):
    """Maintains per-product quote sessions, split by inactivity gaps longer than ``gap_days``.

    The gap threshold is a whole number of 24-hour periods, so rows that land on the same day always share a session.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_days: int = 3, buckets: int = 8
    ):
        super().__init__(folder)
        schema = build_schema(
            product_id=LONG,
            first_landed=TIMESTAMP,
            last_landed=TIMESTAMP,
            quote_count=LONG,
        )
        partitioning = partition_by_hash("product_id", buckets=buckets)
        self._join = partial(_merge_sessions, gap_days=gap_days)
        self._sessions = IncrementalTable(
            spark,
            f"{folder}/sessions",
            schema,
            ("product_id", "first_landed"),
            partitioning,
            self._join,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_sessions = (
            batch_df.dropna(subset=["product_id"])
            .groupBy("product_id", col("landed_at").cast("date"))
            .agg(
                F.min("landed_at").alias("first_landed"),
                F.max("landed_at").alias("last_landed"),
                count("*").alias("quote_count"),
            )
        )
        self._sessions.absorb(self._join(daily_sessions), batch_id)

    def read(self) -> DataFrame:
        return self._sessions.read()


def _get_latest_daily_summaries(days: DataFrame) -> DataFrame:
    latest_aggs = [
        max_by(col_name, "last_date").alias(col_name)
        for col_name in ("last_date", *PRICE_SUMMARY)
    ]
    return (
        days.groupBy("product_id", "last_date")
        .agg(*merge_price_summaries())
        .groupBy("product_id")
        .agg(*latest_aggs)
    )


def _merge_sessions(sessions: DataFrame, gap_days: int) -> DataFrame:
    """Merge sessions that overlap or are at most ``gap_days`` apart; late data may bridge two stored sessions."""
    product_window = Window.partitionBy("product_id").orderBy("first_landed")
    previous_max_end = F.max("last_landed").over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = make_dt_interval(days=lit(gap_days))
    return (
        sessions.withColumn("starts", col("first_landed") > previous_max_end + gap)
        .withColumn("session", count_if("starts").over(product_window))
        .groupBy("product_id", "session")
        .agg(
            F.min("first_landed").alias("first_landed"),
            F.max("last_landed").alias("last_landed"),
            *sum_columns("quote_count"),
        )
        .drop("session")
    )
