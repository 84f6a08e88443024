"""Streaming data quality monitors for quote feeds and published series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, DecimalType

from basketline.functions.columns import sum_columns
from basketline.functions.dates import date_range, month_start
from basketline.operators.cleaning import (
    with_quote_date,
    rejection_reason,
    filter_valid_quotes,
)
from basketline.operators.joins import lookup_join
from basketline.operators.quality import check_referential_integrity
from basketline.operators.series import JUMP_LIMIT, is_jump, with_steps
from basketline.schemas import DATE, DOUBLE, INT, LONG, SERIES_KEY, TEXT, build_schema
from basketline.sources.scratch import checkpoint
from basketline.sources.tables import Table, partition_by_hash, by_month
from basketline.streaming.job import StreamingJob
from basketline.workflows.increments import BatchLog, IncrementalTable, UpsertTable


class FeedHealthJob(StreamingJob):
    """Tracks quote volume, invalid quotes and delay per category over sliding windows of landing dates.

    The state store counts each quote once, keyed by landing date. Only those daily aggregates are
    exploded into windows, which avoids duplicating every quote for each window it falls in.
    """

    _COUNTS = ("quote_count", "invalid_count", "late_count")

    def __init__(self, spark: SparkSession, base_path: str, window_days: int = 7):
        super().__init__(base_path)
        self._window_days = window_days
        schema = build_schema(
            window_start=DATE,
            category_id=LONG,
            **dict.fromkeys(self._COUNTS, LONG),
            max_delay_days=INT,
        )
        self._windows = Table(
            spark, f"{base_path}/windows", schema, ("window_start", "category_id")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        landing_date = col("landed_at").cast("date")
        delay_days = when(rejection_reason().isNull(), datediff(landing_date, "date"))
        daily_metrics_df = (
            with_quote_date(stream_df)
            .groupBy(landing_date.alias("landed_on"), "category_id")
            .agg(
                count("*").alias("quote_count"),
                count_if(delay_days.isNull()).alias("invalid_count"),
                count_if(delay_days > 0).alias("late_count"),
                F.max(delay_days).alias("max_delay_days"),
            )
        )
        return daily_metrics_df.writeStream.outputMode("complete")

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        window_starts = date_range(
            date_sub("landed_on", self._window_days - 1), "landed_on"
        )
        self._windows.replace(
            batch_df.withColumn("window_start", explode(window_starts))
            .groupBy("window_start", "category_id")
            .agg(
                *sum_columns(*self._COUNTS),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )

    def read(self) -> DataFrame:
        return self._windows.read()


class QuoteChecksJob(StreamingJob):
    """Appends valid quotes that fail product or category referential integrity checks to a review table."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        product_inserts_df: DataFrame,
        category_tree_df: DataFrame,
    ):
        super().__init__(base_path)
        self._product_inserts = product_inserts_df
        self._tree = category_tree_df
        schema = build_schema(
            product_id=LONG,
            category_id=LONG,
            date=DATE,
            expected_category_id=LONG,
            finding=TEXT,
        )
        self._review = BatchLog(spark, f"{base_path}/review", schema)

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        self._review.append(
            check_referential_integrity(
                filter_valid_quotes(batch_df), self._product_inserts, self._tree
            ),
            batch_no,
        )

    def read(self) -> DataFrame:
        return self._review.read()


class JumpAlertsJob(StreamingJob):
    """Maintains alerts for jumps in published series, retracting those that later rows invalidate.

    A late-arriving row can update a data point or fill a gap, which changes the deltas in its month and the first
    delta of the series' next month. A lookup table of the months with data for each series identifies those months
    and the preceding one, so no other month's points are read. Alerts are stored per series and month.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        jump_limit: float = JUMP_LIMIT,
        buckets: int = 8,
    ):
        super().__init__(base_path)
        self._limit = jump_limit
        series_schema = build_schema(**dict.fromkeys(SERIES_KEY, TEXT))
        key_cols = (*SERIES_KEY, "date")
        points_schema = build_schema(
            series_schema, date=DATE, total=DecimalType(28, 4), publications=LONG
        )
        self._points = IncrementalTable(
            spark,
            f"{base_path}/points",
            points_schema,
            key_cols,
            by_month(),
            _sum_points,
        )
        months_schema = build_schema(series_schema, months=ArrayType(DATE))
        by_series = partition_by_hash(*SERIES_KEY, buckets=buckets)
        self._months = IncrementalTable(
            spark,
            f"{base_path}/months",
            months_schema,
            SERIES_KEY,
            by_series,
            _merge_series_months,
        )
        alerts_schema = build_schema(
            series_schema,
            date=DATE,
            jumps=ArrayType(build_schema(date=DATE, previous_date=DATE, step=DOUBLE)),
        )
        self._alerts = UpsertTable(
            spark, f"{base_path}/alerts", alerts_schema, key_cols, by_month()
        )

    def absorb(self, batch_df: DataFrame, batch_no: int) -> None:
        published_df = batch_df.withColumns(
            {"total": col("yoy_pct"), "publications": lit(1)}
        )
        new_points_df = self._points.absorb(_sum_points(published_df), batch_no)
        affected_months_df = new_points_df.groupBy(*SERIES_KEY).agg(
            collect_set(month_start("date")).alias("months")
        )
        required_months_df = checkpoint(
            self._months_around(self._months.absorb(affected_months_df, batch_no))
        )

        stored_df = self._points.read(
            self._points.partitions_of(
                required_months_df.withColumnRenamed("month", "date")
            )
        )
        points_df = lookup_join(
            stored_df.withColumn("month", month_start("date")),
            required_months_df,
            [*SERIES_KEY, "month"],
        )
        deltas_df = with_steps(
            points_df.withColumn(
                "point", F.round(col("total") / col("publications"), 8)
            ),
            "point",
        )
        alert = struct("date", "previous_date", col("step").cast("double"))
        jumps = collect_list(when(is_jump(col("step"), self._limit), alert)).alias(
            "jumps"
        )
        recomputed_alerts_df = (
            deltas_df.filter("redo").groupBy(*SERIES_KEY, "month").agg(jumps)
        )
        self._alerts.absorb(
            recomputed_alerts_df.withColumnRenamed("month", "date"), batch_no
        )

    def read(self) -> DataFrame:
        return self._alerts.read().select(*SERIES_KEY, inline("jumps"))

    def _months_around(self, affected_months_df: DataFrame) -> DataFrame:
        """Return each series' affected months and their neighbours; ``redo`` flags those needing alerts recomputed."""
        month = col("month")
        previous_month = array_max(F.filter("months", lambda other: other < month))
        next_month = array_min(F.filter("months", lambda other: other > month))
        exploded_df = affected_months_df.select(
            *SERIES_KEY, explode("months").alias("month")
        )
        return (
            lookup_join(self._months.read(), exploded_df, SERIES_KEY)
            .select(
                *SERIES_KEY,
                posexplode(array(previous_month, month, next_month)).alias(
                    "place", "month"
                ),
            )
            .filter(month.isNotNull())
            .groupBy(*SERIES_KEY, "month")
            .agg((F.max("place") > 0).alias("redo"))
        )


def _merge_series_months(series: DataFrame) -> DataFrame:
    return series.groupBy(*SERIES_KEY).agg(
        array_distinct(flatten(collect_list("months"))).alias("months")
    )


def _sum_points(points_df: DataFrame) -> DataFrame:
    return points_df.groupBy(*SERIES_KEY, "date").agg(
        *sum_columns("total", "publications")
    )
