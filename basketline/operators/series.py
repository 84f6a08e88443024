"""Published index series: resampling, smoothing and jump detection.

A date may have been published several times. Series are aggregated to one point per date before
window functions are applied, so window partition size is bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from basketline.functions import labels
from basketline.functions.dates import period_start
from basketline.schemas import SERIES_KEY

# Threshold in index points. A larger change between consecutive values suggests bad source data.
JUMP_LIMIT = 50.0


def filter_by_dimension(results: DataFrame, *dimensions: str) -> DataFrame:
    return results.filter(col("dimension").isin(*dimensions))


def filter_by_index_type(
    results: DataFrame, index_type: str = labels.FISHER_YOY
) -> DataFrame:
    """Filter to one index type, since averaging across types is not meaningful."""
    return results.filter(col("index_type") == index_type)


def resample(results: DataFrame, frequencies: Sequence[str] = ("W",)) -> DataFrame:
    """Average ``yoy_pct`` per series by day, week or month. Periods without a value are omitted."""
    periods = [
        struct(lit(freq).alias("freq"), period_start("date", freq).alias("bucket"))
        for freq in frequencies
    ]
    return (
        results.dropna(subset=["yoy_pct"])
        .select("dimension", "dimension_id", "yoy_pct", inline(array(*periods)))
        .groupBy("freq", "dimension", "dimension_id", "bucket")
        .agg(F.round(avg("yoy_pct"), 8).cast("double").alias("yoy_pct"))
    )


def build_chart_lines(
    results: DataFrame, freq: str = "D", index_type: str = labels.FISHER_YOY
) -> DataFrame:
    """Build the labeled overall and category series for the inflation chart."""
    chart_results = filter_by_dimension(
        filter_by_index_type(results, index_type), labels.OVERALL, labels.CATEGORY
    )
    overall_id = when(col("dimension") == labels.OVERALL, labels.OVERALL_ID)
    lines = resample(
        chart_results.withColumn(
            "dimension_id", overall_id.otherwise(col("dimension_id"))
        ),
        [freq],
    )
    return lines.select(labels.chart_label().alias("series"), "bucket", "yoy_pct")


def compute_daily_points(results: DataFrame, value_col: str) -> DataFrame:
    """Average the published values into one point per series and date."""
    return results.groupBy(*SERIES_KEY, "date").agg(avg(value_col).alias(value_col))


def with_steps(
    points: DataFrame, value_col: str, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``previous_date`` and ``step``, the change from the previous point regardless of date gaps.

    ``step`` is null if either value is null.
    """
    series_window = Window.partitionBy(*series_key).orderBy("date")
    return points.withColumns(
        {
            "previous_date": lag("date").over(series_window),
            "step": col(value_col) - lag(value_col).over(series_window),
        }
    )


def is_jump(step: Column, threshold: float = JUMP_LIMIT) -> Column:
    """Check whether the absolute step strictly exceeds the threshold, rounding off floating-point error."""
    return F.round(F.abs(step), 10) > threshold


def find_overall_jumps(levels: DataFrame, threshold: float = JUMP_LIMIT) -> DataFrame:
    """Return the dates on which the overall index jumps. Steps to or from a null value are ignored."""
    steps = with_steps(
        filter_by_dimension(levels, labels.OVERALL), "index_value", ["dimension_id"]
    )
    return steps.filter(is_jump(col("step"), threshold)).select(
        "date", "previous_date", "index_value", "step"
    )


def find_largest_steps(results: DataFrame, threshold: float = JUMP_LIMIT) -> DataFrame:
    """Return each series' largest absolute step, the first date it occurs and whether it is a jump."""
    abs_step = F.abs("step")
    sort_key = when(abs_step.isNotNull(), struct(-abs_step, "date"))
    return (
        with_steps(compute_daily_points(results, "yoy_pct"), "yoy_pct")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("point_count"),
            F.max(abs_step).cast("double").alias("max_step"),
            F.min(sort_key)["date"].alias("jump_date"),
            coalesce(is_jump(F.max(abs_step), threshold), lit(False)).alias("alert"),
        )
    )


def compute_trailing_mean(results: DataFrame, days: int = 28) -> DataFrame:
    """Compute each series' moving average over the trailing ``days`` calendar days."""
    trailing_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    points = compute_daily_points(
        results.withColumn("index_value", col("index_value").cast("double")),
        "index_value",
    )
    return points.select(
        *SERIES_KEY,
        "date",
        count("*").over(trailing_window).alias("window_points"),
        avg("index_value").over(trailing_window).alias("smoothed_index"),
    )
