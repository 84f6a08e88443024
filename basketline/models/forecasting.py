"""Short-term forecasts of published index series.

Year-over-year series are mostly flat, with occasional level shifts and short spikes caused by promotions
in either year. The forecast is therefore the latest *inlier*: the most recent point within a tolerance band
around the series' baseline. The baseline is an exponentially weighted median of the full history.
The decay half-life and band width are tuned by backtesting.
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
    date_add,
    date_sub,
    desc,
    explode,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from basketline.functions.dates import date_range, span_bounds
from basketline.operators.matching import get_date_span
from basketline.operators.series import compute_daily_points
from basketline.schemas import SERIES_KEY
from basketline.sources.scratch import checkpoint

MIN_POINTS = 28

_BANDS = (0.02, 0.05, 0.1, 0.2, 0.5, 100.0)
_HALF_LIVES = (7, 14, 56)
_DEFAULT_HYPERPARAMETERS = (14, 0.1)


def backtest(results: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast the last ``horizon`` days from earlier data and return the forecasts alongside the actuals."""
    values = results.withColumn("index_value", col("index_value").cast("double"))
    points = checkpoint(compute_daily_points(values, "index_value"))
    _, latest_date = span_bounds(get_date_span(results))
    cutoff = date_sub(latest_date, horizon)
    actuals = points.filter(col("date") > cutoff).withColumnRenamed(
        "index_value", "actual_index"
    )
    return (
        forecast(points, cutoff, horizon)
        .join(actuals, [*SERIES_KEY, "date"], "left")
        .select(*SERIES_KEY, "date", "actual_index", "forecast_index")
    )


def forecast(points: DataFrame, cutoff: Column, horizon: int = 14) -> DataFrame:
    """Return ``forecast_index`` for the ``horizon`` days after ``cutoff``, for series with enough history by then."""
    forecast_dates = date_range(date_add(cutoff, 1), date_add(cutoff, horizon))
    half_life, band = _tune_hyperparameters(points, cutoff, horizon)
    levels = _estimate_baseline_levels(points, cutoff, [half_life], [band])
    return levels.select(
        *SERIES_KEY, explode(forecast_dates).alias("date"), "forecast_index"
    )


def _tune_hyperparameters(
    points: DataFrame, cutoff: Column, horizon: int
) -> tuple[int, float]:
    """Return the half-life and band with the lowest MAE across all series over the ``horizon`` days to ``cutoff``."""
    origin = date_sub(cutoff, horizon)
    best_params = (
        _estimate_baseline_levels(points, origin, _HALF_LIVES, _BANDS)
        .join(
            points.filter((col("date") > origin) & (col("date") <= cutoff)),
            list(SERIES_KEY),
        )
        .groupBy("half_life", "band")
        .agg(
            F.round(avg(F.abs(col("index_value") - col("forecast_index"))), 6).alias(
                "error"
            )
        )
        .orderBy("error", "half_life", "band")
        .first()
    )
    return (
        (best_params["half_life"], best_params["band"])
        if best_params
        else _DEFAULT_HYPERPARAMETERS
    )


def _estimate_baseline_levels(
    points: DataFrame, origin: Column, half_lives: Sequence[int], bands: Sequence[float]
) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY)
    value = col("index_value")
    baseline = col("usual")

    def compute_baseline(half_life: int) -> Column:
        median = F.min(when(col(f"past_middle_{half_life}"), value)).over(series_window)
        return struct(lit(half_life).alias("half_life"), median.alias("usual"))

    def is_at_or_above_median(half_life: int) -> Column:
        weight_sum = F.sum(0.5 ** (col("age") / half_life))
        return 2 * weight_sum.over(
            series_window.orderBy(value, "date")
        ) >= weight_sum.over(series_window)

    inlier_date = when(
        F.abs(value - baseline) <= col("band") * F.abs(baseline), col("date")
    )
    return (
        points.filter(col("date") <= origin)
        .withColumns(
            {
                "age": row_number().over(series_window.orderBy(desc("date"))),
                "known": count("*").over(series_window),
            }
        )
        .filter(col("known") >= MIN_POINTS)
        .withColumns(
            {
                f"past_middle_{half_life}": is_at_or_above_median(half_life)
                for half_life in half_lives
            }
        )
        .withColumn("levels", array(*map(compute_baseline, half_lives)))
        .select(*SERIES_KEY, "date", value, inline("levels"))
        .withColumn("band", explode(lit(list(bands))))
        .groupBy(*SERIES_KEY, "half_life", "band")
        .agg(
            coalesce(max_by(value, inlier_date), F.max(baseline)).alias(
                "forecast_index"
            )
        )
    )
