"""Seasonal adjustment of each category's daily price level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_from_unix_date,
    log,
    unix_date,
    when,
)

from basketline.functions.columns import upper_median
from basketline.functions.dates import month_start
from basketline.operators.joins import lookup_join
from basketline.operators.two_way import fit_slot_effects
from basketline.sources.scratch import checkpoint
from basketline.sources.tasks import ship_package

_DAYS_PER_YEAR = 365.25
_HARMONICS = 3
_ROLLING_WINDOW = "41D"
_MIN_FESTIVAL_EFFECT = 0.01
_NEIGHBOURS = 7
# Ridge penalties. The harmonic penalty is equivalent to observing ten days with no seasonal effect.
_HARMONIC_PENALTY = 5.0
_CURVATURE_PENALTY = 0.1

_DECOMPOSITION_SCHEMA = (
    "category_id long, base_month date, date date, sku_count long, index_value double, trend double, "
    "seasonal_factor double, festival_factor double, remainder_factor double, adjusted_index double, "
    "season_determined double"
)


def compute_daily_log_levels(facts: DataFrame, max_ratio: float = 4.0) -> DataFrame:
    """Compute the mean log price per category and day, net of SKU fixed effects.

    SKU effects come from a regression on month and SKU, so products that enter or leave don't shift the result.
    A price that differs from its rolling median by more than a factor of ``max_ratio`` is treated as an outlier and
    replaced by that median, which preserves persistent level shifts of any size. Levels are comparable across days
    with the same ``base_month``, the earliest month they are connected to through shared SKUs.
    """
    sku_window = Window.partitionBy("group", "entity")
    rolling_window = sku_window.orderBy("date").rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
    log_price = col("log_price")
    median = col("usual")
    daily_prices = checkpoint(
        facts.where(col("price") > 0)
        .groupBy(
            col("category_id").alias("group"), col("sku_id").alias("entity"), "date"
        )
        .agg(avg(log("price")).alias("log_price"))
        .withColumn("usual", upper_median(collect_list(log_price).over(rolling_window)))
        .withColumn(
            "log_price",
            when(F.abs(log_price - median) > math.log(max_ratio), median).otherwise(
                log_price
            ),
        )
        .withColumn("slot", unix_date(month_start("date")).cast("long"))
    )
    monthly_prices = daily_prices.groupBy("group", "entity", "slot").agg(
        count("*").cast("double").alias("weight"), avg(log_price).alias("month_level")
    )
    month_effects = fit_slot_effects(monthly_prices, ["month_level"]).select(
        "group", "slot", "base_slot", "month_level"
    )
    return (
        lookup_join(daily_prices, checkpoint(month_effects), ["group", "slot"])
        .withColumn("own_level", avg(log_price - col("month_level")).over(sku_window))
        .groupBy(
            col("group").alias("category_id"),
            date_from_unix_date("base_slot").alias("base_month"),
            "date",
        )
        .agg(
            count("*").alias("sku_count"),
            avg(log_price - col("own_level")).alias("log_level"),
        )
    )


def seasonally_adjust(levels: DataFrame) -> DataFrame:
    """Rebase the output of ``compute_daily_log_levels`` to 100 and decompose it into a trend and three factors.

    index_value = trend * seasonal_factor * festival_factor * remainder_factor, and ``adjusted_index``
    excludes the seasonal and holiday effects. ``season_determined`` ranges from 0 (seasonality can't be separated
    from the trend, so none is removed) to 1. Each pandas group holds one row per day for a single category.
    """
    ship_package(levels.sparkSession)
    return levels.groupBy("category_id", "base_month").applyInPandas(
        _decompose, _DECOMPOSITION_SCHEMA
    )


def _decompose(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date")
    log_level = pd.Series(
        series["log_level"].to_numpy(),
        pd.DatetimeIndex(series["date"].to_numpy("datetime64[s]")),
    )
    log_level -= log_level.iloc[0]
    holiday_effects = _estimate_holiday_effects(log_level)
    days = (log_level.index - log_level.index[0]).days.to_numpy()
    trend, seasonal, seasonal_dof_ratio = _fit_trend_and_seasonality(
        days, log_level.to_numpy() - holiday_effects
    )
    adjusted = log_level.to_numpy() - seasonal - holiday_effects
    return series.drop(columns="log_level").assign(
        index_value=100 * np.exp(log_level.to_numpy()),
        trend=100 * np.exp(trend),
        seasonal_factor=np.exp(seasonal),
        festival_factor=np.exp(holiday_effects),
        remainder_factor=np.exp(adjusted - trend),
        adjusted_index=100 * np.exp(adjusted),
        season_determined=seasonal_dof_ratio,
    )


def _estimate_holiday_effects(log_level: pd.Series) -> np.ndarray:
    """Infer holiday effects from calendar days that fall well below the rolling median every year."""
    deviation = log_level - log_level.rolling(_ROLLING_WINDOW, center=True).median()
    threshold = max(_MIN_FESTIVAL_EFFECT, 3 * deviation.abs().median())
    by_calendar_day = deviation.groupby([deviation.index.month, deviation.index.day])
    is_holiday = (by_calendar_day.transform("size") > 1) & (
        by_calendar_day.transform("max") < -threshold
    )
    return by_calendar_day.transform("mean").where(is_holiday, 0.0).to_numpy()


def _fit_trend_and_seasonality(
    days: np.ndarray, log_level: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit a piecewise linear trend with yearly knots and annual Fourier terms in a single ridge regression.

    Works for any series length: the penalty shrinks seasonal terms that the data identify poorly. Returns the trend,
    the seasonal component and the ratio of its effective to nominal degrees of freedom.
    """
    years = days / _DAYS_PER_YEAR
    linear = np.column_stack([np.ones(len(days)), years])
    hinges = np.maximum(years[:, None] - np.unique(np.floor(years))[1:], 0)
    angles = 2 * np.pi * years[:, None] * np.arange(1, _HARMONICS + 1)
    fourier = np.hstack([np.sin(angles), np.cos(angles)])
    design = np.hstack([linear, hinges, fourier])
    fourier_slice = slice(-fourier.shape[1], None)
    penalties = np.repeat(
        [0, _CURVATURE_PENALTY, _HARMONIC_PENALTY],
        [basis.shape[1] for basis in (linear, hinges, fourier)],
    )
    gram = design.T @ design
    inverse = np.linalg.pinv(gram + np.diag(penalties), hermitian=True)
    coefs = inverse @ design.T @ log_level
    seasonal = fourier @ coefs[fourier_slice]
    return (
        design @ coefs - seasonal,
        seasonal,
        float(np.diag(inverse @ gram)[fourier_slice].mean().clip(0, 1)),
    )
