"""Price validation and aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, least, log, when

from basketline.functions.columns import ColumnOrName, as_column, sum_columns
from basketline.schemas import PRICE

# Exclusive upper bound of the stored price type.
PRICE_LIMIT = 1e14

# Log price differences below this tolerance are treated as floating-point error.
LOG_EPSILON = 1e-12


def is_valid_price(value: ColumnOrName) -> Column:
    """Check that a price is positive and fits ``PRICE``. NaN fails because Spark orders it above every number."""
    value = as_column(value)
    return value.isNotNull() & (value > 0) & (value < PRICE_LIMIT)


def is_finite(value: ColumnOrName) -> Column:
    return F.abs(value) < float("inf")


def geometric_mean(price: ColumnOrName) -> Column:
    """Aggregate valid prices into their unweighted geometric mean, or null if there are none."""
    valid_price = when(is_valid_price(price), as_column(price))
    return _clamp_mean(
        exp(avg(log(valid_price))), F.min(valid_price), F.max(valid_price)
    )


def rounded_geometric_mean(price: ColumnOrName) -> Column:
    """Aggregate positive stored prices into their geometric mean, rounded half up to the ``PRICE`` type."""
    min_price = F.min(price).cast(PRICE)
    max_price = F.max(price).cast(PRICE)
    mean = _clamp_mean(exp(avg(log(price))).try_cast(PRICE), min_price, max_price)
    return when(min_price == max_price, min_price).otherwise(mean)


def price_summary(price: ColumnOrName) -> list[Column]:
    """Return partial aggregates for computing a geometric mean incrementally as more quotes arrive."""
    return [
        count("*").alias("quote_count"),
        F.sum(log(price)).alias("log_sum"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    ]


def merge_price_summaries() -> list[Column]:
    """Return aggregates that merge multiple ``price_summary`` rows into one."""
    return [
        *sum_columns("quote_count", "log_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def summary_geometric_mean() -> Column:
    """Compute the unrounded geometric mean from a ``price_summary`` row."""
    return _clamp_mean(
        exp(col("log_sum") / col("quote_count")), col("min_price"), col("max_price")
    )


def _clamp_mean(mean: Column, min_price: Column, max_price: Column) -> Column:
    """Clamp the mean to the price range, so identical prices stay exact despite exp(log(x)) rounding error."""
    return least(greatest(mean, min_price), max_price)
