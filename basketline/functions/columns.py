"""General helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in names]


def upper_median(values: Column) -> Column:
    """Return the upper median of an array, or null if it is empty."""
    return get(sort_array(values), shiftright(size(values), 1))


def is_digit(character: Column) -> Column:
    return character.between("0", "9")


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator so that a downstream filter doesn't re-evaluate it."""
    return explode(array(value))


def null_safe_hash(*values: ColumnOrName) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, is sensitive to the positions of nulls."""
    return xxhash64(*values, *[as_column(value).isNull() for value in values])


def deterministic_uniform(*values: ColumnOrName) -> Column:
    """Hash ``values`` to a uniformly distributed number in [0, 1).

    Use instead of ``rand`` when the result must be stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)
