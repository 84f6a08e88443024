"""Text and array column expressions that scale near-linearly with input length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    nullif,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

from basketline.functions.columns import ColumnOrName, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Represents a null ID where IDs are passed as non-nullable 64-bit integers.
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(text: ColumnOrName = "text") -> Column:
    return coalesce(as_column(text), lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def fill_null_id(doc_id: ColumnOrName = "doc_id") -> Column:
    return coalesce(as_column(doc_id).cast("long"), lit(NULL_ID_SENTINEL))


def restore_null_id(doc_id: ColumnOrName = "doc_id") -> Column:
    return nullif(as_column(doc_id), lit(NULL_ID_SENTINEL))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan with an associative ``combine``. Doubling is O(n log n); appending would be O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= offset, combine(get(acc, i - offset), x)).otherwise(
                x
            ),
        )

    def scan(items: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(levels, items, scan_step)

    return let(values, scan)
