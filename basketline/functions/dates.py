"""Date arithmetic. Avoids timestamps, so results are independent of the session time zone."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    date_from_unix_date,
    dayofmonth,
    last_day,
    lit,
    sequence,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from basketline.functions.columns import ColumnOrName, as_column, is_digit

FREQUENCIES = ("D", "W", "M")

DateSpan = tuple[dt.date, dt.date]


def parse_quote_date(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd or yyyyMMdd date from ``text``, returning null if it is invalid.

    Any trailing time or time zone is ignored, because quotes are dated by the shop's local calendar day.
    """
    text = as_column(text)
    # The cast validates the digits and the date; these checks only enforce field widths, more cheaply than a regex.
    is_dashed = (
        (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & is_digit(text.substr(10, 1))
    )
    is_compact = is_digit(text.substr(8, 1))
    with_dashes = concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    )
    iso_date = when(is_dashed, text.substr(1, 10)).when(is_compact, with_dashes)
    return when(text.substr(1, 4).between("0001", "9999"), iso_date.try_cast("date"))


def span_bounds(span: DateSpan | None) -> list[Column]:
    """Return a span's start and end date literals, cast from strings because ``lit`` fails before the year 1000."""
    return [lit(day and day.isoformat()).cast("date") for day in span or (None, None)]


def year_later(date: ColumnOrName) -> Column:
    """Add one calendar year; 29 February becomes 28 February."""
    return add_months(date, 12)


def subtract_one_year(date: ColumnOrName) -> Column:
    """Subtract one calendar year; 29 February becomes 28 February."""
    return add_months(date, -12)


def anniversary(date: ColumnOrName) -> Column:
    """Return an MMdd integer key for matching dates across years; 29 February maps to 28 February."""
    month_day = F.month(date) * 100 + dayofmonth(date)
    return when(month_day == 229, 228).otherwise(month_day)


def next_month_comparison_dates(date: ColumnOrName) -> Column:
    """Return the array of dates that use ``date`` as their month-over-month base date.

    For example, 28 February 2023 maps to 28 through 31 March, while 30 January has no match and returns null.
    """
    date = as_column(date)
    start = add_months(date, 1)
    end = when(date == last_day(date), last_day(start)).otherwise(start)
    return when(dayofmonth(start) == dayofmonth(date), date_range(start, end))


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the array of dates from ``start`` to ``end``, inclusive."""
    return transform(sequence(unix_date(start), unix_date(end)), date_from_unix_date)


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the array of month start dates from the month of ``start`` to the month of ``end``, inclusive."""
    months_apart = (year(end) - year(start)) * 12 + F.month(end) - F.month(start)
    return transform(
        sequence(lit(0), months_apart),
        lambda offset: add_months(month_start(start), offset),
    )


def month_start(date: ColumnOrName) -> Column:
    return trunc(date, "month")


def year_month(date: ColumnOrName) -> Column:
    """Return the yyyyMM integer used as the table partition key."""
    return year(date) * 100 + F.month(date)


def period_start(date: ColumnOrName, freq: str) -> Column:
    """Truncate a date to its day (``D``), the Monday of its week (``W``) or the first of its month (``M``)."""
    if freq not in FREQUENCIES:
        raise ValueError(
            f"unknown frequency {freq!r}; choose from {', '.join(FREQUENCIES)}"
        )
    return (
        as_column(date)
        if freq == "D"
        else trunc(date, "week" if freq == "W" else "month")
    )


def span_to_months(span: DateSpan) -> list[int]:
    """Return every month that overlaps the span, as yyyyMM integers."""
    first, last = (day.year * 12 + day.month - 1 for day in span)
    return [month // 12 * 100 + month % 12 + 1 for month in range(first, last + 1)]


def months_to_span(months: Collection[int]) -> DateSpan | None:
    """Return the smallest date span that fully covers the given yyyyMM months, or None if there are none."""
    if not months:
        return None
    first = divmod(min(months), 100)
    last = divmod(max(months), 100)
    return dt.date(*first, 1), dt.date(*last, calendar.monthrange(*last)[1])


def with_base_months(months: Iterable[int]) -> set[int]:
    """Return the given yyyyMM months plus the prior-year base months needed to compute their index."""
    return {month - 100 * years_back for month in months for years_back in (0, 1)}
