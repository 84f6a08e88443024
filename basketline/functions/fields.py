"""Strict parsing of the fields in a CSV line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
)

from basketline.functions.columns import is_digit

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"[^,]*+|(?!")[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quoted field is unterminated."""
    is_well_formed = line.rlike(rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(is_well_formed, fields)


def read_text(field: Column) -> Column:
    """Return the unquoted field, or null if it is empty."""
    quoted_text, suffix = (
        regexp_extract(field, f'(?s)^"({_QUOTED_TEXT})"(.*)', group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def read_integer(field: Column) -> Column:
    """Parse a 64-bit integer with an optional sign. Return null for anything else, such as " 7" or "2.5"."""
    return _unquote_if_matches(field, r"[+-]?\d++").try_cast("bigint")


def read_number(field: Column) -> Column:
    """Parse a decimal number with an optional exponent. Return null for anything else, such as "NaN" or "5d"."""
    return _unquote_if_matches(
        field, r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
    ).try_cast("double")


def _unquote_if_matches(field: Column, pattern: str) -> Column:
    """Return the unquoted field if it can match ``pattern``, otherwise null.

    A cast wrongly accepts padding, words, type suffixes and a "0x" prefix. A field that starts with
    1 to 9 and ends in a digit has none of these, so most fields skip the slower regex check.
    """
    can_skip_regex = field.between("1", ":") & is_digit(field.substr(-1, 1))
    return when(can_skip_regex, field).when(
        field.rlike(rf'^("?){pattern}\1\z'), btrim(field, lit('"'))
    )
