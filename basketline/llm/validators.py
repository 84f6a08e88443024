"""Checksum and range validators for regex matches. Overlong input evaluates to false instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    get,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    substring,
    transform,
    when,
)

from basketline.llm.expressions import let

# Digit sum of 2 * d, indexed by digit d.
_LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
_OCTET_PATTERN = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        terms = transform(
            reversed_digits,
            lambda d, i: when(i % 2 == 1, get(lit(_LUHN_DOUBLED), d)).otherwise(d),
        )
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return when(length(digits).between(12, 19), total % 10 == 0).otherwise(False)

    return let(_extract_digits(match), passes_luhn)


def is_iban(match: Column) -> Column:
    """Check for 15 to 34 characters and a mod-97 remainder of 1 (first four moved to the end, A-Z read as 10-35)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    def passes_mod97(iban: Column) -> Column:
        rotated = concat(substring(iban, 5, 30), substring(iban, 1, 4))
        remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
        return when(length(iban).between(15, 34), remainder == 1).otherwise(False)

    return let(replace(match, lit(" ")), passes_mod97)


def is_ip_address(match: Column) -> Column:
    """Check for an IPv4 address: four octets of at most 255, allowing any number of leading zeros."""
    return match.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject SSNs that are never issued: areas 000, 666 and 900 to 999, group 00 and serial 0000."""
    return ~match.rlike(r"^(?:000|666|9)|-00-|-0000$")


def mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")
