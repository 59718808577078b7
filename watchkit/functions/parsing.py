"""Expressions that validate and parse text fields.

The formats are those of the raw tables: sparse ``item:weight`` watch
histories, comma-separated rating and member lines, and space-separated
labelled points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A watch-history token: digits, a colon, then a decimal weight with an
#: optional sign and an optional fraction, e.g. ``305:2`` or ``17:1.5``.
TOKEN_PATTERN = r"^[0-9]+:[+-]?[0-9]+(\.[0-9]+)?\z"

#: An optionally signed integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

#: A plain decimal number: optional sign, digits with an optional fraction,
#: or a bare fraction (``7``, ``7.5``, ``-0.25``, ``.5``).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

#: A number in the forms used by labelled point files, exponent allowed.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

INT32_MAX = 2147483647


def nonempty_tokens(text: Column, sep: str = " ") -> Column:
    """The non-empty pieces of ``text`` split on ``sep``; empty for null."""
    pieces = F.split(F.coalesce(text, F.lit("")), sep)
    return F.filter(pieces, lambda t: t != "")


def token_is_valid(token: Column) -> Column:
    """True when ``token`` reads ITEM:WEIGHT with ITEM at most 2^31 - 1."""
    return token.rlike(TOKEN_PATTERN) & (token_item_value(token) <= F.lit(INT32_MAX))


def token_item_value(token: Column) -> Column:
    """The ITEM part of a token as a bigint (null when out of range).

    Leading zeros are removed first, so only the significant digits decide
    whether the value fits.
    """
    digits = F.regexp_replace(F.substring_index(token, ":", 1), r"^0+(?=[0-9])", "")
    return F.when(F.length(digits) <= 10, digits.try_cast("bigint"))


def token_item(token: Column) -> Column:
    """The ITEM part of a valid token as an int."""
    return token_item_value(token).cast("int")


def token_weight(token: Column) -> Column:
    """The WEIGHT part of a valid token as a double."""
    return F.substring_index(token, ":", -1).cast("double")


def trim_chars(text: Column, chars: str = " \t\r") -> Column:
    """``text`` without the given characters at either end."""
    return F.btrim(text, F.lit(chars))


def trim_whitespace(text: Column) -> Column:
    """``text`` without white space (any ``\\s``) at either end."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def as_bigint(text: Column) -> Column:
    """``text`` as a bigint when it is an integer that fits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_int(text: Column) -> Column:
    """``text`` as an int when it is an integer that fits 32 bits, else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def _finite(value: Column) -> Column:
    # Spark orders NaN above every number, so this one test rejects NaN too.
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def as_finite_decimal(text: Column) -> Column:
    """``text`` as a double when it is a plain finite decimal, else null."""
    return _finite(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def as_finite_number(text: Column) -> Column:
    """``text`` as a double when it is a finite number (exponent allowed)."""
    return _finite(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")))
