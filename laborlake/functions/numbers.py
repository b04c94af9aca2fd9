"""Strict numeric parsing and lossless downcasting."""

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = rf"{_INTEGER}(?:\.[0-9]++)?"
_INTEGER_BITS = {"int": 32, "bigint": 64}


def is_decimal_number(text: Column) -> Column:
    """Return whether the text consists of ASCII digits with an optional sign and optional fractional part."""
    return text.rlike(rf"\A{_DECIMAL}\z")


def parse_number(text: Column, sql_type: str, allow_spaces: bool = True) -> Column:
    """Parse the text as a number of ``sql_type``, returning null if it is malformed or out of range.

    This is stricter than a cast, which would also accept ``1e3``, ``NaN`` or ``4.1f``.
    """
    number_pattern = _INTEGER if sql_type in _INTEGER_BITS else _DECIMAL
    space_pattern = " *+" if allow_spaces else ""
    return F.when(
        text.rlike(rf"\A{space_pattern}{number_pattern}{space_pattern}\z"),
        text.try_cast(sql_type),
    )


def is_invalid_number(text: Column, sql_type: str, allow_spaces: bool = True) -> Column:
    """Return whether the text is non-empty and fails :func:`parse_number`. Never returns null."""
    return F.when(
        text != "", parse_number(text, sql_type, allow_spaces).isNull()
    ).otherwise(False)


def is_parsable_number(text: str, sql_type: str) -> bool:
    """Return whether :func:`parse_number` would accept this text, for tasks that already have a Python string."""
    bit_width = _INTEGER_BITS.get(sql_type)
    if not re.fullmatch(rf" *+{_INTEGER if bit_width else _DECIMAL} *+", text):
        return False
    return not bit_width or -(2 ** (bit_width - 1)) <= Decimal(text) < 2 ** (
        bit_width - 1
    )


def parse_head_count(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a bigint, returning null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def downcast_lossless(value: Column, sql_type: str) -> Column:
    """Cast a number to ``int`` or ``bigint``, returning null if it has a fractional part or overflows."""
    # A plain cast would accept the double 2**63 and clamp it to the maximum bigint.
    below_upper_bound = value < 2.0 ** (_INTEGER_BITS[sql_type] - 1)
    cast_value = value.try_cast(sql_type)
    return F.when(below_upper_bound & (cast_value == value), cast_value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` unrounded, or null if ``denominator`` is not positive."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.when(denominator > 0, numerator * 100.0 / denominator)
