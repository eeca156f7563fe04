"""Strict numeric parsing of spreadsheet text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions.text import WHITESPACE_CHARS

# Optional sign, digits with optional point and fraction (or point and
# fraction), optional exponent. Nothing else is a number.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Characters removed from amounts before parsing: currency symbols, upper-case
# R, thousands commas and every white-space character.
MONEY_NOISE = "£€$R," + WHITESPACE_CHARS

_DOUBLE_MAX = 1.7976931348623157e308


def plain_number_or_null(col: Column) -> Column:
    """``col`` as a double when it is a plain decimal number, else null (may be infinite)."""
    return F.when(col.rlike(PLAIN_NUMBER), col.try_cast("double"))


def finite_or_null(value: Column) -> Column:
    """Null for an infinite double (such as the reading of '1e400')."""
    return F.when(F.abs(value) <= F.lit(_DOUBLE_MAX), value)


def strip_money_noise(col: Column) -> Column:
    """Remove currency symbols, upper-case R, commas and white space anywhere in ``col``."""
    return F.translate(col, MONEY_NOISE, "")


def parse_plain_number(col: Column) -> Column:
    """Read ``col`` as a double when it is a plain decimal number, else null.

    Forms that a lenient cast would accept, such as 'NaN', 'inf', '5d' or hex
    floats, are null, and so is a value that overflows to infinity.
    """
    return finite_or_null(plain_number_or_null(col))


def parse_money(col: Column) -> Column:
    """Remove currency symbols, commas and white space anywhere, then parse strictly."""
    return parse_plain_number(strip_money_noise(col))
