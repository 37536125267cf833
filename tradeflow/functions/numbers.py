"""Numeric parsing and arithmetic that never throws under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain signed decimal number with a dot: no thousands marks, no exponent, no blanks.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def parse_plain_decimal(c: Column) -> Column:
    """Text holding a plain decimal number (dot as decimal mark) -> double, else null."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_amount(c: Column) -> Column:
    """Amount text with a decimal comma -> double.

    ``'1234,5'`` gives 1234.5; text that is not a plain number once the comma
    becomes a dot (``'1.234,56'``, letters, blanks) gives null.
    """
    return parse_plain_decimal(F.replace(c, F.lit(","), F.lit(".")))


def finite_or_null(c: Column) -> Column:
    """Null for NaN and infinities."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when either side is null, the divisor is 0, or the result is not finite."""
    return finite_or_null(F.try_divide(num, den))


def round_half_up(c: Column, scale: int) -> Column:
    """Round half away from zero on the decimal value, returned as double."""
    return F.round(c.cast("decimal(38,12)"), scale).cast("double")
