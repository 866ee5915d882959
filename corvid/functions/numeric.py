"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision used to add money and other decimal-written doubles exactly: the
# sum of decimals does not depend on the order Spark adds partial sums in.
EXACT_SUM_TYPE = "decimal(38,10)"


def round_half_up(column: Column, scale: int = 2) -> Column:
    """Round half away from zero (214.625 gives 214.63), on the decimal
    value the double is written as."""
    return F.round(column, scale)


def tenths_to_units(column: Column) -> Column:
    """Tenths of a unit to units as a double: 323 gives 32.3 (not
    32.300000000000004, which multiplying by 0.1 gives)."""
    return column.cast("double") / 10


def exact_sum(column: Column) -> Column:
    """Sum a double column as decimals, returned as a double: no drift from
    the order of additions."""
    return F.sum(column.cast(EXACT_SUM_TYPE)).cast("double")


def to_cents(column: Column) -> Column:
    """An amount rounded half away from zero to cents, as decimal(18,2)."""
    return column.cast("decimal(18,2)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """True division; null when the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def is_digits(column: Column, min_len: int, max_len: int) -> Column:
    """Whether a string is ``min_len`` to ``max_len`` ASCII decimal digits."""
    return column.rlike(f"^[0-9]{{{min_len},{max_len}}}\\z")
