"""Unit conversions and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weather feeds mark a missing reading with this value.
MISSING_READING = -9999


def tenths_celsius_to_fahrenheit(tenths: Column, scale: int = 2) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, as ``x * 0.1 * 1.8 + 32``.

    The factors are applied left to right in double precision and the result is
    rounded half away from zero to ``scale`` places.
    """
    degrees = tenths.cast("double") * F.lit(0.1) * F.lit(1.8) + F.lit(32.0)
    return F.round(degrees, scale)


def is_reading(value: Column) -> Column:
    """True for a present reading: not NULL and not the missing-value sentinel."""
    return value.isNotNull() & (value != F.lit(MISSING_READING))


def fixed_decimals(value: Column, places: int = 2) -> Column:
    """The number printed with exactly ``places`` decimals (``-4.00``)."""
    return F.format_string(f"%.{places}f", value)


def money(amount: Column) -> Column:
    """An amount as an exact decimal with two places, rounded half away from zero."""
    return amount.cast("decimal(18,2)")
