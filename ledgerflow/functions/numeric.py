"""Numeric conversions whose rounding must be stated exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL = "decimal(38,10)"


def round_half_away(c: Column, places: int = 0) -> Column:
    """Round a number to ``places`` decimals, halves away from zero.

    The value goes through ``decimal(38,10)`` first, so a double such as 2.675 (stored as
    2.67499999...) rounds as its shortest decimal text reads, the way SQL ``numeric`` does.
    """
    return F.round(c.cast(EXACT_DECIMAL), places)


def round_to_int(c: Column) -> Column:
    """Round half away from zero to an integer (``int``)."""
    return round_half_away(c, 0).cast("int")


def to_float32(c: Column) -> Column:
    """The nearest 32-bit float to a number computed in double."""
    return c.cast("double").cast("float")


def float32_as_shortest_double(c: Column) -> Column:
    """A 32-bit float widened to the double whose shortest text equals the float's (2.55, not 2.549999952)."""
    return c.cast("float").cast("string").cast("double")


def price_per_share(price: Column, quantity: Column, places: int = 2) -> Column:
    """Price widened exactly to double, divided by quantity, rounded half away from zero."""
    return round_half_away(price.cast("double") / quantity.cast("double"), places).cast(f"decimal(38,{places})")
