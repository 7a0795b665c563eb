"""Decimal helpers.

Money and quantities are decimal(38,20).  Spark would cut the product of two
such values to six decimals, so ``times`` multiplies their whole parts and
fractions apart, each product in a type that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,20)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _whole_and_fraction(col) -> tuple[Column, Column]:
    value = _c(col).cast(MONEY)
    fraction = value % F.lit(1).cast("decimal(1,0)")
    return (value - fraction).cast("decimal(17,0)"), fraction.cast("decimal(20,20)")


def times(a, b) -> Column:
    """a * b as decimal(38,20), exact to 18 decimals for factors below 10^17; NULL if either factor is NULL."""
    (a, a_rest), (b, b_rest) = _whole_and_fraction(a), _whole_and_fraction(b)
    whole, left, right, rest = (part.cast(MONEY) for part in (a * b, a * b_rest, a_rest * b, a_rest * b_rest))
    return ((whole + left) + (right + rest)).cast(MONEY)


def round_to_int(col) -> Column:
    """Round half away from zero to a whole number, as int."""
    return F.round(_c(col), 0).cast("int")
