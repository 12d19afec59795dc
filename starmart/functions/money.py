"""Exact arithmetic on amounts, rates and quantities with four decimal places.

Spark reduces the scale when a product exceeds 38 digits of precision, and double rounding can
leave the result off by one in the last place. These functions first scale factors to integer
*ticks* (ten-thousandths), so every product is exact and is rounded only once.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.tables import TOTAL

TICK = Decimal("0.0001")


def to_ticks(amount: Column) -> Column:
    """Convert an amount to an integer number of ticks."""
    return (amount * 10_000).cast("decimal(20,0)")


def from_ticks(ticks: Column) -> Column:
    """Convert ticks to an amount with four decimal places, rounding half away from zero."""
    return (F.round(ticks) * TICK).cast(TOTAL)


def times(amount: Column, factor: Column) -> Column:
    """Return ``amount * factor``, rounded once to four decimal places."""
    return from_ticks(amount * to_ticks(factor))


def line_amount(price: Column, discount_rate: Column, quantity: Column) -> Column:
    """Return ``price * (1 - discount_rate) * quantity``, rounded once to four decimal places."""
    scaled_amount = price * to_ticks(1 - discount_rate) * to_ticks(quantity)
    return (F.round(scaled_amount, -4) * (TICK * TICK)).cast(TOTAL)


def prorate_amount(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return ``amount * weight / total_weight``, truncated toward zero at four decimal places."""
    weighted_ticks = to_ticks(amount) * weight
    return from_ticks((weighted_ticks - weighted_ticks % total_weight) / total_weight)
