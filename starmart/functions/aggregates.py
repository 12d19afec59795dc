"""Aggregate functions with the null handling and rounding rules used by the sales reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.tables import TOTAL


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to the ``TOTAL`` type."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def whole_total(number: Column | str) -> Column:
    """Sum an integer column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(number), F.lit(0))


def integer_average(number: Column | str) -> Column:
    """Average integers, truncating toward zero (-3 and -4 give -3); null if there are no values."""
    value_count = F.nullif(F.count(number), F.lit(0))
    return F.call_function("div", F.sum(number), value_count).cast("int")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a weighted ratio, summing both columns exactly before dividing."""
    return safe_divide(F.sum(numerator), F.sum(denominator))
