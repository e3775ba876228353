"""Exact sums, means and percent changes of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The widest decimal type that can be summed over ten billion rows, and the magnitude at which a value overflows it.
MONEY_TYPE = "decimal(28,2)"
MONEY_LIMIT = 1e26


def mean_to_cents(total: Column, count: Column) -> Column:
    """Divide a decimal total by a count, rounding once to cents with ties away from zero. Return null for no rows."""
    numerator = F.abs(total * 200).cast("decimal(38,0)") + count
    rounded = F.when(count > 0, (numerator - numerator % (count * 2)) / (count * 200))
    return F.when(total < 0, -rounded).otherwise(rounded).cast(MONEY_TYPE)


def exact_sum(value: Column) -> Column:
    """Sum doubles as decimals, so the total doesn't depend on row order.

    Cents and sub-cent remainders are summed separately, giving 48 digits of precision. Values beyond ``MONEY_LIMIT``
    are integers and are summed as doubles. Return null if there are no values.
    """
    cents_sum = F.sum(value.try_cast(MONEY_TYPE))
    remainder = value.try_cast("decimal(37,22)") - value.try_cast("decimal(17,2)")
    remainder_sum = F.coalesce(F.sum(remainder.cast("decimal(22,22)")), F.lit(0))
    narrow_sum, wide_sum = (
        (subtotal + remainder_sum).cast("double")
        for subtotal in (cents_sum.try_cast("decimal(17,2)"), cents_sum)
    )
    decimal_sum = F.coalesce(narrow_sum, wide_sum)
    overflow_sum = F.sum(F.when(F.abs(value) >= MONEY_LIMIT, value))
    return F.coalesce(decimal_sum + overflow_sum, decimal_sum, overflow_sum)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if either is null or the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change from ``previous``. The difference is computed before casting decimals to double."""
    return safe_divide((current - previous) * 100, previous)
