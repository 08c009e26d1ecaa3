"""Exact arithmetic on amounts in rupees."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfspark.schema import PRICE

MONEY_TOTAL_TYPE = "decimal(22,2)"
RATIO_TYPE = "decimal(18,2)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def to_paise(column: str) -> Column:
    """Convert a two-decimal column to integer paise. Exact up to 15 digits (double precision)."""
    return F.rint(F.col(column).cast("double") * 100).cast("long")


def to_rupees(paise: Column) -> Column:
    return paise.cast("decimal(19,0)") * F.lit(Decimal("0.01"))


def money_sum(column: str, weight: Column | None = None) -> Column:
    """Sum a price or line value exactly, optionally multiplying each by an integer ``weight``.

    Spark stores a 22-digit sum as a BigDecimal, which doubles the cost of an aggregation. Summing
    whole rupees and remaining paise as two longs is equally exact up to 9 * 10**18 rupees.
    """
    paise = to_paise(column)
    parts = (integer_divide(paise, 100), paise % 100)
    rupee_sum, paise_sum = (
        F.sum(part if weight is None else part * weight) for part in parts
    )
    return (rupee_sum + to_rupees(paise_sum)).cast(MONEY_TOTAL_TYPE)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide and round to two decimals, half away from zero; null if the divisor is 0.

    Decimal division itself rounds, and double rounding can be off by one in the last digit. The
    dividend is therefore truncated first, so that the quotient is exact to three decimals.
    """
    dividend = dividend.cast("decimal(26,2)")
    divisor = divisor.cast(MONEY_TOTAL_TYPE)
    remainder = F.try_mod(dividend, divisor * F.lit(Decimal("0.001")))
    return F.round(F.try_divide(dividend - remainder, divisor), 2)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, to two decimals; null if ``total`` is 0."""
    return divide_half_up(part.cast("decimal(24,2)") * 100, total).try_cast(RATIO_TYPE)


def percent_change(current: str, previous: str) -> Column:
    return percent(F.col(current) - F.col(previous), F.col(previous))


def price_per_unit(value_column: str, quantity_column: str) -> Column:
    """Divide value by quantity, rounding half away from zero; null on zero quantity or overflow."""
    paise = to_paise(value_column)
    quantity = F.col(quantity_column).cast("long")
    rounding_offset = F.when(paise < 0, -F.abs(quantity)).otherwise(F.abs(quantity))
    rounded = F.when(
        quantity != 0, integer_divide(2 * paise + rounding_offset, 2 * quantity)
    )
    return to_rupees(rounded).try_cast(PRICE)
