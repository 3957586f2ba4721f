"""Fixed-point money.

Money stays decimal from the source to the report: ``decimal(10,2)`` per sale and
``decimal(20,2)`` for totals. Rounding is half up (away from zero). Every cast is a
``try_cast`` so that an overflow gives NULL instead of failing, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_money(value: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Round half up to ``scale`` places as ``decimal(precision, scale)``; NULL when it does not fit."""
    return F.round(_col(value), scale).try_cast(DecimalType(precision, scale))


def line_total(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price") -> Column:
    """Quantity times unit price, exact, as ``decimal(10,2)``; NULL if an input is NULL or it overflows."""
    return cast_money(_col(quantity).try_cast("decimal(10,0)") * _col(unit_price))


def sum_money(value: Column | str = "amount") -> Column:
    """Sum of money as ``decimal(20,2)``; NULLs ignored, NULL when every value is NULL."""
    return F.sum(_col(value)).try_cast(TOTAL)


def ratio_money(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` rounded half up to two places as ``decimal(20,2)``.

    NULL when the denominator is zero or either side is NULL. Used for the average ticket
    (revenue per unit, a ratio of sums) and revenue per customer.
    """
    quotient = F.try_divide(_col(numerator), _col(denominator).try_cast("decimal(20,0)"))
    return cast_money(quotient, 20, 2)


def zero_money() -> Column:
    """``0.00`` as a ``decimal(20,2)`` total."""
    return F.lit(0).cast(TOTAL)
