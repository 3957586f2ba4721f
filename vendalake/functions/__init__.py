"""Column expressions shared by the operators."""

from vendalake.functions.dates import add_date_parts, iso_weekday, strict_iso_date, year_month_label
from vendalake.functions.money import (
    MONEY,
    TOTAL,
    cast_money,
    line_total,
    ratio_money,
    sum_money,
)

__all__ = [
    "MONEY",
    "TOTAL",
    "add_date_parts",
    "cast_money",
    "iso_weekday",
    "line_total",
    "ratio_money",
    "strict_iso_date",
    "sum_money",
    "year_month_label",
]
