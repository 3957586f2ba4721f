"""Date expressions.

Dates are built arithmetically from their digits instead of through a text parser, so the
result is the same whatever the session's parser policy or ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shape of an accepted sale date: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(text: Column | str) -> Column:
    """Date from text that is exactly ``yyyy-MM-dd`` and names a real calendar day, else NULL.

    Unpadded parts, day-first text, a time suffix, surrounding spaces, empty text and
    impossible days such as ``2023-02-30`` all give NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    shaped = (F.length(text) == 10) & text.rlike(ISO_DATE_PATTERN)
    year = F.substring(text, 1, 4).try_cast("int")
    month = F.substring(text, 6, 2).try_cast("int")
    day = F.substring(text, 9, 2).try_cast("int")
    month_ok = shaped & (year >= 1) & month.between(1, 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(
        month_ok,
        F.when(day.between(F.lit(1), last_day), F.make_date(year, month, day)),
    )


def add_date_parts(df: DataFrame, column: str = "sale_date", prefix: str = "sale") -> DataFrame:
    """Add integer ``<prefix>_year``, ``<prefix>_month`` and ``<prefix>_day`` of a date column.

    All three are NULL when the date is NULL. They are the lake's partition keys.
    """
    date = F.col(column)
    return df.withColumns(
        {
            f"{prefix}_year": F.year(date).cast("int"),
            f"{prefix}_month": F.month(date).cast("int"),
            f"{prefix}_day": F.dayofmonth(date).cast("int"),
        }
    )


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """Period label ``2023-7``: year, a hyphen and the month without zero padding.

    ``concat`` (not ``concat_ws``) so that a NULL part gives a NULL label.
    """
    year = F.col(year) if isinstance(year, str) else year
    month = F.col(month) if isinstance(month, str) else month
    return F.concat(year.cast("string"), F.lit("-"), month.cast("string"))


def iso_weekday(date: Column | str) -> Column:
    """ISO day of the week: 1 for Monday to 7 for Sunday."""
    date = F.col(date) if isinstance(date, str) else date
    return (F.weekday(date) + 1).cast("int")
