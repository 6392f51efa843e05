"""Calendar labels of the date dimension.

Weeks start on Sunday and week 1 is the week holding 1 January, so week
numbers run from 1 to 54 and differ from ISO weeks. Weekday numbers run from
Monday = 1 to Sunday = 7. Labels are zero-padded so that they sort as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_number(d) -> Column:
    """Sunday-start week of the year; week 1 holds 1 January."""
    d = _col(d)
    return (F.floor((F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2) / 7) + 1).cast("int")


def weekday_number(d) -> Column:
    """Monday = 1 to Sunday = 7, independent of any session setting."""
    return (F.weekday(_col(d)) + 1).cast("int")


def month_name(d) -> Column:
    return F.format_string("M%02d", F.month(_col(d)))


def quarter_name(d) -> Column:
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def week_name(d) -> Column:
    return F.format_string("W%02d", week_number(d))


def year_month(d) -> Column:
    return F.concat(F.year(_col(d)).cast("string"), F.lit(" "), month_name(d))


def calendar_columns(d="Date") -> dict[str, Column]:
    """The eight calendar attributes of a date, by column name."""
    year = F.year(_col(d)).cast("int")
    return {
        "Year": year,
        "MonthName": month_name(d),
        "QuarterName": quarter_name(d),
        "WeekName": week_name(d),
        "YearQuarter": F.concat(year.cast("string"), F.lit(" "), quarter_name(d)),
        "YearMonth": year_month(d),
        "YearWeek": F.concat(year.cast("string"), F.lit(" "), week_name(d)),
        "Weekday": weekday_number(d),
    }
