"""Date attributes that follow the warehouse's calendar conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
DAY_NAME_WIDTH = 9


def date_key(day: Column) -> Column:
    """Return the date as a yyyymmdd integer."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def day_name(day: Column) -> Column:
    """Return the English day name, right-padded to nine characters."""
    padded_names = [name.ljust(DAY_NAME_WIDTH) for name in DAY_NAMES]
    return F.element_at(F.lit(padded_names), F.dayofweek(day))


def is_weekday(day: Column) -> Column:
    """Return whether the date falls on Monday to Friday."""
    return F.weekday(day) < 5
