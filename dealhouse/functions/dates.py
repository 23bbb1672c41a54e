"""Date arithmetic and calendar attributes."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive. A reversed range is null, which explodes to no rows."""
    return F.when(start <= end, F.sequence(start, end))


def sunday_week(day: Column | str) -> Column:
    """Return the Sunday-based week of the year, 0 to 53. Days before the first Sunday are in week 0."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def is_weekend(day: Column | str) -> Column:
    """Return whether the day is a Saturday or a Sunday."""
    return F.dayofweek(day).isin(1, 7)


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return the attribute columns of the calendar dimension."""
    return {
        "year": F.year(day).cast("long"),
        "quarter": F.quarter(day).cast("long"),
        "month": F.month(day).cast("long"),
        "day": F.dayofmonth(day).cast("long"),
        "day_name": F.date_format(day, "EEEE"),
        "month_name": F.date_format(day, "MMMM"),
        "week": sunday_week(day).cast("long"),
        "is_weekend": is_weekend(day),
    }


def model_features(day: Column | str) -> dict[str, Column]:
    """Return the calendar features used by the tree models. ``weekday`` starts at 0 for Monday."""
    return {"day": F.dayofmonth(day), "month": F.month(day), "weekday": F.weekday(day)}


def earliest_first_rank(day: Column | str) -> Column:
    """Return a sort key that is highest for the earliest date."""
    return -F.unix_date(day)
