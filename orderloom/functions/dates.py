"""Date arithmetic and calendar features."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def calendar_features(date_col: Column) -> dict[str, Column]:
    """Return day of week (Sunday is 0), day of month and month expressions for ``withColumns``.

    Shared by training and inference to keep weekday numbering consistent.
    """
    return {
        "day_of_week": (F.dayofweek(date_col) - 1).cast("long"),
        "day_of_month": F.dayofmonth(date_col).cast("long"),
        "month": F.month(date_col).cast("long"),
    }


def days_between(start: Column, end: Column) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.datediff(end, start).cast("long")


def utc_date(timestamp_col: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def year_month(date_col: Column) -> Column:
    """Return the year and month as a sortable YYYYMM integer, such as 202403."""
    return F.year(date_col) * 100 + F.month(date_col)
