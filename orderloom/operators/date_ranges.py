"""Matching daily rows to the date ranges that people choose."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ANY_YEAR = -1


def join_ranges(ranges: DataFrame, daily: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each ``range_id`` with the rows of ``daily`` whose ``order_date`` lies in the range.

    A range includes both ends, covers all dates if either end is null, and is empty if reversed.
    With ``how="left"`` a range without rows stays, with nulls.

    Ranges are spread over the years they touch. That makes this a hash join on the year instead
    of a comparison of every range with every day.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    day = F.col("order_date")
    is_open = start.isNull() | end.isNull()
    years = F.sequence(F.year(start), F.year(F.greatest(start, end)))
    by_year = ranges.select(
        "range_id",
        start,
        end,
        F.explode(F.when(is_open, F.array(F.lit(_ANY_YEAR))).otherwise(years)).alias(
            "_year"
        ),
    )
    days = daily.withColumn(
        "_filed_under", F.explode(F.array(F.year(day), F.lit(_ANY_YEAR)))
    )
    covered = (F.col("_year") == F.col("_filed_under")) & (
        is_open | day.between(start, end)
    )
    return by_year.join(days, covered, how).select("range_id", *daily.columns)
