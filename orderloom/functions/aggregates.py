"""Aggregation helpers for reports."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_struct_array(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build an array with one struct per mapping of field names to columns or literals.

    Use with ``inline`` to unpivot a wide aggregate into report rows. The input is scanned once,
    and each row is emitted even if no records contribute to it.
    """
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )


def sum_or_zero(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(col), F.lit(0))
