"""Parse dates and numbers from raw strings. Malformed values become null instead of raising.

Each parser validates the format before casting. Spark's casts alone are too permissive (accepting
``2024`` as a date, ``1d`` or ``NaN`` as a number) and incur exception overhead on every failure.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import trim_spaces

# The two date formats used in sales logs, with optional padding. Year 0 is not a valid year.
YEAR_FIRST_DATE_PATTERN = r"\A\p{Zs}*+(?!0000)\d{4}-\d\d?-\d\d?\p{Zs}*+\z"
DAY_FIRST_DATE_PATTERN = r"\A\p{Zs}*+(\d\d?)/(\d\d?)/(?!0000)(\d{4})\p{Zs}*+\z"

# ASCII decimal number with optional sign, fraction, exponent and surrounding whitespace.
NUMBER_PATTERN = r"\A\s*+[+-]?+(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?+\d++))?+\s*+\z"
_SMALL_INTEGER_PATTERN = r"\A\d{1,9}\z"


def is_day_first(text: Column) -> Column:
    """Check whether ``text`` is in day/month/year format."""
    return text.rlike(DAY_FIRST_DATE_PATTERN)


def parse_date(text: Column) -> Column:
    """Parse ``text`` as year-month-day or day/month/year, returning null for invalid dates."""
    return (
        F.when(text.rlike(YEAR_FIRST_DATE_PATTERN), trim_spaces(text))
        .when(
            is_day_first(text),
            F.regexp_replace(text, DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
        )
        .try_cast("date")
    )


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null for malformed or non-finite values."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_int(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, rounding half away from zero. Overflow yields null."""
    magnitude = F.abs(text.try_cast("double"))
    # The decimal cast is exact for any number of digits; the magnitude check guards it against huge exponents.
    exact = text.try_cast("decimal(11,0)").try_cast("int")
    rounded = F.when(magnitude < 0.25, 0).when(magnitude < 2.0**32, exact)
    fast_path = F.when(text.rlike(_SMALL_INTEGER_PATTERN), text.try_cast("int"))
    return fast_path.when(text.rlike(NUMBER_PATTERN), rounded)


def has_fraction(text: Column) -> Column:
    """Check for a nonzero fractional part at arbitrary precision. For example, ``1.2e1`` has none."""
    int_part, frac_part, exponent = (
        F.regexp_extract(text, NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = F.length(F.rtrim(F.concat(int_part, frac_part), F.lit("0")))
    shift = F.when(exponent != "", exponent.try_cast("double")).otherwise(0)
    return (
        ~text.rlike(_SMALL_INTEGER_PATTERN)
        & (last_nonzero_pos > 0)
        & (last_nonzero_pos > F.length(int_part) + shift)
    )
