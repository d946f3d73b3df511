"""Inject known faults into clean orders to test the validation rules at scale."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.columns import SALES_COLUMNS
from orderloom.functions.aggregates import sum_or_zero
from orderloom.functions.draws import draw
from orderloom.operators.cleansing import DUPLICATE_RULE, judge_records
from orderloom.operators.ranking import SortOrder, add_row_number
from orderloom.runtime import create_literal_df

NO_FAULT = "none"


@dataclass(frozen=True)
class Fault:
    """A data quality fault to inject into a fraction of the lines.

    ``render`` converts the typed ``field`` to its corrupted text. ``reason`` is the expected
    rejection reason, or None if cleansing should repair the value.
    """

    name: str
    share: float
    field: str
    render: Callable[[Column], Column]
    reason: str | None = None


def _replace_with_constant(text: str | None) -> Callable[[Column], Column]:
    return lambda _: F.lit(text)


def _negate(quantity: Column) -> Column:
    return -quantity.cast("long")


def _format_day_first(day: Column) -> Column:
    return F.date_format(day, "dd/MM/yyyy")


def _pad_and_lowercase(code: Column) -> Column:
    return F.concat(F.lit("  "), F.lower(code), F.lit(" "))


# Typical sales log faults and the fraction of lines each one affects.
FAULTS = (
    Fault("negative_quantity", 0.02, "quantity", _negate, "non_positive_quantity"),
    Fault(
        "missing_date",
        0.02,
        "order_date",
        _replace_with_constant(None),
        "unparseable_or_missing_date",
    ),
    Fault(
        "junk_date",
        0.02,
        "order_date",
        _replace_with_constant("not-a-date"),
        "unparseable_or_missing_date",
    ),
    Fault(
        "junk_quantity",
        0.02,
        "quantity",
        _replace_with_constant("abc"),
        "non_numeric_quantity",
    ),
    Fault(
        "zero_price", 0.02, "unit_price", _replace_with_constant("0"), "invalid_price"
    ),
    Fault("day_first_date", 0.2, "order_date", _format_day_first),
    Fault("messy_sku", 0.2, "sku", _pad_and_lowercase),
)


def inject_faults(
    orders: DataFrame, faults: Sequence[Fault] = FAULTS, seed: int = 42
) -> DataFrame:
    """Cast order lines to strings and inject at most one fault per line, recorded in ``fault``."""
    thresholds = list(accumulate(fault.share for fault in faults))
    if thresholds and round(thresholds[-1], 9) > 1:
        raise ValueError("The shares of the faults add up to more than all lines.")
    random_value = draw("fault", seed, ["order_id"])
    fault_cases = (
        F.when(random_value < threshold, fault.name)
        for fault, threshold in zip(faults, thresholds, strict=True)
    )

    def render_field(field: str) -> Column:
        result = F.col(field).cast("string")
        for fault in faults:
            if fault.field == field:
                corrupted = fault.render(F.col(field)).cast("string")
                result = F.when(F.col("fault") == fault.name, corrupted).otherwise(
                    result
                )
        return result.alias(field)

    labelled = orders.withColumn("fault", F.coalesce(*fault_cases, F.lit(NO_FAULT)))
    return labelled.select(*map(render_field, SALES_COLUMNS), "fault")


def append_duplicates(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.01, seed: int = 1
) -> DataFrame:
    """Duplicate a random ``fraction`` of rows once, flagging the duplicates with ``is_copy``.

    ``keys`` must uniquely identify a row. Uses a single scan and no shuffle.
    """
    is_sampled = draw("copy", seed, keys) < fraction
    copy_flags = F.when(is_sampled, F.lit([False, True])).otherwise(F.lit([False]))
    return df.withColumn("is_copy", F.explode(copy_flags))


def random_order(keys: Sequence[str], seed: int = 3) -> SortOrder:
    """Return a pseudorandom sort order determined only by the seed and the unique row ``keys``."""
    return [draw("order", seed, keys), *keys]


def shuffle_rows(df: DataFrame, keys: Sequence[str], seed: int = 3) -> DataFrame:
    """Add ``place``, a 1-based row number in reproducible random order."""
    return add_row_number(df, random_order(keys, seed), "place").select(
        "place", *df.columns
    )


def corrupt_orders(orders: DataFrame, seed: int = 42) -> DataFrame:
    """Add faults and duplicates to clean orders. Faults go first so that duplicates are exact."""
    return append_duplicates(inject_faults(orders, seed=seed), ["order_id"], seed=seed)


def to_shuffled_log(corrupted: DataFrame) -> DataFrame:
    """Return the six string columns of a corrupted log in random row order, without labels."""
    return corrupted.orderBy(*random_order(["order_id", "is_copy"])).select(
        *SALES_COLUMNS
    )


def audit_fault_detection(
    corrupted: DataFrame, faults: Sequence[Fault] = FAULTS
) -> DataFrame:
    """Run standard validation on a corrupted log and compare the results with the injected faults.

    Validation does not use the fault label. For repairable faults, only duplicates should be
    rejected.
    """
    expectations = create_literal_df(
        corrupted.sparkSession,
        [(fault.name, fault.reason or DUPLICATE_RULE.reason) for fault in faults]
        + [(NO_FAULT, DUPLICATE_RULE.reason)],
        "fault string, expected_reason string",
    )
    records = corrupted.withColumn("written_id", F.col("order_id"))
    outcomes = (
        judge_records(records, order=["is_copy", "written_id"])
        .groupBy("fault", "is_copy", "rejection_reason")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    actual_reason = F.col("rejection_reason")
    expected_reason = F.col("expected_reason")
    return (
        expectations.join(outcomes, "fault", "left")
        .groupBy("fault", expected_reason)
        .agg(
            count_where(~F.col("is_copy")).alias("lines"),
            count_where(F.col("is_copy")).alias("copies"),
            count_where(actual_reason.isNull()).alias("accepted"),
            count_where(actual_reason == expected_reason).alias("rejected_as_expected"),
            count_where(actual_reason != expected_reason).alias("rejected_otherwise"),
        )
    )
