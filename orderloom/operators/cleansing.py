"""Parse, validate and deduplicate raw records into clean order lines and rejected records.

A record is a *clean line* if its fields pass every rule and it is the first record with its order
id. Occurrences are numbered before validation, so an invalid first record also blocks later valid
ones: a resent record never silently replaces the original.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.parsing import parse_date, parse_double, parse_int
from orderloom.functions.text import blank_to_null, normalize_code
from orderloom.operators.ranking import (
    get_first_row_per_key,
    number_occurrences,
    number_rare_repeats,
)

LOG_ORDER = ("line_no",)

_FIELD_PARSERS = {
    "order_id": blank_to_null,
    "order_date": parse_date,
    "store_id": normalize_code,
    "sku": normalize_code,
    "quantity": parse_int,
    "unit_price": parse_double,
}


@dataclass(frozen=True)
class ValidationRule:
    """A rejection reason, the field to check, and a predicate matching invalid parsed values."""

    reason: str
    field: str
    test: Callable[[Column], Column]

    def fails(self) -> Column:
        """Return true for records that violate this rule, otherwise false or null."""
        return self.test(F.col(self.field))


def _is_non_positive(value: Column) -> Column:
    return value <= 0


def _is_null_or_non_positive(value: Column) -> Column:
    return F.coalesce(value, F.lit(0)) <= 0


def _is_null_or_empty(value: Column) -> Column:
    return F.coalesce(value, F.lit("")) == ""


# Field validation rules, in order of precedence.
FIELD_RULES = (
    ValidationRule("missing_order_id", "order_id", F.isnull),
    ValidationRule("unparseable_or_missing_date", "order_date", F.isnull),
    ValidationRule("non_numeric_quantity", "quantity", F.isnull),
    ValidationRule("non_positive_quantity", "quantity", _is_non_positive),
    ValidationRule("invalid_price", "unit_price", _is_null_or_non_positive),
    ValidationRule("missing_store", "store_id", _is_null_or_empty),
    ValidationRule("missing_sku", "sku", _is_null_or_empty),
)
DUPLICATE_RULE = ValidationRule(
    "duplicate_order_id", "order_id", lambda _: F.col("rn") > 1
)
RULES = (*FIELD_RULES, DUPLICATE_RULE)


@cache
def first_failure(rules: tuple[ValidationRule, ...] = RULES) -> Column:
    """Return the reason for the first rule a parsed record fails, or null if all rules pass."""
    return F.coalesce(*(F.when(rule.fails(), rule.reason) for rule in rules))


def line_revenue() -> Column:
    """Return quantity times unit price, unrounded."""
    return F.col("quantity") * F.col("unit_price")


@cache
def typed(field: str) -> Column:
    """Parse and normalize a raw sales column. Cached to avoid rebuilding large expressions."""
    return _FIELD_PARSERS[field](F.col(field))


def parse_records(raw: DataFrame) -> DataFrame:
    """Parse the six string columns into typed values. Other columns pass through."""
    return raw.withColumns({field: typed(field) for field in _FIELD_PARSERS})


def stage_records(
    raw: DataFrame, order: Sequence[str] = LOG_ORDER, earlier: DataFrame | None = None
) -> DataFrame:
    """Parse records and add ``rn``, the row number within each order id.

    ``earlier`` holds the ``order_id`` of each previously staged record.
    """
    return number_occurrences(parse_records(raw), "order_id", order, "rn", earlier)


def judge_records(
    raw: DataFrame, order: Sequence[str] = LOG_ORDER, earlier: DataFrame | None = None
) -> DataFrame:
    """Stage and validate records, adding ``rejection_reason`` (null for clean lines)."""
    return validate_typed_records(parse_records(raw), order, earlier)


def validate_typed_records(
    records: DataFrame,
    order: Sequence[str] = LOG_ORDER,
    earlier: DataFrame | None = None,
    bulk: bool = False,
) -> DataFrame:
    """Validate already parsed records with the same rules as ``judge_records``.

    ``bulk`` gives the same results but shuffles only records whose id may be duplicated.
    """
    number_rows = number_rare_repeats if bulk else number_occurrences
    staged = number_rows(records, "order_id", order, "rn", earlier)
    return staged.withColumn("rejection_reason", first_failure())


def validate_stored_records(
    raw: DataFrame, order: Sequence[str] = LOG_ORDER, earlier: DataFrame | None = None
) -> DataFrame:
    """Bulk-validate stored records like ``judge_records``, parsing only ids to find duplicates."""
    non_key_cols = {
        field: typed(field) for field in _FIELD_PARSERS if field != "order_id"
    }
    keyed = raw.withColumn("order_id", typed("order_id"))
    staged = number_rare_repeats(
        keyed,
        "order_id",
        order,
        "rn",
        earlier,
        prepare=lambda df: df.withColumns(non_key_cols),
    )
    return staged.withColumn("rejection_reason", first_failure())


def accepted(validated: DataFrame) -> DataFrame:
    """Filter validated records to clean lines and add their revenue."""
    lines = validated.filter(F.col("rejection_reason").isNull())
    return lines.drop("rn", "rejection_reason").withColumn("revenue", line_revenue())


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation and should be quarantined."""
    return validated.filter(F.col("rejection_reason").isNotNull())


def clean_lines(raw: DataFrame, order: Sequence[str] = LOG_ORDER) -> DataFrame:
    """Return the same rows as ``accepted(judge_records(raw))`` without numbering duplicates."""
    deduplicated = get_first_row_per_key(parse_records(raw), "order_id", order)
    return deduplicated.filter(first_failure(FIELD_RULES).isNull()).withColumn(
        "revenue", line_revenue()
    )
