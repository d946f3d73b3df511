"""Data quality reports on records rejected or repaired during cleansing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.columns import POSITION_COLUMNS, SALES_COLUMNS
from orderloom.functions.aggregates import build_struct_array, sum_or_zero
from orderloom.functions.dates import days_between, utc_date
from orderloom.functions.parsing import has_fraction, is_day_first
from orderloom.operators.cleansing import (
    DUPLICATE_RULE,
    FIELD_RULES,
    RULES,
    clean_lines,
    first_failure,
    judge_records,
    filter_rejected,
    parse_records,
    typed,
)
from orderloom.operators.kpis import latest_date
from orderloom.operators.positions import is_from_log
from orderloom.operators.ranking import get_top_rows
from orderloom.runtime import materialize


def count_rejections(reason: str) -> Column:
    """Return an aggregate expression that counts the records rejected for ``reason``."""
    return F.count_if(F.col("rejection_reason") == reason)


def rejection_breakdown(quarantine: DataFrame) -> DataFrame:
    """Count rejected records per reason, most frequent first. Zero counts are omitted."""
    counts = quarantine.groupBy("rejection_reason").agg(F.count("*").alias("row_count"))
    return get_top_rows(counts, [F.desc("row_count"), "rejection_reason"], len(RULES))


def rule_failure_counts(validated: DataFrame) -> DataFrame:
    """Count the records that fail each rule and those for which it is the first failure."""
    counts = build_struct_array(
        {
            "rule_no": rule_no,
            "rule_name": rule.reason,
            "failing": F.count_if(rule.fails()),
            "rejected": count_rejections(rule.reason),
        }
        for rule_no, rule in enumerate(RULES, start=1)
    )
    return validated.agg(counts.alias("rules")).select(F.inline("rules"))


def top_rejected_values(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent raw values of the failing field for each rejection reason.

    Uses raw records because the quarantine stores parsed values, where malformed inputs are
    indistinguishable. Null counts as a value.
    """
    quarantine = filter_rejected(
        judge_records(raw.withColumn("raw", F.struct(*SALES_COLUMNS)))
    )
    reason = F.col("rejection_reason")
    rejected_value = F.coalesce(
        *(F.when(reason == rule.reason, F.col("raw")[rule.field]) for rule in RULES)
    )
    # Spark applies the top-N limit within each task before this window's shuffle.
    frequency_window = Window.partitionBy(reason).orderBy(
        F.desc("records"), "raw_value"
    )
    return (
        quarantine.groupBy(reason, rejected_value.alias("raw_value"))
        .agg(F.count("*").alias("records"))
        .select(
            reason,
            F.row_number().over(frequency_window).alias("place"),
            "raw_value",
            "records",
        )
        .filter(F.col("place") <= limit)
    )


def repair_summary(raw: DataFrame) -> DataFrame:
    """Count the clean lines that needed each type of repair. A line can count toward several."""

    def is_changed_by_parsing(field: str) -> Column:
        return typed(field) != F.col(field)

    repair_flags = {
        "order_id_trimmed": is_changed_by_parsing("order_id"),
        "store_normalised": is_changed_by_parsing("store_id"),
        "sku_normalised": is_changed_by_parsing("sku"),
        "day_first_date": is_day_first(F.col("order_date")),
        "quantity_rounded": has_fraction(F.col("quantity")),
    }
    counts = build_struct_array(
        {
            "repair": repair,
            "lines": F.count_if(repair),
            "line_share": F.try_divide(F.count_if(repair), F.count("*")),
        }
        for repair in repair_flags
    )
    lines = clean_lines(raw.withColumns(repair_flags))
    return lines.agg(counts.alias("repairs")).select(F.inline("repairs"))


def duplicate_order_report(raw: DataFrame) -> DataFrame:
    """Return one summary row per duplicated order id.

    ``versions`` is 1 for identical duplicates and higher for conflicts. ``kept`` indicates whether
    the first record became a clean line; if not, its ``valid_duplicates`` are lost orders.
    """
    versions = (
        parse_records(raw)
        .filter(F.col("order_id").isNotNull())
        .groupBy(*SALES_COLUMNS)
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    is_valid = first_failure(FIELD_RULES).isNull()
    is_first_valid = F.min("line_no").eqNullSafe(
        F.min(F.when(is_valid, F.col("line_no")))
    )
    valid_count = sum_or_zero(F.when(is_valid, F.col("copies")))
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("copies").alias("records"),
            F.count("*").alias("versions"),
            F.min("line_no").alias("first_line_no"),
            is_first_valid.alias("kept"),
            (valid_count - is_first_valid.cast("long")).alias("valid_duplicates"),
        )
        .filter(F.col("records") > 1)
    )


def quality_by_store(validated: DataFrame) -> DataFrame:
    """Compute each store's share of clean records and most frequent rejection reason.

    Ties are broken alphabetically. Records without a store are grouped under the empty string.
    """
    clean_count = F.count_if(F.col("rejection_reason").isNull())
    quarantined_count = F.count("rejection_reason")
    reasons = build_struct_array(
        {"rank": -count_rejections(rule.reason), "name": rule.reason} for rule in RULES
    )
    return validated.groupBy(F.coalesce("store_id", F.lit("")).alias("store_id")).agg(
        clean_count.alias("clean_rows"),
        quarantined_count.alias("quarantined_rows"),
        (clean_count / F.count("*")).alias("clean_share"),
        F.when(quarantined_count > 0, F.array_min(reasons)["name"]).alias(
            "main_reason"
        ),
    )


def delivery_quality(records: DataFrame) -> DataFrame:
    """Report validation counts and lateness per delivery from ``union_log_and_deliveries`` output.

    A clean line is backdated if it is dated on or before the log's latest clean line. Its delay is
    the number of days from its order date to its UTC arrival date.
    """
    is_clean = F.col("rejection_reason").isNull()
    delay_days = days_between(
        F.col("order_date"), utc_date(F.timestamp_micros("_segment"))
    )
    daily_stats = materialize(
        judge_records(records, POSITION_COLUMNS)
        .groupBy(
            is_from_log().alias("in_log"),
            F.col("_source").alias("batch_id"),
            "order_date",
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(is_clean).alias("clean"),
            count_rejections(DUPLICATE_RULE.reason).alias("duplicates"),
            F.max(F.when(is_clean & ~is_from_log(), delay_days)).alias("delay"),
        )
    )
    latest_log_date = latest_date(
        daily_stats.filter(F.col("in_log") & (F.col("clean") > 0))
    )
    return (
        daily_stats.filter(~F.col("in_log"))
        .withColumn(
            "backdated", F.when(F.col("order_date") <= latest_log_date, F.col("clean"))
        )
        .groupBy("batch_id")
        .agg(
            F.sum("records").alias("records"),
            F.sum("clean").alias("clean_lines"),
            F.sum("duplicates").alias("duplicates"),
            F.sum(F.col("records") - F.col("clean") - F.col("duplicates")).alias(
                "invalid"
            ),
            sum_or_zero("backdated").alias("backdated_lines"),
            F.max("delay").alias("max_delay_days"),
        )
    )
