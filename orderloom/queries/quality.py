"""Data quality queries: rejections, repairs and duplicates in the sales log."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import quality
from orderloom.operators.cleansing import judge_records, filter_rejected
from orderloom.queries.inputs import sales_log
from orderloom.queries.shared_sql import LOG_CTES, REASON_LIST, parse_number_sql


def rejection_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count quarantined records per rejection reason, most frequent first."""
    return quality.rejection_breakdown(
        filter_rejected(judge_records(sales_log(spark, sf_dir)))
    )


REJECTION_BREAKDOWN_SQL = f"""
WITH {LOG_CTES}
SELECT (rank() OVER (ORDER BY count(*) DESC, rejection_reason))::INT AS place,
       rejection_reason, count(*) AS row_count
FROM judged WHERE rejection_reason IS NOT NULL GROUP BY rejection_reason"""


def rule_failure_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failures per validation rule, including those masked by a higher-priority rule."""
    return quality.rule_failure_counts(judge_records(sales_log(spark, sf_dir)))


RULE_FAILURE_COUNTS_SQL = f"""
WITH {LOG_CTES},
rules AS (SELECT unnest(range(1, 9))::INT AS rule_no, unnest({REASON_LIST}) AS rule_name)
SELECT *,
       (SELECT count(*) FROM judged WHERE broken[rule_no]) AS failing,
       (SELECT count(*) FROM judged WHERE rejection_reason = rule_name) AS rejected
FROM rules"""


def top_rejected_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent raw values for each rejection reason."""
    return quality.top_rejected_values(sales_log(spark, sf_dir))


TOP_REJECTED_VALUES_SQL = f"""
WITH {LOG_CTES},
counted AS (
    SELECT rejection_reason,
           [raw.order_id, raw.order_date, raw.quantity, raw.quantity, raw.unit_price,
            raw.store_id, raw.sku, raw.order_id][list_position(broken, true)] AS raw_value,
           count(*) AS records
    FROM judged WHERE rejection_reason IS NOT NULL GROUP BY ALL
)
SELECT rejection_reason, (rank() OVER by_frequency)::INT AS place, raw_value, records
FROM counted
WINDOW by_frequency AS (PARTITION BY rejection_reason ORDER BY records DESC, raw_value NULLS FIRST)
QUALIFY place <= 10"""


def repair_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the accepted records that were repaired during cleansing, by repair type."""
    return quality.repair_summary(sales_log(spark, sf_dir))


REPAIR_SUMMARY_SQL = f"""
WITH {LOG_CTES},
counted AS (
    SELECT count(*) FILTER (raw.order_id <> order_id) AS order_id_trimmed,
           count(*) FILTER (raw.store_id <> store_id) AS store_normalised,
           count(*) FILTER (raw.sku <> sku) AS sku_normalised,
           count(*) FILTER (contains(raw.order_date, '/')) AS day_first_date,
           count(*) FILTER ({parse_number_sql("raw.quantity")} <> quantity) AS quantity_rounded
    FROM clean
)
SELECT repair, lines, lines / (SELECT nullif(count(*), 0) FROM clean) AS line_share
FROM (UNPIVOT counted ON COLUMNS(*) INTO NAME repair VALUE lines)"""


def duplicate_order_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate order ids: exact copies, conflicts, and ids with an invalid first record."""
    return quality.duplicate_order_report(sales_log(spark, sf_dir))


DUPLICATE_ORDERS_SQL = f"""
WITH {LOG_CTES}
SELECT order_id, count(*) AS records,
       count(DISTINCT (order_date, store_id, sku, quantity, unit_price)) AS versions,
       min(line_no) AS first_line_no,
       bool_or(rejection_reason IS NULL) AS kept,
       count(*) FILTER (rejection_reason = 'duplicate_order_id') AS valid_duplicates
FROM judged WHERE order_id IS NOT NULL GROUP BY order_id HAVING records > 1"""


def data_quality_by_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the share of clean records and the most common rejection reason per store."""
    return quality.quality_by_store(judge_records(sales_log(spark, sf_dir)))


QUALITY_BY_STORE_SQL = f"""
WITH {LOG_CTES},
counted AS (
    SELECT coalesce(store_id, '') AS store_id, rejection_reason AS reason, count(*) AS n
    FROM judged GROUP BY ALL
)
SELECT store_id,
       sum(if(reason IS NULL, n, 0))::BIGINT AS clean_rows,
       sum(if(reason IS NULL, 0, n))::BIGINT AS quarantined_rows,
       clean_rows / sum(n) AS clean_share,
       first(reason ORDER BY n DESC, reason) FILTER (reason IS NOT NULL) AS main_reason
FROM counted GROUP BY store_id"""
