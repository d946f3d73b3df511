"""DuckDB common table expressions (CTEs) shared by the queries' ``*_SQL`` constants.

They implement the rules independently of the Spark code, so that the two implementations can be
checked against each other.
"""

# The rejection reasons, in order of precedence.
REASON_LIST = """[
    'missing_order_id', 'unparseable_or_missing_date', 'non_numeric_quantity',
    'non_positive_quantity', 'invalid_price', 'missing_store', 'missing_sku', 'duplicate_order_id'
]"""

_TEXT_COLUMNS = "order_id, order_date, store_id, sku, quantity, unit_price"


def trim_sql(column: str) -> str:
    """Build SQL that trims leading and trailing Unicode space separators from a column."""
    return rf"regexp_replace({column}, '^\p{{Zs}}+|\p{{Zs}}+$', '', 'g')"


def parse_number_sql(column: str) -> str:
    """Build SQL that parses a string column as a double, giving NULL if it is not numeric."""
    pattern = r"^[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*$"
    return f"try_cast(regexp_extract({column}, '{pattern}', 1) AS DOUBLE)"


def validation_ctes(source_sql: str, order_by: str, suffix: str = "") -> str:
    """Build the ``typed``, ``judged`` and ``clean`` CTEs over the raw records of ``source_sql``."""
    return rf"""
typed{suffix} AS (
    SELECT * EXCLUDE ({_TEXT_COLUMNS}),
           struct_pack({_TEXT_COLUMNS}) AS raw,
           nullif({trim_sql("r.order_id")}, '') AS order_id,
           regexp_replace({trim_sql("r.order_date")}, '^(\d+)/(\d+)/(\d+)$', '\3-\2-\1') AS iso,
           if(regexp_full_match(iso, '\d{{4}}-\d\d?-\d\d?') AND iso >= '0001',
              try_cast(iso AS DATE), NULL) AS order_date,
           upper({trim_sql("r.store_id")}) AS store_id,
           upper({trim_sql("r.sku")}) AS sku,
           try_cast(round({parse_number_sql("r.quantity")}) AS INT) AS quantity,
           {parse_number_sql("r.unit_price")} AS price,
           if(isfinite(price), price, NULL) AS unit_price
    FROM ({source_sql}) r
),
judged{suffix} AS (
    SELECT *,
           [order_id IS NULL, order_date IS NULL, quantity IS NULL, quantity < 1,
            NOT coalesce(unit_price > 0, false), coalesce(length(store_id), 0) = 0,
            coalesce(length(sku), 0) = 0, rn >= 2] AS broken,
           {REASON_LIST}[list_position(broken, true)] AS rejection_reason
    FROM (
        SELECT *, if(order_id IS NULL, NULL, rank() OVER same_id) AS rn
        FROM typed{suffix} WINDOW same_id AS (PARTITION BY order_id ORDER BY {order_by})
    )
),
clean{suffix} AS (
    SELECT *, unit_price * quantity AS revenue FROM judged{suffix} WHERE rejection_reason IS NULL
)"""


_COMBINED_RECORDS_SQL = f"""
    SELECT NULL AS delivery_id, NULL AS ingested_at, line_no, {_TEXT_COLUMNS} FROM raw_sales
    UNION ALL
    SELECT batch_id, ingested_at, arrival_no, {_TEXT_COLUMNS} FROM late_sales"""

# Both define typed, judged and clean. The "_grown" variants also include the late deliveries.
LOG_CTES = validation_ctes("SELECT * FROM raw_sales", "line_no")
COMBINED_LOG_CTES = validation_ctes(
    _COMBINED_RECORDS_SQL, "ingested_at NULLS FIRST, line_no", "_grown"
)

MAX_ORDER_DATE_SQL = "(SELECT max(order_date) FROM clean)"

DAILY_KPIS_CTE = """
daily AS (
    SELECT order_date, sum(revenue) AS revenue, count(*) AS orders,
           sum(quantity)::BIGINT AS units, count(DISTINCT store_id) AS active_stores
    FROM clean GROUP BY ALL
)"""

DEMAND_CTE = """
demand AS (
    SELECT order_date, store_id, sku, sum(quantity)::BIGINT AS units,
           isodow(order_date) % 7 AS day_of_week,
           extract(day FROM order_date) AS day_of_month,
           extract(month FROM order_date) AS month
    FROM clean GROUP BY ALL
)"""

VOCABULARY_CTE = """
vocabulary AS (
    SELECT *, (rank() OVER (PARTITION BY key_name ORDER BY key_value) - 1)::INT AS code
    FROM (
        SELECT 'store_id' AS key_name, store_id AS key_value FROM clean
        UNION SELECT 'sku', sku FROM clean
    )
)"""


def snapshots_cte(days_back: str) -> str:
    """Build the ``snapshots`` CTE: labelled store features for a SQL list of cutoff offsets."""
    return f"""
snapshots AS (
    SELECT store_id, cutoff AS "asof",
           count(*) FILTER (ahead <= 0) AS order_count,
           sum(revenue) FILTER (ahead <= 0) AS lifetime_spend,
           avg(revenue) FILTER (ahead <= 0) AS avg_basket_size,
           min(-ahead) FILTER (ahead <= 0) AS days_since_last_order,
           (NOT bool_or(ahead BETWEEN 1 AND 45))::INT AS churned
    FROM (
        SELECT *, {MAX_ORDER_DATE_SQL} - back::INT AS cutoff, order_date - {MAX_ORDER_DATE_SQL} + back AS ahead
        FROM (SELECT *, unnest({days_back}) AS back FROM clean)
    )
    GROUP BY store_id, cutoff HAVING order_count > 0
)"""


def table_sizes_cte(suffix: str = "") -> str:
    """Build the ``sizes`` CTE: the expected row count of each table and view after a refresh."""
    clean_cte = f"clean{suffix}"
    return f"""
sizes{suffix} (table_name, row_count) AS (
    SELECT 'bronze_sales', count(*) FROM judged{suffix}
    UNION ALL SELECT 'silver_sales', count(*) FROM {clean_cte}
    UNION ALL SELECT 'silver_quarantine', count(rejection_reason) FROM judged{suffix}
    UNION ALL SELECT 'gold_daily_kpis', count(DISTINCT order_date) FROM {clean_cte}
    UNION ALL SELECT 'gold_demand_features', count(DISTINCT (order_date, store_id, sku))
              FROM {clean_cte}
    UNION ALL SELECT 'gold_churn_scoring', count(DISTINCT store_id) FROM {clean_cte}
    UNION ALL SELECT 'gold_churn_features', count(DISTINCT store_id) FROM {clean_cte}
              WHERE order_date + 45 <= (SELECT max(order_date) FROM {clean_cte})
)"""
