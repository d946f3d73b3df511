"""Predefined Spark SQL queries for the console."""

TOP_STORES = """
WITH leaders AS (
    SELECT store_id, sum(revenue) AS spend FROM silver_sales
    GROUP BY store_id ORDER BY spend DESC, store_id LIMIT 10
)
SELECT row_number() OVER (ORDER BY spend DESC, store_id) AS place, store_id, spend AS revenue
FROM leaders"""

# Parameters: start date, end date and minimum quantity, all inclusive.
MONTHLY_SKU_SALES = """
SELECT trunc(order_date, 'month') AS month_start, sku,
       count(*) AS orders, sum(quantity) AS units, sum(revenue) AS revenue
FROM silver_sales
WHERE order_date >= ? AND order_date <= ? AND quantity >= ?
GROUP BY ALL"""

# Row counts and control totals for reconciling the tables and views that a refresh builds.
TABLE_TOTALS = """
SELECT 'bronze_sales' AS table_name, count(*) AS row_count, bigint(NULL) AS total FROM bronze_sales
UNION ALL SELECT 'silver_quarantine', count(*), NULL FROM silver_quarantine
UNION ALL SELECT 'silver_sales', count(*), nvl(sum(quantity), 0) FROM silver_sales
UNION ALL SELECT 'gold_daily_kpis', count(*), nvl(sum(orders), 0) FROM gold_daily_kpis
UNION ALL SELECT 'gold_demand_features', count(*), nvl(sum(units), 0) FROM gold_demand_features
UNION ALL SELECT 'gold_churn_features', count(*), nvl(sum(churned), 0) FROM gold_churn_features
UNION ALL SELECT 'gold_churn_scoring', count(*), nvl(sum(order_count), 0) FROM gold_churn_scoring"""
