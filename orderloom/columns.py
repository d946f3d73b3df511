"""Column name groups shared across warehouse layers."""

SALES_COLUMNS = ("order_id", "order_date", "store_id", "sku", "quantity", "unit_price")
LINE_COLUMNS = (*SALES_COLUMNS, "revenue")
AUDIT_COLUMNS = ("_ingested_at", "_batch_id")

# Composite sort key that defines record arrival order.
POSITION_COLUMNS = ("_segment", "_file", "line_no")

DEMAND_KEY = ("order_date", "store_id", "sku")
CALENDAR_FEATURES = ("day_of_week", "day_of_month", "month")
CHURN_FEATURES = (
    "order_count",
    "lifetime_spend",
    "avg_basket_size",
    "days_since_last_order",
)
