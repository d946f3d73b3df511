"""Warehouse table definitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from orderloom.columns import CALENDAR_FEATURES, SALES_COLUMNS


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and storage layout of a table.

    ``columns`` are visible to analysts, ``hidden`` columns track ordering and lineage, and
    ``partitions`` are integer partition columns. Files are clustered and sorted by ``sorted_by``.
    """

    name: str
    columns: Mapping[str, str]
    hidden: Mapping[str, str] = field(default_factory=dict)
    partitions: tuple[str, ...] = ()
    sorted_by: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        """The name and type of every column, including hidden and partition columns."""
        return {**self.columns, **self.hidden, **dict.fromkeys(self.partitions, "int")}

    @property
    def ddl(self) -> str:
        """The stored schema as a DDL string."""
        return ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.stored_columns.items()
        )


LOAD_PARTITION_COLUMNS = ("block_no", "part_no")

_LINE_NO = {"line_no": "long"}
_LOAD_NO = {"load_no": "int"}
_LINEAGE_FIELDS = {
    "_segment": "long",
    "_file": "string",
    "_source": "string",
    **_LOAD_NO,
}
_AUDIT_FIELDS = {"_ingested_at": "timestamp", "_batch_id": "string"}
_DEMAND_KEY = {"order_date": "date", "store_id": "string", "sku": "string"}
_TYPED_SALES_FIELDS = {
    "order_id": "string",
    **_DEMAND_KEY,
    "quantity": "int",
    "unit_price": "double",
}
_SNAPSHOT_FIELDS = {
    "store_id": "string",
    "asof": "date",
    "order_count": "long",
    "lifetime_spend": "double",
    "avg_basket_size": "double",
    "days_since_last_order": "long",
}
_POSITION_TYPE = "struct<_segment: long, _file: string, line_no: long>"

BRONZE = Table(
    "bronze_sales",
    {**_LINE_NO, **dict.fromkeys(SALES_COLUMNS, "string"), **_AUDIT_FIELDS},
    hidden=_LINEAGE_FIELDS,
    partitions=LOAD_PARTITION_COLUMNS,
)
SILVER = Table(
    "silver_sales",
    {**_TYPED_SALES_FIELDS, "revenue": "double", **_AUDIT_FIELDS},
    hidden={**_LINE_NO, **_LINEAGE_FIELDS},
    partitions=(*LOAD_PARTITION_COLUMNS, "order_month"),
)
QUARANTINE = Table(
    "silver_quarantine",
    {
        **_LINE_NO,
        **_TYPED_SALES_FIELDS,
        "rn": "long",
        "rejection_reason": "string",
        **_AUDIT_FIELDS,
    },
    hidden=_LINEAGE_FIELDS,
    partitions=(*LOAD_PARTITION_COLUMNS, "order_month"),
)
DEMAND = Table(
    "gold_demand_features",
    {**_DEMAND_KEY, "units": "long", **dict.fromkeys(CALENDAR_FEATURES, "long")},
    partitions=("order_month",),
)
CHURN_TRAINING = Table("gold_churn_features", {**_SNAPSHOT_FIELDS, "churned": "int"})
CHURN_SCORING = Table("gold_churn_scoring", _SNAPSHOT_FIELDS)
CHURN_SCORES = Table(
    "gold_churn_scores",
    {**_SNAPSHOT_FIELDS, "churn_probability": "double", "risk_band": "string"},
)
STORED_KPIS = Table(
    "gold_daily_kpis_stored",
    {
        "order_date": "date",
        "revenue": "double",
        "orders": "long",
        "units": "long",
        "active_stores": "long",
    },
)
STORE_SKETCHES = Table(
    "gold_daily_store_sketches", {"order_date": "date", "stores": "binary"}
)
ARRIVAL_OUTCOMES = Table(
    "gold_arrival_outcomes",
    {"arrival_date": "date", "outcome": "string", "records": "long"},
)
LOAD_HISTORY = Table(
    "load_history",
    {
        **_LOAD_NO,
        **_AUDIT_FIELDS,
        "records": "long",
        "first_position": _POSITION_TYPE,
        "last_position": _POSITION_TYPE,
        "overtakes": "boolean",
    },
    partitions=LOAD_PARTITION_COLUMNS,
)
# Each load's count deltas per ``origin_load``: the load itself, or one whose rows it retracted.
LOAD_OUTCOMES = Table(
    "load_outcomes",
    {
        **_LOAD_NO,
        "origin_load": "int",
        **dict.fromkeys(("clean_lines", "quarantined", "duplicates"), "long"),
    },
    partitions=LOAD_PARTITION_COLUMNS,
)
ORDER_INDEX = Table(
    "order_id_index",
    {"id_bucket": "int", "order_id": "string", "order_month": "int"},
    hidden={"_segment": "long", "_file": "string", **_LINE_NO, **_LOAD_NO},
    partitions=LOAD_PARTITION_COLUMNS,
    sorted_by="id_bucket",
)
WITHDRAWN = Table(
    "withdrawn_lines",
    {
        **_DEMAND_KEY,
        "quantity": "int",
        "order_month": "int",
        **_LOAD_NO,
        "origin_load": "int",
    },
    partitions=LOAD_PARTITION_COLUMNS,
)

DAILY_KPI_VIEW = "gold_daily_kpis"

# Tables written by a refresh, and all tables that analysts can query once they exist.
CORE_TABLES = (BRONZE, SILVER, QUARANTINE, DEMAND, CHURN_TRAINING, CHURN_SCORING)
QUERYABLE_TABLES = (
    *CORE_TABLES,
    CHURN_SCORES,
    STORED_KPIS,
    STORE_SKETCHES,
    ARRIVAL_OUTCOMES,
)

# Tables derived from silver, and tables that gain a partition with each load.
GOLD_TABLES = (DEMAND, CHURN_TRAINING, CHURN_SCORING, STORED_KPIS)
LOAD_TABLES = (
    BRONZE,
    SILVER,
    QUARANTINE,
    LOAD_HISTORY,
    LOAD_OUTCOMES,
    ORDER_INDEX,
    WITHDRAWN,
)
ALL_TABLES = tuple(dict.fromkeys((*QUERYABLE_TABLES, *LOAD_TABLES)))
