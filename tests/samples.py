"""Test data builders. All rows, including the corrupted ones, are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.columns import SALES_COLUMNS
from orderloom.runtime import create_literal_df

FIRST_DAY = date(2024, 1, 1)
_RAW_SALES_FIELDS = [(name, pa.string()) for name in SALES_COLUMNS]
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")

SCHEMAS = {
    "raw_sales": [("line_no", pa.int64()), *_RAW_SALES_FIELDS],
    "late_sales": [
        ("arrival_no", pa.int64()),
        ("batch_id", pa.string()),
        ("ingested_at", _UTC_TIMESTAMP),
        *_RAW_SALES_FIELDS,
    ],
    "sales_files": [
        ("file_id", pa.int64()),
        ("file_name", pa.string()),
        ("file_text", pa.string()),
    ],
    "order_ledger": [
        ("order_id", pa.string()),
        ("order_date", pa.date32()),
        ("store_id", pa.string()),
        ("sku", pa.string()),
        ("quantity", pa.int32()),
        ("unit_price", pa.float64()),
    ],
    "forecast_requests": [
        ("request_id", pa.int64()),
        ("requested_at", _UTC_TIMESTAMP),
        ("store_id", pa.string()),
        ("sku", pa.string()),
        ("forecast_date", pa.date32()),
    ],
    "dashboard_ranges": [
        ("range_id", pa.int64()),
        ("start_date", pa.date32()),
        ("end_date", pa.date32()),
    ],
    "sql_requests": [("statement_id", pa.int64()), ("sql_text", pa.string())],
}

# Invalid and unusual but valid values for each sales column.
EDGE_CASE_VALUES = (
    [
        None,
        "",
        " \u00a0",
        "MANUAL",
        " MANUAL ",
        "manual",
        "NULL",
        "A1\t",
        'a,"b"\nc',
        "#7",
    ],
    [
        None,
        "",
        "2024",
        "2024-02-30",
        "31/4/2024",
        "2024-3-5",
        "\u30005/3/2024",
        "2024-01-09\n",
    ],
    [None, "", "\u2009", " s1 ", "dépôt", "S1\t", "S\U0001f4e6", "S～"],
    [None, "", "  ", "  k1 ", "crème", 'tray 12"', "a\\b", "two\r\nlines", "x" * 3000],
    [None, "", "x2", "0", "-3", "0.4", "2.5", "1e1", " 12.0 ", "2147483648", "1,200"],
    [None, "", "0", "-1.5", "NaN", "inf", "1e999", "1,5", "+2.5", "125e-2", "1d"],
)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_record(
    order_id, order_date="2024-01-07", store="S1", sku="K1", quantity="2", price="10.5"
) -> tuple:
    """Build a raw sales record of six string fields, with valid defaults."""
    return (
        order_id,
        None if order_date is None else str(order_date),
        store,
        sku,
        quantity,
        price,
    )


def make_dirty_records(count: int, seed: int, ids: int, days: int = 400) -> list[tuple]:
    """Generate records with duplicate order IDs, store churn and occasional edge-case values."""
    rng, records = random.Random(seed), []
    for _ in range(count):
        store = rng.randrange(25)
        offset = rng.randrange(store * 7, days - (store % 3) * store * 4)
        values = make_record(
            f"A{rng.randrange(ids)}",
            day(offset),
            f"S{store}",
            f"K{rng.randrange(12)}",
            str(rng.randrange(1, 30)),
            str(rng.randrange(4, 400) / 4),
        )
        dirty_values = (
            rng.choice(edge_cases) if rng.random() < 0.07 else value
            for value, edge_cases in zip(values, EDGE_CASE_VALUES, strict=True)
        )
        records.append(tuple(dirty_values))
    return records


def make_raw_log(spark, records, first_line: int = 1):
    """Build a raw sales log DataFrame, assigning line numbers in input order."""
    rows = [
        (line_no, *values) for line_no, values in enumerate(records, start=first_line)
    ]
    sales_ddl = ", ".join(f"{name} string" for name in SALES_COLUMNS)
    return create_literal_df(spark, rows, f"line_no long, {sales_ddl}")


def make_clean_lines(spark, sales):
    """Build clean sales lines with quantity 1 from (store, date, revenue[, SKU]) tuples."""
    rows = [(*sale, "K1")[:4] + (1,) for sale in sales]
    schema = (
        "store_id string, order_date date, revenue double, sku string, quantity int"
    )
    return create_literal_df(spark, rows, schema)


def write_tables(folder: Path, **tables: list[tuple]) -> None:
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(row_dicts, schema), folder / f"{name}.parquet"
        )


RANGES = [
    (1, None, None),
    (2, day(100), None),
    (3, day(350), day(380)),
    (4, day(350), day(380)),
    (5, day(380), day(20)),
    (6, day(-900), day(-5)),
    (7, date(1900, 1, 1), date(2999, 12, 31)),
    (8, day(200), day(200)),
]


def write_edge_case_tables(folder: Path) -> None:
    """Write small tables with nulls, duplicates, sequence gaps and out-of-order rows."""
    rng = random.Random(0)
    records = [*make_dirty_records(900, seed=1, ids=3000), (None,) * 6]
    raw_rows = [
        (7 * index - 50, *values) for index, values in enumerate(records + records[:40])
    ]
    base_time = datetime(2025, 2, 5, 23, 30, tzinfo=timezone.utc)
    late_rows = [
        (
            900 - index,
            f"batch{index // 60}",
            base_time + timedelta(minutes=index // 9 * 7),
            *values,
        )
        for index, values in enumerate(
            make_dirty_records(280, seed=2, ids=4000, days=420) + records[:20]
        )
    ]
    store_skus = [
        ("S1", "K1"),
        (" s1", "k1\u00a0"),
        ("S1", "new"),
        (None, "K2"),
        ("S3", " "),
    ]
    requests = [
        (
            index,
            base_time,
            *store_skus[index % 5],
            day(390 + index) if index % 3 else None,
        )
        for index in range(30)
    ]
    for rows in (raw_rows, late_rows):
        rng.shuffle(rows)
    write_tables(
        folder,
        raw_sales=raw_rows,
        late_sales=late_rows,
        forecast_requests=requests + requests[:4],
        dashboard_ranges=RANGES,
    )


def write_empty_tables(folder: Path) -> None:
    write_tables(folder, **{**dict.fromkeys(SCHEMAS, []), "dashboard_ranges": RANGES})
