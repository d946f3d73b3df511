"""Helpers for comparing results, ignoring row order and floating-point rounding."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

INPUT_TABLES = (
    "raw_sales",
    "late_sales",
    "sales_files",
    "order_ledger",
    "forecast_requests",
    "dashboard_ranges",
    "sql_requests",
)


def run_duckdb(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, with a relative tolerance for floats."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(left, right, rtol=1e-9, err_msg=field.name)
        elif not left.equals(right):
            pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
            mismatches = [pair for pair in pairs if pair[0] != pair[1]]
            raise AssertionError(
                f"{field.name} differs in {len(mismatches)} rows: {mismatches[:5]}"
            )


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(df.select(*columns or df.columns).collect())


def files_under(folder: str | Path) -> dict[Path, int]:
    """Map every file under ``folder`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
