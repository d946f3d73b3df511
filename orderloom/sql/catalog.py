"""Catalog metadata for the tables and views that analysts can query through the SQL console."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sql.console import SqlConsole

ANALYST_LAYERS = ("silver", "gold")


def table_names(
    console: SqlConsole, layers: tuple[str, ...] = ANALYST_LAYERS
) -> list[str]:
    """Return the sorted names of the tables and views in the given layers."""
    views = console.run("SHOW TABLES").collect()
    return sorted(view.tableName for view in views if view.tableName.startswith(layers))


def list_tables(
    console: SqlConsole, layers: tuple[str, ...] = ANALYST_LAYERS
) -> DataFrame:
    """List the tables and views in the given layers with row counts, numbered in name order."""
    return _union_all(
        console.run(f"SELECT count(*) AS row_count FROM {name}").select(
            F.lit(position).alias("place"), F.lit(name).alias("table_name"), "row_count"
        )
        for position, name in enumerate(table_names(console, layers), start=1)
    )


def describe_tables(
    console: SqlConsole, layers: tuple[str, ...] = ANALYST_LAYERS
) -> DataFrame:
    """Return the column names and data types of the tables and views in the given layers."""
    return _union_all(
        console.run(f"DESCRIBE {name}").select(
            F.lit(name).alias("table_name"),
            F.col("col_name").alias("column_name"),
            "data_type",
        )
        for name in table_names(console, layers)
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    dfs = list(dfs)
    if not dfs:
        raise FileNotFoundError("The warehouse has no finished table in these layers.")
    return reduce(DataFrame.unionByName, dfs)
