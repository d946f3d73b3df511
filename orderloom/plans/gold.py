"""Incremental updates that keep the gold tables in sync with silver.

Each update applies only the order lines from loads its table has not yet processed, and is a no-op
if there are none. When silver retracts a line, only the rows that included it are recomputed.
A missing or partially written table is rebuilt from all of silver.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.columns import DEMAND_KEY
from orderloom.functions.dates import year_month
from orderloom.operators.churn_features import current_snapshot, labelled_snapshots
from orderloom.operators.demand_features import daily_demand
from orderloom.operators.kpis import add_to_daily_kpis, daily_kpis
from orderloom.operators.skew import split_by_bloom_filter
from orderloom.plans.loads import count_loads_in_version, count_applied_loads
from orderloom.runtime import (
    bulk_writes,
    run_concurrently,
    is_bulk,
    materialize,
    is_large_increment,
    scratch_scope,
)
from orderloom.sources import files
from orderloom.sources.schema import (
    CHURN_SCORING,
    CHURN_TRAINING,
    DEMAND,
    SILVER,
    STORED_KPIS,
    WITHDRAWN,
    Table,
)
from orderloom.sources.warehouse import (
    Warehouse,
    build_partition_filter,
    collect_partitions,
)


@dataclass(frozen=True)
class _Backlog:
    """The silver order lines that a gold table has applied, has yet to apply, and must retract."""

    old_lines: DataFrame
    new_lines: DataFrame
    withdrawn: DataFrame | None
    version: str

    def months(self) -> list[Row]:
        """Return the month partitions with new or retracted lines."""
        changes = (
            lines for lines in (self.new_lines, self.withdrawn) if lines is not None
        )
        return [
            month for lines in changes for month in collect_partitions(DEMAND, lines)
        ]

    def within(self, months: Sequence[Row]) -> "_Backlog":
        """Return a copy with ``old_lines`` filtered to ``months``, enabling partition pruning."""
        return replace(
            self,
            old_lines=self.old_lines.filter(
                build_partition_filter(["order_month"], months)
            ),
        )

    def unaffected(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key has no retracted lines."""
        if self.withdrawn is None:
            return df
        return df.join(self.withdrawn, list(keys), "left_anti")

    def lines_to_add(self, keys: Sequence[str]) -> DataFrame:
        """Return the new lines, plus the old lines needed to recompute keys with retractions."""
        if self.withdrawn is None:
            return self.new_lines
        candidates_df, _ = split_by_bloom_filter(self.old_lines, self.withdrawn, keys)
        return self.new_lines.unionByName(
            candidates_df.join(self.withdrawn, list(keys), "left_semi")
        )


def update_gold(warehouse: Warehouse) -> None:
    """Concurrently update the three feature tables and, if it exists, the stored KPI table."""
    updates = [update_demand, update_churn_scoring, update_churn_training]
    if files.exists(warehouse.spark, warehouse.path(STORED_KPIS)):
        updates.append(update_daily_kpis)
    run_concurrently(
        warehouse.spark, *(partial(update, warehouse) for update in updates)
    )


def update_daily_kpis(warehouse: Warehouse) -> None:
    """Upsert the stored daily KPIs, restating past days affected by late-arriving orders."""

    def apply_backlog(backlog: _Backlog) -> None:
        backlog = backlog.within(backlog.months())
        date_key = ["order_date"]
        applied_lines, _ = _split_affected_rows(
            backlog.old_lines, backlog.new_lines, [*date_key, "store_id"]
        )
        kpis = add_to_daily_kpis(
            backlog.unaffected(warehouse.read(STORED_KPIS), date_key),
            backlog.lines_to_add(date_key),
            backlog.unaffected(applied_lines, date_key),
        )
        warehouse.replace(STORED_KPIS, materialize(kpis), backlog.version)

    _update_or_rebuild(warehouse, STORED_KPIS, daily_kpis, apply_backlog)


def update_demand(warehouse: Warehouse) -> None:
    """Upsert the demand table, rewriting only the month partitions with new or retracted lines."""

    def apply_backlog(backlog: _Backlog) -> None:
        months = backlog.months()
        changes_df = backlog.new_lines.select(*DEMAND_KEY, "quantity")
        if backlog.withdrawn is not None:
            changes_df = changes_df.union(
                backlog.withdrawn.select(*DEMAND_KEY, -F.col("quantity"))
            )
        stored_df = warehouse.scan(DEMAND).filter(
            build_partition_filter(DEMAND.partitions, months)
        )
        affected_df, unaffected_df = _split_affected_rows(
            stored_df.select(*DEMAND.columns), changes_df, DEMAND_KEY
        )
        demand_df = (
            daily_demand(changes_df, previous=affected_df)
            .filter(F.col("units") > 0)
            .unionByName(unaffected_df)
        )
        possibly_empty_months = () if backlog.withdrawn is None else months
        bulk = is_bulk(stored_df) or is_bulk(changes_df)
        warehouse.replace_partitions(
            DEMAND, demand_df, also=possibly_empty_months, bulk=bulk
        )
        warehouse.stamp(DEMAND, backlog.version)

    _update_or_rebuild(warehouse, DEMAND, daily_demand, apply_backlog)


def update_churn_scoring(warehouse: Warehouse) -> None:
    """Update every store's current features, rereading old lines only to handle retractions."""

    def apply_backlog(backlog: _Backlog) -> None:
        previous_df = backlog.unaffected(warehouse.read(CHURN_SCORING), ["store_id"])
        snapshot = current_snapshot(backlog.lines_to_add(["store_id"]), previous_df)
        warehouse.replace(CHURN_SCORING, snapshot, backlog.version)

    _update_or_rebuild(warehouse, CHURN_SCORING, current_snapshot, apply_backlog)


def update_churn_training(warehouse: Warehouse) -> None:
    """Update the churn training set to the cutoff derived from the latest date and stored window.

    Old lines are read only after the previous cutoff, unless rows need to be recomputed.
    """
    window_days = warehouse.churn_window()
    build_training_set = partial(labelled_snapshots, window_days=window_days)

    def apply_backlog(backlog: _Backlog) -> None:
        previous_df = warehouse.read(CHURN_TRAINING)
        store_key = ["store_id"]
        cutoff = F.lit(previous_df.agg(F.max("asof").cast("string")).first()[0]).cast(
            "date"
        )
        is_recent = (F.col("order_month") >= year_month(cutoff)) & (
            F.col("order_date") > cutoff
        )
        all_lines = backlog.old_lines.unionByName(backlog.new_lines)
        reaches_window_end = F.col("order_date") >= F.date_add(cutoff, window_days)
        if all_lines.filter(is_recent & reaches_window_end).isEmpty():
            # Rebuild: there is no previous cutoff, or all lines for the latest date were retracted.
            training_df = build_training_set(all_lines)
        else:
            recent_lines = backlog.unaffected(
                backlog.old_lines.filter(is_recent), store_key
            )
            lines = backlog.lines_to_add(store_key).unionByName(recent_lines)
            training_df = materialize(
                build_training_set(
                    lines, previous=backlog.unaffected(previous_df, store_key)
                )
            )
        warehouse.replace(CHURN_TRAINING, training_df, backlog.version)

    _update_or_rebuild(warehouse, CHURN_TRAINING, build_training_set, apply_backlog)


def _split_affected_rows(
    stored_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Apply ``split_by_bloom_filter``, or treat all rows as affected if there are too many changes."""
    if is_large_increment(changes_df, stored_df):
        return stored_df, stored_df.limit(0)
    return split_by_bloom_filter(stored_df, changes_df, keys)


@scratch_scope()
def _update_or_rebuild(
    warehouse: Warehouse,
    table: Table,
    build_table: Callable[[DataFrame], DataFrame],
    apply_backlog: Callable[[_Backlog], None],
) -> None:
    """Update a table incrementally with ``apply_backlog``, or rebuild it with ``build_table``."""
    version = warehouse.require(SILVER)
    if warehouse.stamp_of(table) == version:
        return
    silver_loads = count_loads_in_version(warehouse, version)
    applied_loads = count_applied_loads(warehouse, table)
    if not silver_loads:
        raise RuntimeError(
            f"A refresh or compaction of {warehouse.location} did not finish."
        )
    new_lines = warehouse.scan_loads(SILVER, applied_loads, silver_loads)
    if not applied_loads:
        bulk = bool(table.partitions) and is_bulk(new_lines)
        with bulk_writes(warehouse.spark):
            warehouse.replace(table, build_table(new_lines), version, bulk)
        return

    pending_retractions = None
    if count_applied_loads(warehouse, WITHDRAWN) > applied_loads:
        retractions = warehouse.scan_loads(WITHDRAWN, applied_loads, silver_loads)
        lines_to_retract = retractions.filter(F.col("origin_load") < applied_loads)
        pending_retractions = None if lines_to_retract.isEmpty() else lines_to_retract
    with bulk_writes(warehouse.spark):
        apply_backlog(
            _Backlog(
                warehouse.scan_loads(SILVER, 0, applied_loads),
                new_lines,
                pending_retractions,
                version,
            )
        )
