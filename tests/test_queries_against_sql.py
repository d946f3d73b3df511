"""Tests that each query with reference SQL matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from orderloom.queries import (
    analyst_sql,
    churn,
    deliveries,
    overview,
    quality,
    upkeep,
)
from tests.comparing import assert_same_table, physical_plan, run_duckdb

# Query -> (reference SQL for its deterministic columns, invariant for the remaining columns).
NONDETERMINISTIC_QUERIES = {
    upkeep.compact_warehouse: (
        upkeep.COMPACTED_ROWS_SQL,
        "files_after BETWEEN sign(rows_after) AND files_before - sign(rows_after)",
    ),
    upkeep.load_history: (upkeep.LOAD_COUNTS_SQL, "loaded_at IS NOT NULL"),
}
SQL = {
    upkeep.query_live_warehouse: upkeep.LIVE_TABLE_TOTALS_SQL,
    deliveries.merge_deliveries: deliveries.MERGED_SILVER_SQL,
    deliveries.merge_overtaken_deliveries: deliveries.MERGED_SILVER_SQL,
    deliveries.upsert_churn_scoring: deliveries.UPSERTED_CHURN_SCORING_SQL,
    deliveries.delivery_quality: deliveries.DELIVERY_QUALITY_SQL,
    deliveries.upsert_daily_kpis: deliveries.UPSERTED_KPIS_SQL,
    deliveries.upsert_demand_features: deliveries.UPSERTED_DEMAND_SQL,
    deliveries.late_churn_label_changes: deliveries.LABEL_CHANGES_SQL,
    analyst_sql.top_stores: analyst_sql.TOP_STORES_SQL,
    analyst_sql.sql_with_parameters: analyst_sql.MONTHLY_SKU_SALES_SQL,
    analyst_sql.list_tables: analyst_sql.TABLE_LIST_SQL,
    overview.executive_overview: overview.EXECUTIVE_OVERVIEW_SQL,
    overview.rolling_revenue: overview.ROLLING_REVENUE_SQL,
    overview.date_bounds: overview.DATE_BOUNDS_SQL,
    overview.top_skus: overview.TOP_SKUS_SQL,
    overview.active_stores_by_day: overview.ACTIVE_STORES_BY_DAY_SQL,
    quality.rejection_breakdown: quality.REJECTION_BREAKDOWN_SQL,
    quality.rule_failure_counts: quality.RULE_FAILURE_COUNTS_SQL,
    quality.top_rejected_values: quality.TOP_REJECTED_VALUES_SQL,
    quality.repair_summary: quality.REPAIR_SUMMARY_SQL,
    quality.duplicate_order_report: quality.DUPLICATE_ORDERS_SQL,
    quality.data_quality_by_store: quality.QUALITY_BY_STORE_SQL,
    churn.churn_rate_by_window: churn.CHURN_RATE_BY_WINDOW_SQL,
    churn.churn_snapshot_backfill: churn.SNAPSHOT_BACKFILL_SQL,
    churn.churn_feature_auc: churn.FEATURE_AUC_SQL,
    churn.recency_risk_bands: churn.RECENCY_RISK_SQL,
}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Run the selected cases concurrently, since scheduling overhead dominates on small tables."""

    def run_query(query, tables):
        result_df = query(spark, folders[tables])
        return physical_plan(result_df), result_df.toArrow()

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
@pytest.mark.parametrize("query", SQL)
def test_query_matches_reference_sql(runs, folders, query, tables):
    plan, result = runs[query, tables].result()
    assert_same_table(result, run_duckdb(SQL[query], folders[tables]))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan


@pytest.mark.parametrize("tables", ["supplied", "empty"])
@pytest.mark.parametrize("query", NONDETERMINISTIC_QUERIES)
def test_query_matches_reference_sql_and_satisfies_invariant(
    runs, folders, query, tables
):
    (sql, invariant), (_, result) = (
        NONDETERMINISTIC_QUERIES[query],
        runs[query, tables].result(),
    )
    expected = run_duckdb(sql, folders[tables])
    assert_same_table(result.select(expected.column_names), expected)
    assert (
        len(duckdb.from_arrow(result).filter(invariant).fetchall()) == result.num_rows
    )
