"""Physical plan checks that guard against performance regressions."""

import re

import pytest

from orderloom.operators import kpis
from orderloom.operators.churn_features import labelled_snapshots
from orderloom.operators.cleansing import clean_lines, judge_records
from orderloom.operators.faults import corrupt_orders
from orderloom.queries.analyst_sql import sql_with_parameters
from orderloom.queries.deliveries import upsert_demand_features
from orderloom.queries.inputs import sales_log, create_silver_warehouse
from orderloom.sources.schema import SILVER
from orderloom.sources.tables import read_table
from orderloom.sources.uploads import read_uploads
from tests.comparing import physical_plan


@pytest.fixture(scope="module")
def log(spark, folders):
    return sales_log(spark, folders["supplied"])


@pytest.fixture(scope="module")
def stored_lines(spark, folders):
    return create_silver_warehouse(spark, folders["supplied"]).read(SILVER)


def count_shuffles(df):
    return physical_plan(df).count("Exchange hashpartitioning")


def columns_read(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize("cleanse", [clean_lines, judge_records])
def test_cleansing_shuffles_once_and_parses_once(log, cleanse):
    assert count_shuffles(cleanse(log)) == 1
    assert physical_plan(cleanse(log)).count("$3-$2-$1") == 1


def test_join_with_existing_ids_reuses_increment_shuffle(spark, log, stored_lines):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert (
            count_shuffles(judge_records(log, earlier=stored_lines.select("order_id")))
            == 2
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_backfill_cutoffs_share_one_shuffle(stored_lines):
    backfill_df = labelled_snapshots(stored_lines, count=8)
    assert count_shuffles(backfill_df) == 1
    assert columns_read(backfill_df) == {"order_date", "store_id", "revenue"}


def test_top_by_revenue_prunes_columns_and_avoids_full_sort(stored_lines):
    top_skus_df = kpis.top_by_revenue(stored_lines, "sku")
    assert columns_read(top_skus_df) == {"sku", "revenue"}
    assert "TakeOrderedAndProject" in physical_plan(top_skus_df)
    assert "Sort " not in physical_plan(top_skus_df)


def test_sql_date_filter_uses_dynamic_partition_pruning(spark, folders):
    plan = physical_plan(sql_with_parameters(spark, folders["supplied"]))
    assert re.search(
        r"PartitionFilters: \[[^]]*dynamicpruningexpression\(order_month", plan
    )


def test_upload_is_split_into_records_once(spark, folders):
    records_df = read_uploads(read_table(spark, folders["supplied"], "sales_files"))
    assert physical_plan(records_df).count("array_remove(") == 1


def test_fault_injection_does_not_shuffle(spark, folders):
    ledger_df = read_table(spark, folders["supplied"], "order_ledger")
    assert "Exchange" not in physical_plan(corrupt_orders(ledger_df))


def test_demand_upsert_report_filters_unchanged_rows_with_semi_join(spark, folders):
    plan = physical_plan(upsert_demand_features(spark, folders["awkward"]))
    assert re.search(r"BroadcastHashJoin .*_slot.*LeftSemi", plan)
