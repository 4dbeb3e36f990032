"""Plan shape: no Python evaluation, pruned scans, partition filters."""

from __future__ import annotations

import pytest

from storepulse.plans import activity, buyers, collector, dashboard, journeys, orders, sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_QUERIES = [
    activity.startup_parse, activity.dau_first_start, activity.dau_unseen, activity.dau_incremental,
    activity.dau_filter_counts, activity.dau_total, activity.dau_hourly, activity.new_devices,
    activity.dau_daily_series, activity.dau_change_ratio, activity.cumulative_devices,
    activity.launch_count_daily, activity.hourly_active_devices, activity.new_users_daily,
    activity.dau_by_dimension, activity.device_first_seen, activity.approx_dau_daily,
    orders.cdc_order_inserts, orders.cdc_row_json, orders.order_parse, orders.order_rejects,
    orders.order_daily_summary, orders.first_order_flag, orders.province_sales, orders.province_sales_daily,
    dashboard.daily_totals, dashboard.dau_vs_yesterday, dashboard.order_amount_vs_yesterday,
    dashboard.hourly_map, dashboard.hourly_dense, collector.log_ingest, collector.log_stamp,
    collector.log_route_daily_counts, sales.sale_search, sales.sale_page, sales.sale_age_bands,
    sales.sale_gender_split, sales.sale_search_report, journeys.launch_visits, journeys.page_flow,
    buyers.brand_repeat_buyers, buyers.buyer_conversion_daily, buyers.order_status_changes,
    buyers.payment_reconciliation,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_startup_scan_reads_only_the_value(spark, small_dir):
    plan = _plan(activity.dau_total(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in plan


def test_each_startup_is_parsed_once(spark, small_dir):
    plan = _plan(activity.startup_parse(spark, small_dir))
    assert plan.count("parseJson(") == 1


def test_change_log_filters_reach_the_scan(spark, small_dir):
    plan = _formatted(orders.order_amount_total(spark, small_dir))
    assert "EqualTo(entry_type,ROWDATA)" in plan and "EqualTo(operation,INSERT)" in plan
    read_schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "after" in read_schema and "before" not in read_schema
