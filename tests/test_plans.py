"""Plan checks: scenario filters reach the scans, scans read only needed columns,
and no plan uses a Python UDF, a Cartesian product or a nested-loop join."""

from __future__ import annotations

import re

import pytest

from compare import data_dir
from fabkpi import queries as Q
from fabkpi.plans import summary as S
from fabkpi.sources.tables import read_warehouse

READ_ONLY = [
    "work_order_lifecycle", "production_step_execution", "machine_utilization", "time_calendar",
    "scenario_comparison", "daily_throughput", "longest_work_orders", "lead_time_percentiles_by_family",
    "mean_time_between_failures", "bottleneck_machines", "check_foreign_keys", "check_unit_balance",
    "check_machine_overlap", "check_route_conformance", "wip_timeline", "step_queue_wait",
    "machine_daily_utilization", "failure_type_pareto", "queue_wait_by_machine_type", "expected_step_yield",
]
BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_slow_operators(spark, name):
    text = plan_text(getattr(Q, name)(spark, data_dir("sf0.01")))
    for op in BANNED:
        assert op not in text, f"{name} plan uses {op}"


def test_scenario_filter_reaches_scans(spark):
    wh = read_warehouse(spark, data_dir("sf0.01"))
    text = plan_text(S.scenario_kpis(wh, "BASE-T365-WP080"))
    assert text.count("PushedFilters: [IsNotNull(scenario_id), EqualTo(scenario_id,BASE-T365-WP080)") >= 9


def test_narrow_reports_read_few_columns(spark):
    text = plan_text(Q.machine_throughput(spark, data_dir("sf0.01")))
    assert "created_at" in text  # distinct rows compare every column
    text = plan_text(Q.time_calendar(spark, data_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all(len(s.split(",")) <= 3 for s in schemas), schemas


def test_top_k_limits_each_partition_before_the_shuffle(spark):
    text = plan_text(Q.longest_work_orders(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def test_dispatch_never_outer_joins_orders(spark):
    from fabkpi.operators import flow

    wh = read_warehouse(spark, data_dir("sf0.01"))
    text = plan_text(flow.dispatch_rows(wh))
    assert "SortMergeJoin" not in text


def test_step_view_shuffles_each_fact_once_without_broadcasts(spark):
    from fabkpi.plans import views

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        wh = read_warehouse(spark, data_dir("sf0.01"))
        text = plan_text(views.production_step_execution(wh))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 3


def test_parent_links_are_looked_up_per_id_not_per_row(spark):
    # With this limit the orders are too large to broadcast.
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "20KB")
        text = plan_text(Q.check_foreign_keys(spark, data_dir("sf0.01")))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" not in text
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1


@pytest.mark.parametrize("name", ["fact_work_order", "fact_production_event"])
def test_rows_to_load_are_shuffled_once(spark, name):
    from fabkpi.sources import store

    missing = spark.createDataFrame([], "column_name string, scenario_id string, id string").hint("broadcast")
    rows = read_warehouse(spark, data_dir("sf0.01")).table(name)
    assert len(re.findall(r"Exchange hashpartitioning", plan_text(store.tag_for_load(rows, name, missing)))) == 1


@pytest.mark.parametrize("name", ["step_yield_model", "lead_time_model"])
def test_models_build_their_rows_once(spark, name):
    text = plan_text(getattr(Q, name)(spark, data_dir("sf0.01")))
    assert "fact_" not in text


@pytest.mark.parametrize("name, table", [("check_route_conformance", "fact_production_event"), ("check_unit_balance", "fact_quality_event")])
def test_order_checks_read_their_rows_once(spark, name, table):
    assert plan_text(getattr(Q, name)(spark, data_dir("sf0.01"))).count(f"{table}.parquet") == 1
