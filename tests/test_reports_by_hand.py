"""Machine, family and release reports on the hand-computed plant."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from compare import data_dir
from plant_example import warehouse

from fabkpi import queries as Q
from fabkpi.operators import fits, flow
from fabkpi.plans import reports as R
from fabkpi.plans import summary as S
from fabkpi.plans import views as V
from fabkpi.sources.tables import read_warehouse


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse(spark)


def s1(df, *columns):
    """The rows of scenario S1 as tuples, in the frame's order."""
    return [tuple(r[c] for c in columns) for r in df.where("scenario_id = 'S1'").collect()]


def test_machine_yield_report(wh):
    units = ["total_units_input", "total_units_approved", "total_units_scrapped", "machine_yield_rate", "avg_num_scrapped_units"]
    assert sorted(s1(V.machine_yield_report(wh), "machine_id", "num_batches_completed", *units)) == [
        (1, 3, 400, 365, 35, 365 / 400, 35 / 3),
        (2, 2, 185, 166, 19, 166 / 185, 9.5),
        (3, 0, None, None, None, None, None),
    ]


def test_machine_failures_and_their_impact(wh):
    columns = ["num_failures", "num_failure_modes", "avg_operating_duration_till_failure", "total_downtime"]
    assert sorted(s1(V.machine_failure_summary(wh), "machine_id", *columns)) == [
        (1, 2, 2, 250.0, 600.0),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]
    impact = s1(fits.failure_impact_index(wh), "impact_rank", "machine_id", "failure_rate", "downtime_share", "impact_index")
    assert impact == [(1, 1, pytest.approx(2 / 3), pytest.approx(600 / 3600), pytest.approx(1 / 9)), (2, 2, 0.0, None, None)]


def test_units_by_machine_product_and_family(wh):
    steps = V.kpi_throughput_machine(V.production_step_execution(wh))
    columns = ["batch_id", "machine_id", "process_route_id", "step_input_quantity", "units_approved", "units_scrapped"]
    assert sorted(s1(steps, *columns)) == [
        (1, 1, 1001, 100, 90, 10), (2, 2, 1002, 90, 81, 9), (3, 1, 2001, 200, 180, 20), (4, 1, 1001, 100, 95, 5), (5, 2, 1002, 95, 85, 10),
    ]
    finished = V.kpi_throughput_product(V.work_order_lifecycle(wh))
    day1, day2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    assert sorted(s1(finished, "product_family", "completion_date", "units_approved", "planned_quantity", "effective_yield_rate")) == [
        ("Logic", day1, 81, 100, 0.81), ("Logic", day2, 85, 100, 0.85), ("Memory", day1, 180, 200, 0.9),
    ]
    families = s1(R.family_throughput(finished), "product_family", "total_units_produced", "total_units_planned", "effective_yield_rate")
    assert families == [("Logic", 166, 200, 0.83), ("Memory", 180, 200, 0.9)]


def test_efficiencies(wh):
    flow_rows = s1(R.flow_efficiency(V.order_facts(wh)), "work_order_id", "flow_efficiency")
    assert flow_rows == [("W3", 1600 / 86200), ("W2", 1000 / 2600), ("W1", 1600 / 2200)]
    machines = s1(R.machine_capacity_efficiency(wh), "machine_id", "utilization_pct", "total_units_approved")
    assert machines == [(1, 1.0, 365), (2, 1200 / 86400, 166), (3, None, None)]


def test_summary_lookup_and_differences(wh):
    summary = S.scenario_comparison(wh)
    (row,) = S.scenario_summary_lookup(summary, "S1").collect()
    assert (row.scenario_name, row.total_days, row.total_work_orders, row.total_failures, row.avg_daily_throughput) == ("scenario S1", 1, 3, 2, 1.5)
    assert S.scenario_summary_lookup(summary, "s1").collect() == []
    deltas = {(r.scenario_id, r.metric): r for r in S.scenario_delta_vs_baseline(summary, "S1").collect()}
    orders = deltas["S2", "total_work_orders"]
    assert (orders.value, orders.baseline_value, orders.delta, orders.ratio) == (1.0, 3.0, -2.0, pytest.approx(1 / 3))
    assert deltas["S2", "total_failures"].delta is None
    assert S.scenario_delta_vs_baseline(summary, "none").collect() == []


def test_release_schedule_fills_calls_in_order(spark, wh):
    calls = [("S1", 7, 50.0, 0), ("S1", 5, 50.0, 1), ("S1", 9, 90000.0, 40), ("S1", 8, 95000.0, 3), ("S2", 1, 0.0, None)]
    table = spark.createDataFrame(calls, "scenario_id string, call_id long, call_time double, group_size int")
    got = {tuple(r) for r in flow.release_schedule(wh, table).collect()}
    assert got == {("S1", "W1", 5, 50.0, 1), ("S1", "W2", 7, 50.0, 1), ("S1", "W3", 9, 90000.0, 1), ("S2", "W2", 1, 0.0, 1)}
    left = flow.release_schedule(wh, table.where("call_id = 5")).where("call_id is null").select("scenario_id", "work_order_id", "position_in_group")
    assert {tuple(r) for r in left.collect()} == {("S1", "W2", None), ("S1", "W3", None), ("S2", "W2", None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_release_schedule_matches_a_plain_loop(spark, folder):
    root = data_dir(folder)
    orders, calls, expected = defaultdict(list), defaultdict(list), set()
    for r in flow.release_groups(read_warehouse(spark, root)).collect():
        orders[r.scenario_id].append(r.work_order_id)
    for r in spark.read.parquet(f"{root}/release_call.parquet").collect():
        calls[r.scenario_id].append((r.call_time, r.call_id, max(1, min(12, r.group_size))))
    for scenario, ids in orders.items():
        waiting = sorted(ids, reverse=True)
        for time, call, size in sorted(calls[scenario]):
            for place in range(1, size + 1):
                if waiting:
                    expected.add((scenario, waiting.pop(), call, time, place))
        expected |= {(scenario, order, None, None, None) for order in waiting}
    assert {tuple(r) for r in Q.release_schedule(spark, root).collect()} == expected
