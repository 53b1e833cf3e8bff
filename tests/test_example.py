"""The views, reports and flow operators on the hand-computed plant."""

from __future__ import annotations

import math

import pytest
from plant_example import warehouse

from fabkpi.operators import flow
from fabkpi.plans import reports as R
from fabkpi.plans import summary as S
from fabkpi.plans import views as V


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse(spark)


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def by(rows, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in rows}


EXPECTED_SUMMARY = {
    "S1": dict(total_days=1, total_work_orders=3, avg_waiting_time=28933.333333, avg_processing_time=1400,
               on_time_delivery_rate=0.666667, median_lead_time_days=0.030093, p90_lead_time_days=0.804167,
               avg_utilization_pct=0.506944, total_failures=2, avg_plant_yield=0.904899,
               avg_flow_efficiency=0.376817, avg_daily_throughput=1.5),
    "S2": dict(total_days=0, total_work_orders=1, avg_waiting_time=1600, avg_processing_time=1000,
               on_time_delivery_rate=1, median_lead_time_days=0.030093, p90_lead_time_days=0.030093,
               avg_utilization_pct=0.407407, total_failures=None, avg_plant_yield=0.9,
               avg_flow_efficiency=0.384615, avg_daily_throughput=1),
    "S3": dict(total_days=None, total_work_orders=0, avg_waiting_time=None, avg_processing_time=None,
               on_time_delivery_rate=None, median_lead_time_days=None, p90_lead_time_days=None,
               avg_utilization_pct=None, total_failures=None, avg_plant_yield=None,
               avg_flow_efficiency=None, avg_daily_throughput=None),
}


def test_scenario_comparison(wh):
    rows = by(S.scenario_comparison(wh).collect(), "scenario_id")
    assert set(rows) == {"S1", "S2", "S3"}
    for s, exp in EXPECTED_SUMMARY.items():
        for col, v in exp.items():
            assert close(rows[s][col], v, 1e-5), (s, col, rows[s][col], v)


def test_scenario_kpis_uses_only_its_rows(wh):
    row = S.scenario_kpis(wh, "S2").collect()
    assert len(row) == 1 and row[0]["total_work_orders"] == 1
    assert S.scenario_kpis(wh, "missing").count() == 0


def test_lifecycle(wh):
    rows = by(V.work_order_lifecycle(wh).where("scenario_id = 'S1'").collect(), "work_order_id")
    assert rows["W1"]["units_scrapped"] == 9
    assert rows["W1"]["num_failures"] == 2 and close(rows["W1"]["total_downtime"], 600)
    assert rows["W2"]["num_failures"] is None
    assert rows["W1"]["num_steps"] == 2 and rows["W1"]["total_ideal_cycle_time"] == 1600


def test_step_execution(wh):
    rows = by(V.production_step_execution(wh).where("scenario_id = 'S1'").collect(), "batch_id")
    assert close(rows[1]["cycle_duration"], 1600) and close(rows[1]["cycle_time_difference"], 0)
    assert rows[1]["num_failures"] == 2 and rows[1]["num_failure_modes"] == 2
    assert rows[2]["num_failures"] == 0


def test_machines(wh):
    util = by(V.machine_utilization_pct(wh).where("scenario_id = 'S1'").collect(), "machine_id")
    assert close(util[1]["utilization_pct"], 1) and close(util[2]["utilization_pct"], 0.013889, 1e-4)
    assert util[3]["utilization_pct"] is None and util[3]["num_production_events"] == 0
    pos = by(V.machine_route_positions(wh).where("scenario_id = 'S1'").collect(), "machine_id")
    assert [pos[m]["num_assigned_process_positions"] for m in (1, 2, 3)] == [2, 1, 0]


def test_calendar(wh):
    times = sorted(r["sim_time"] for r in V.time_calendar(wh).where("scenario_id = 'S1'").collect())
    assert times == [0, 200, 500, 800, 1100, 1600, 2200, 2700, 3600, 85800, 86400]


def test_on_time_and_daily(wh):
    facts = V.order_facts(wh)
    fam = by(R.family_on_time_rate(V.kpi_work_order_ontime_delivery(facts)).where("scenario_id = 'S1'").collect(),
             "product_family")
    assert close(fam["Logic"]["on_time_delivery_rate"], 0.5) and close(fam["Memory"]["on_time_delivery_rate"], 1)
    daily = R.daily_throughput(V.kpi_throughput_daily(V.work_order_lifecycle(wh))).where("scenario_id = 'S1'")
    got = [(str(r["completion_date"]), r["total_work_orders_completed"], r["total_units_produced"],
            r["total_units_planned"]) for r in daily.collect()]
    assert got == [("2025-01-01", 2, 261, 300), ("2025-01-02", 1, 85, 100)]


def test_failure_reports(wh):
    mtbf = by(R.mean_time_between_failures(wh).where("scenario_id = 'S1'").collect(), "machine_id")
    assert close(mtbf[1]["mtbf_interval"], 250) and close(mtbf[1]["mtbf_total_time"], 500)
    assert mtbf[2]["mtbf_total_time"] is None and mtbf[3]["num_failures"] is None
    ratio = R.machine_downtime_ratio(wh).where("scenario_id = 'S1'").collect()
    assert ratio[0]["machine_id"] == 1 and close(ratio[0]["downtime_ratio"], 0.166667, 1e-5)
    assert all(r["downtime_ratio"] is None for r in ratio[1:])
    neck = R.bottleneck_machines(wh).where("scenario_id = 'S1'").collect()
    assert [r["machine_id"] for r in neck] == [1]


def test_type_capacity_order(wh):
    rows = R.machine_type_capacity_efficiency(V.machine_utilization_pct(wh)).where("scenario_id = 'S1'").collect()
    assert [r["machine_type"] for r in rows] == ["Assembly", "Lithography", "Etch"]


def test_wip_and_waits(wh):
    wip = flow.wip_timeline(wh).where("scenario_id = 'S1'").orderBy("sim_time").collect()
    assert [(r["sim_time"], r["wip"]) for r in wip] == [(0, 1), (100, 2), (200, 3), (2200, 2), (2700, 1), (86400, 0)]
    assert [r["at_limit"] for r in wip] == [False, False, True, False, False, False]
    waits = by(flow.step_queue_wait(wh).where("scenario_id = 'S1'").collect(), "event_id")
    assert [waits[i]["queue_wait"] for i in range(1, 6)] == [0, 0, 1500, 2500, 82200]


def test_expected_yield(wh):
    rows = by(flow.expected_step_yield(wh).where("scenario_id = 'S1'").collect(), "batch_id")
    assert close(rows[1]["expected_yield"], 0.86)
    assert all(close(rows[i]["expected_yield"], 0.90) for i in range(2, 6))


def test_split_batches_examples(spark):
    orders = spark.createDataFrame(
        [("S", "a", 100), ("S", "b", 113), ("S", "c", 3), ("S", "d", 0), ("S", "e", None)],
        "scenario_id string, work_order_id string, planned_quantity int",
    )
    got = {}
    for r in flow.split_batches(orders, max_batches=10).collect():
        got.setdefault(r["work_order_id"], []).append((r["batch_number"], r["batch_quantity"]))
    assert [q for _, q in sorted(got["a"])] == [10] * 10
    assert [q for _, q in sorted(got["b"])] == [12] * 3 + [11] * 7
    assert [q for _, q in sorted(got["c"])] == [1, 1, 1]
    assert "d" not in got and "e" not in got


def test_rates_by_scenario(wh):
    orders = wh.orders()
    arrivals = by(R.arrival_rate(orders, by_scenario=True).collect(), "scenario_id")
    assert arrivals["S1"]["arrivals_per_second"] == pytest.approx(3 / 200)
    assert arrivals["S2"]["arrivals_per_day"] == pytest.approx(86400 / 100)
    done = by(R.completion_rate(orders, by_scenario=True).collect(), "scenario_id")
    assert done["S1"]["completions_per_second"] == pytest.approx(3 / 86400)
    starts = R.order_starts_by_day(orders, by_scenario=True).collect()
    assert sum(r["work_order_count"] for r in starts) == 4
    pooled = R.arrival_rate(orders).first()
    assert pooled["arrivals_per_second"] == pytest.approx(4 / 200)


def test_machine_oee(wh):
    import datetime as dt

    got = by(R.machine_oee(wh).collect(), "scenario_id", "machine_id", "sim_date")
    day0, day1 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    m1 = got[("S1", 1, day0)]
    assert (m1["num_steps"], m1["loaded_seconds"], m1["repair_seconds"]) == (3, 3600.0, 600.0)
    assert m1["availability"] == pytest.approx(5 / 6)
    assert m1["performance"] == pytest.approx(1.0)
    assert m1["quality"] == pytest.approx(365 / 400)
    assert m1["oee"] == pytest.approx(5 / 6 * 365 / 400)
    assert got[("S1", 2, day1)]["quality"] == pytest.approx(85 / 95)
    assert got[("S2", 1, day0)]["performance"] == pytest.approx(1000 / 1100)
    assert ("S1", 3, day0) not in got


def test_order_route_delay(wh):
    got = by(flow.order_route_delay(wh).collect(), "scenario_id", "work_order_id")
    w1, w2, w3 = got[("S1", "W1")], got[("S1", "W2")], got[("S1", "W3")]
    assert (w1["queue_seconds"], w1["ideal_seconds"], w1["repair_seconds"]) == (0.0, 1600.0, 600.0)
    assert (w2["queue_seconds"], w2["cycle_noise_seconds"]) == (1500.0, 100.0)
    assert (w3["num_steps"], w3["queue_seconds"], w3["cycle_noise_seconds"]) == (2, 84700.0, -100.0)
    assert all(r["residual_seconds"] == pytest.approx(0.0) for r in got.values())
    assert w2["queue_share"] == pytest.approx(1500 / 2600)


def test_scenario_sensitivity_slope(spark):
    import datetime as dt

    from fabkpi.sources.tables import SCHEMAS, Warehouse

    limits = {"A": 10, "B": 20, "C": 30, "U": 0}
    loaded = dt.datetime(2026, 1, 1)
    dims = spark.createDataFrame(
        [(s, f"run {s}", 600.0, w, 60, 365, loaded) for s, w in limits.items()], SCHEMAS["dim_scenario"]
    )
    wh = Warehouse({"dim_scenario": dims})
    rows = []
    for s, w in limits.items():
        value = 2.0 * w + 1.0 if s != "U" else 999.0
        rows.append((s, f"run {s}", *[value for _ in S.METRIC_COLUMNS]))
    summary = spark.createDataFrame(
        rows, ", ".join(["scenario_id string", "scenario_name string"] + [f"{m} double" for m in S.METRIC_COLUMNS])
    )
    got = by(S.scenario_sensitivity(summary, wh).collect(), "metric")
    assert set(got) == set(S.METRIC_COLUMNS)
    r = got["avg_waiting_time"]
    assert r["num_scenarios"] == 3
    assert r["slope_per_wip_unit"] == pytest.approx(2.0) and r["intercept"] == pytest.approx(1.0)
    assert r["r2"] == pytest.approx(1.0)
