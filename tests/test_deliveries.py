"""Faults listed per delivery equal those that the checks find among the rows delivered so far."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from compare import data_dir
from plant_example import LOADED, replace, warehouse
from pyspark.sql import functions as F

from fabkpi.operators import checks, deliveries
from fabkpi.sources.tables import FACTS, SCENARIO, Warehouse, read_warehouse


def _faults(wh, date):
    """(scenario, check) -> faults among the rows that arrived up to a date, found by the checks themselves."""
    held = F.col("created_at").isNull() | (F.to_date("created_at") <= F.lit(date))
    so_far = Warehouse({name: table.where(held) if name in FACTS else table for name, table in wh.raw.items()})
    return {(row[SCENARIO], name, tuple(row)) for name in deliveries.CHECKS for row in getattr(checks, name)(so_far).drop("occurrences", "overlap_seconds").collect()}


def _counts(wh):
    rows = deliveries.check_deliveries(wh, deliveries.delivery_changes(deliveries.fault_spans(wh))).collect()
    return {(r[SCENARIO], r["load_date"], r["check_name"]): (r["appeared"], r["resolved"], r["open_faults"]) for r in rows}


def _expected(wh, dates):
    """Counts of one scenario's faults on consecutive load dates."""
    out, before = {}, set()
    for (scenario, date) in dates:
        now = {fault for fault in _faults(wh, date) if fault[0] == scenario}
        groups = [Counter(name for _, name, _ in faults) for faults in (now - before, before - now, now)]
        out |= {(scenario, date, name): tuple(group[name] for group in groups) for name in deliveries.CHECKS}
        before = now
    return out


def test_faults_come_and_go_with_late_rows(spark):
    # Made up for the test. Day 1: W1 comes late and is released again on day 2 as another product. Day 1: a second
    # copy of step 3 and an inspection with the wrong units, which another inspection of the same id joins on day 3.
    # Day 2: a step that an earlier one overlaps from then on. Day 3: the last step of W3.
    day = [LOADED + dt.timedelta(days=n) for n in range(4)]

    def orders(rows):
        late = replace(rows, lambda r: r[0] == "W1", {11: day[1]})
        return late + [(r[0], 20, *r[2:11], day[2]) for r in rows if r[0] == "W1"]

    def steps(rows):
        first = next(r for r in rows if r[0] == 3 and r[12] == "S1")
        long = (*first[:7], 0.0, 3000.0, *first[9:13], day[2])
        return replace(rows, lambda r: r[0] == 5, {13: day[3]}) + [(*first[:13], day[1]), (9, *long[1:6], 9, *long[7:]), (10, *first[1:6], 10, *first[7:13], None)]

    def inspections(rows):
        first = next(r for r in rows if r[0] == 3 and r[11] == "S1")
        wrong = (*first[:8], 1, *first[9:12], day[1])
        return replace(rows, lambda r: r[0] == 2, {12: day[2]}) + [wrong, (first[0], "W0", *wrong[2:12], day[3])]

    wh = warehouse(spark, {"fact_work_order": orders, "fact_production_event": steps, "fact_quality_event": inspections})
    got = _counts(wh)
    expected = _expected(wh, [("S1", d.date()) for d in day])
    assert {key: value for key, value in got.items() if key[0] == "S1"} == expected
    assert any(resolved for _, resolved, _ in expected.values())
    assert {key[1] for key in got if key[0] == "S2"} == {day[0].date()}


def test_open_faults_of_delivered_tables(spark):
    wh = read_warehouse(spark, data_dir("odd"))
    got = _counts(wh)
    scenario = min(key[0] for key in got)
    dates = sorted({key[1] for key in got if key[0] == scenario})
    for date in (dates[0], dates[len(dates) // 2], dates[-1]):
        found = Counter(name for of, name, _ in _faults(wh, date) if of == scenario)
        assert {name: got[scenario, date, name][2] for name in deliveries.CHECKS} == {name: found[name] for name in deliveries.CHECKS}


def test_no_facts(spark):
    wh = warehouse(spark, {name: lambda rows: [] for name in FACTS})
    assert _counts(wh) == {}


def test_states_of_orders_do_not_multiply_dimensions(spark):
    wh = read_warehouse(spark, data_dir("sf0.001"))
    states = deliveries._order_states(wh)
    assert states.table("dim_machine").count() == wh.table("dim_machine").count()
