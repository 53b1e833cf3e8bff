"""The summary after each delivery equals the summary of the facts delivered so far."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import data_dir
from plant_example import LOADED, replace, warehouse
from pyspark.sql import functions as F

from fabkpi.plans import history
from fabkpi.plans.summary import METRIC_COLUMNS, scenario_comparison
from fabkpi.sources.tables import FACTS, SCENARIO, Warehouse, read_warehouse


def _arrived(wh, date):
    """The warehouse as it was after a date."""
    held = F.col("created_at").isNull() | (F.to_date("created_at") <= F.lit(date))
    return Warehouse({name: table.where(held) if name in FACTS else table for name, table in wh.raw.items()})


def _check(wh, got, dates):
    for date in dates:
        expected = {r[SCENARIO]: r for r in scenario_comparison(_arrived(wh, date)).collect()}
        for row in (r for r in got if r["load_date"] == date):
            for name in METRIC_COLUMNS:
                want = expected[row[SCENARIO]][name]
                assert row[name] == (want if want is None else pytest.approx(want, rel=1e-9)), (date, row[SCENARIO], name)


def test_history_of_delivered_tables(spark, scratch):
    wh = read_warehouse(spark, data_dir("odd"))
    history.add_deliveries(wh, scratch)
    got = history.summary_history(wh, scratch).collect()
    days = [wh.table(name).select(SCENARIO, F.to_date("created_at").alias("d")).where("d is not null") for name in FACTS]
    expected = {(r[0], r[1]) for day in days for r in day.distinct().collect()}
    named = {r[0] for r in wh.table("dim_scenario").select(SCENARIO).collect()}
    assert sorted((r[SCENARIO], r["load_date"]) for r in got) == sorted(pair for pair in expected if pair[0] in named)
    dates = sorted({r["load_date"] for r in got})
    _check(wh, got, [dates[0], dates[len(dates) // 2], dates[-1]])


def test_later_deliveries_extend_the_history(spark, scratch):
    # Made up for the test: W1 is released again two days later, and one step and its inspection arrive a day late.
    first, late, again = (LOADED + dt.timedelta(days=n) for n in range(3))

    def redelivered(rows):
        return rows + [(*r[:7], 3, 50.0, 5000.0, r[10], again) for r in rows if r[0] == "W1"]

    def late_step(rows):
        return replace(rows, lambda r: r[0] == 5, {13: late} if len(rows[0]) == 14 else {12: late})

    wh = warehouse(spark, {"fact_work_order": redelivered, "fact_production_event": late_step, "fact_quality_event": late_step})
    part = lambda day: Warehouse({name: table.where(F.col("created_at") == F.lit(day)) if name in FACTS else table for name, table in wh.raw.items()})
    history.add_deliveries(part(first), scratch)
    before = history.summary_history(wh, scratch).collect()
    for day in (late, again, again):
        history.add_deliveries(part(day), scratch)
    got = history.summary_history(wh, scratch).collect()
    assert set(before) <= set(got)
    assert sorted((r[SCENARIO], r["load_date"]) for r in got) == [("S1", d.date()) for d in (first, late, again)] + [("S2", first.date())]
    _check(wh, got, [d.date() for d in (first, late, again)])
