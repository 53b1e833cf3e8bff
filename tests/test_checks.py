"""Each planted fault is found by its check, and the clean example passes every check."""

from __future__ import annotations

import datetime as dt

import pytest
from plant_example import LOADED, replace, warehouse

from fabkpi.operators import checks

def s1(pos: int, value):
    return lambda r: r[pos] == value and "S1" in r


ALL_CHECKS = [
    checks.check_unique_keys,
    checks.check_foreign_keys,
    checks.check_required_columns,
    checks.check_time_order,
    checks.check_unit_balance,
    checks.check_machine_overlap,
    checks.check_route_conformance,
]


@pytest.mark.parametrize("check", ALL_CHECKS, ids=lambda c: c.__name__)
def test_clean_example_passes(spark, check):
    assert check(warehouse(spark)).count() == 0


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_unique_keys(spark):
    def edit(rs):
        again = [r[:13] + (LOADED + dt.timedelta(days=1),) for r in rs if r[0] == 2 and r[12] == "S1"]
        return replace(rs, s1(0, 3), {6: 1}) + again

    got = rows(checks.check_unique_keys(warehouse(spark, {"fact_production_event": edit})))
    assert ("fact_production_event", "primary_key", "S1", "2", 2) in got
    assert ("fact_production_event", "unique_batch", "S1", "1", 2) in got
    assert ("fact_production_event", "unique_batch", "S1", "2", 2) in got


def test_foreign_keys(spark):
    wh = warehouse(spark, {"fact_production_event": lambda rs: replace(rs, s1(0, 3), {2: 99})})
    assert rows(checks.check_foreign_keys(wh)) == {("fact_production_event", "machine_id", "S1", "3", "99")}


def test_required_columns(spark):
    wh = warehouse(spark, {"fact_work_order": lambda rs: replace(rs, s1(0, "W2"), {9: None})})
    assert rows(checks.check_required_columns(wh)) == {("fact_work_order", "work_order_end_time", "S1", "W2", 1)}


def test_time_order(spark):
    wh = warehouse(
        spark,
        {
            "fact_production_event": lambda rs: replace(rs, s1(0, 4), {7: 3600.0, 8: 2700.0}),
            "fact_work_order": lambda rs: replace(rs, s1(0, "W2"), {6: dt.date(2025, 1, 1)}),
        },
    )
    assert rows(checks.check_time_order(wh)) == {
        ("fact_production_event", "step_interval", "S1", "4"),
        ("fact_work_order", "due_date", "S1", "W2"),
    }


def test_unit_balance(spark):
    scrap = warehouse(spark, {"fact_quality_event": lambda rs: replace(rs, s1(0, 3), {9: 21})})
    assert rows(checks.check_unit_balance(scrap)) == {("balance", "S1", 3, "W2", 1)}
    carry = warehouse(spark, {"fact_quality_event": lambda rs: replace(rs, s1(0, 2), {7: 91, 9: 10})})
    assert rows(checks.check_unit_balance(carry)) == {("carry", "S1", 2, "W1", 2)}


def test_machine_overlap(spark):
    wh = warehouse(spark, {"fact_production_event": lambda rs: replace(rs, s1(0, 3), {7: 1599.0})})
    assert rows(checks.check_machine_overlap(wh)) == {("S1", 1, 3, 1599.0, 1.0)}


def test_route_conformance(spark):
    missing = warehouse(spark, {"fact_production_event": lambda rs: [r for r in rs if not (r[0] == 5 and r[12] == "S1")]})
    assert rows(checks.check_route_conformance(missing)) == {("missing_step", "S1", "W3", 1002)}
    moved = warehouse(spark, {"fact_production_event": lambda rs: replace(rs, s1(0, 2), {2: 3})})
    assert rows(checks.check_route_conformance(moved)) == {("wrong_machine_type", "S1", "W1", 1002)}


def test_quarantine_counts(spark, scratch):
    wh = warehouse(spark, {"fact_production_event": lambda rs: replace(rs, s1(0, 3), {2: 99})})
    got = {(r["table_name"], r["scenario_id"], r["rule"]): r["row_count"] for r in checks.quarantine(wh, scratch).collect()}
    assert got[("fact_production_event", "S1", "foreign_key")] == 1
    assert got[("fact_production_event", "S1", "clean")] == 4
    assert got[("fact_work_order", "S1", "clean")] == 3


def test_unique_keys_tell_rows_apart_by_where_a_value_is_missing(spark):
    def edit(rs):
        (row,) = (r for r in rs if r[0] == 2 and r[12] == "S1")
        return [r for r in rs if r is not row] + [row[:7] + times + row[9:] for times in ((5.0, None), (None, 5.0), (None, 5.0))]

    found = checks.check_unique_keys(warehouse(spark, {"fact_production_event": edit}))
    assert {r[:2] + r[3:] for r in rows(found)} == {
        ("fact_production_event", "primary_key", "2", 2),
        ("fact_production_event", "unique_batch", "2", 2),
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("actual_cycle_time" in line for line in plan.splitlines() if "hashpartitioning" in line)
