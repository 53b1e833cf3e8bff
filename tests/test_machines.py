"""Shift effectiveness and shifting bottlenecks, by hand and against a plain sweep over all instants."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from plant_example import LOADED

from fabkpi.operators import machines
from fabkpi.sources.tables import SCHEMAS, Warehouse


def steps(spark, rows):
    """Production rows from (machine, start, end), with an ideal time of 600 seconds."""
    full = [(i, f"W{i}", m, 1, 7, 1, i, a, b, 600, 600.0, "completed", "S", LOADED) for i, (m, a, b) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["fact_production_event"])


def test_oee_splits_steps_at_shifts_and_leaves_out_repairs(spark):
    # The first step crosses the first shift's end; its two repairs overlap. The second is all repair.
    production = steps(spark, [(1, 28000.0, 30000.0), (2, 100.0, 200.0), (1, 5.0, 5.0), (None, 0.0, 9.0)])
    fails = [(1, "W0", 1, 7, 1, "jam", 1.0, 28200.0, 28500.0), (2, "W0", 1, 7, 1, "jam", 1.0, 28400.0, 28900.0), (3, "W1", 1, 7, 2, "jam", 1.0, 50.0, 250.0)]
    downtime = spark.createDataFrame([(*f, "S", LOADED) for f in fails], SCHEMAS["fact_downtime_event"])
    checks = [(1, "W0", 1, 1, 7, 1, 0, 100, 90, 10, 30000.0, "S", LOADED)]
    quality = spark.createDataFrame(checks, SCHEMAS["fact_quality_event"])
    wh = Warehouse({"fact_production_event": production, "fact_downtime_event": downtime, "fact_quality_event": quality})
    got = {(r["machine_id"], r["sim_date"], r["shift"]): r for r in machines.machine_oee_by_shift(wh).collect()}
    day = dt.date(2025, 1, 1)
    assert set(got) == {(1, day, 1), (1, day, 2), (2, day, 1)}
    first, second, repaired = got[1, day, 1], got[1, day, 2], got[2, day, 1]
    assert (first["run_seconds"], second["run_seconds"], repaired["run_seconds"]) == (200.0, 1100.0, 0.0)
    assert first["quality"] is None and first["oee"] is None
    assert second["performance"] == pytest.approx(600 / 1300)
    assert second["oee"] == pytest.approx(1100 / 28800 * 600 / 1300 * 0.9)
    assert repaired["performance"] is None and repaired["oee"] == 0.0


def swept(rows):
    """Active periods and leading seconds per machine, by looking at every stretch between two instants."""
    periods = []
    for machine in {m for m, _, _ in rows}:
        merged = []
        for a, b in sorted((a, b) for m, a, b in rows if m == machine):
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(b, merged[-1][1])
            else:
                merged.append([a, b])
        periods += [(a - b, a, machine, b) for a, b in merged]
    instants = sorted({t for _, a, _, b in periods for t in (a, b)})
    led = dict.fromkeys((p[2] for p in periods), 0.0)
    for now, until in zip(instants[:-1], instants[1:], strict=True):
        active = [p for p in periods if p[1] <= now < p[3]]
        if active:
            led[min(active)[2]] += until - now
    return {m: (sum(p[2] == m for p in periods), led[m]) for m in led}


def test_bottleneck_matches_a_plain_sweep(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(120):
        start = draw.randrange(0, 300_000, 500)
        rows.append((draw.randrange(6), float(start), float(start + draw.choice([500, 1000, 8000, 40_000]))))
    rows += rows[:5]
    wh = Warehouse({"fact_production_event": steps(spark, rows)})
    got = machines.shifting_bottleneck(wh).collect()
    assert {r["machine_id"]: (r["active_periods"], r["bottleneck_seconds"]) for r in got} == swept(rows)
    assert sum(r["bottleneck_share"] for r in got) == pytest.approx(1.0)
