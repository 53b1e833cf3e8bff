"""A small, hand-computed plant: three scenarios built row by row.

S1 has three machines (machine 3 idle), two products, three orders and five
steps, one of which failed twice. S2 repeats S1's dimensions under the same
ids with one order and one step, so a join that forgets scenario_id shows.
S3 has a scenario row and nothing else.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fabkpi.sources.tables import SCHEMAS, TABLES, Warehouse

LOADED = dt.datetime(2026, 1, 1, 12, 0, 0)


def _rows(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def tables(spark, faults: dict | None = None) -> dict[str, list[tuple]]:
    """Row lists per table; ``faults`` maps a table to a function editing its rows."""
    t: dict[str, list[tuple]] = {n: [] for n in TABLES}
    for s, wip in (("S1", 3), ("S2", 3), ("S3", 0)):
        t["dim_scenario"].append((s, f"scenario {s}", 600.0, wip, 60, 365, LOADED))
    for s in ("S1", "S2"):
        t["dim_machine"] += [
            (1, "Lithography", 1000, dt.date(2023, 1, 1), s, LOADED),
            (2, "Etch", 600, dt.date(2023, 1, 1), s, LOADED),
            (3, "Assembly", 900, dt.date(2023, 1, 1), s, LOADED),
        ]
        t["dim_product"] += [
            (10, "Logic part", "Logic", Decimal("0.8100"), Decimal("0.10"), s, LOADED),
            (20, "Memory part", "Memory", Decimal("0.9000"), Decimal("0.10"), s, LOADED),
        ]
        t["dim_process"] += [(100, "PROC 10", 10, s, LOADED), (200, "PROC 20", 20, s, LOADED)]
        t["dim_process_route"] += [
            (1001, 100, 1, "Lithography", 1000, s, LOADED),
            (1002, 100, 2, "Etch", 600, s, LOADED),
            (2001, 200, 1, "Lithography", 1000, s, LOADED),
        ]
    orders = {
        "W1": (10, 100, Decimal("0.8100"), 20, dt.date(2024, 12, 29), dt.date(2025, 1, 1), 0, 0.0, 2200.0),
        "W2": (20, 200, Decimal("0.9000"), 20, dt.date(2025, 1, 1), dt.date(2025, 1, 5), 1, 100.0, 2700.0),
        "W3": (10, 100, Decimal("0.8100"), 20, dt.date(2024, 12, 29), dt.date(2025, 1, 1), 0, 200.0, 86400.0),
    }
    steps = [
        # id, order, machine, process, route step, step, start, end, ideal, actual, status, input, approved, scrap
        (1, "W1", 1, 100, 1001, 1, 0.0, 1600.0, 1000, 1000.0, "interrupted", 100, 90, 10),
        (2, "W1", 2, 100, 1002, 2, 1600.0, 2200.0, 600, 600.0, "completed", 90, 81, 9),
        (3, "W2", 1, 200, 2001, 1, 1600.0, 2700.0, 1000, 1100.0, "completed", 200, 180, 20),
        (4, "W3", 1, 100, 1001, 1, 2700.0, 3600.0, 1000, 900.0, "completed", 100, 95, 5),
        (5, "W3", 2, 100, 1002, 2, 85800.0, 86400.0, 600, 600.0, "completed", 95, 85, 10),
    ]
    for s, keep in (("S1", {"W1", "W2", "W3"}), ("S2", {"W2"})):
        for wo, o in orders.items():
            if wo in keep:
                t["fact_work_order"].append((wo, *o, s, LOADED))
        for e in steps:
            if e[1] not in keep:
                continue
            eid, wo, m, proc, rs, step, start, end, ideal, actual, status, qin, ok, scrap = e
            t["fact_production_event"].append(
                (eid, wo, m, proc, rs, step, eid, start, end, ideal, actual, status, s, LOADED)
            )
            t["fact_quality_event"].append((eid, wo, m, proc, rs, step, eid, qin, ok, scrap, end, s, LOADED))
    t["fact_downtime_event"] += [
        (11, "W1", 100, 1001, 1, "jam", 200.0, 200.0, 500.0, "S1", LOADED),
        (12, "W1", 100, 1001, 1, "leak", 300.0, 800.0, 1100.0, "S1", LOADED),
    ]
    for name, edit in (faults or {}).items():
        t[name] = edit(t[name])
    return t


def warehouse(spark, faults: dict | None = None) -> Warehouse:
    return Warehouse({n: _rows(spark, n, rows) for n, rows in tables(spark, faults).items()})


def replace(rows: list[tuple], match, changes: dict[int, object]) -> list[tuple]:
    """Rows with the fields at the positions in ``changes`` set where ``match(row)`` holds."""
    return [tuple(changes.get(i, v) for i, v in enumerate(r)) if match(r) else r for r in rows]
