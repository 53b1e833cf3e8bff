"""Quarantine counts against a brute-force DuckDB version of its rules.

Every distinct fact row is tested against each rule on its own; a row
breaking two rules counts under both, and rows breaking none are clean.
"""

from __future__ import annotations

import pytest
from compare import data_dir, duck

from fabkpi import queries as Q
from fabkpi.sources.tables import KEY, LINKS, required_columns

FACTS = ("fact_work_order", "fact_production_event", "fact_downtime_event", "fact_quality_event")
EXTRA = {
    "fact_work_order": [("due_date", "due_date <= start_date")],
    "fact_production_event": [("step_interval", "process_start > process_end"), ("cycle_time", "actual_cycle_time <= 0")],
    "fact_quality_event": [("balance", "units_approved + units_scrapped <> initial_quantity")],
}

def brute(root):
    """(table, scenario, rule) -> distinct rows breaking it, plus the clean count."""
    con = duck(root)
    out = {}
    for name in FACTS:
        rules = [("required", " OR ".join(f"{c} IS NULL" for c in required_columns(name)))]
        fk = []
        for child, col, parent in LINKS:
            if child != name:
                continue
            if col == "scenario_id":
                fk.append(f"(scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM {parent} WHERE scenario_id IS NOT NULL))")
            else:
                fk.append(f"({col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.scenario_id = r.scenario_id AND p.{KEY[parent]} = r.{col}))")
        rules.append(("foreign_key", " OR ".join(fk)))
        rules += EXTRA.get(name, [])
        flags = ", ".join(f"coalesce({cond}, false) AS \"{rule}\"" for rule, cond in rules)
        con.execute(f"CREATE OR REPLACE TEMP TABLE f AS SELECT r.scenario_id, {flags} FROM (SELECT DISTINCT * FROM {name}) r")
        for rule, _ in rules:
            for s, n in con.execute(f'SELECT scenario_id, count(*) FROM f WHERE "{rule}" GROUP BY ALL').fetchall():
                out[(name, s, rule)] = n
        anyc = " OR ".join(f'"{r}"' for r, _ in rules)
        for s, n in con.execute(f"SELECT scenario_id, count(*) FROM f WHERE NOT ({anyc}) GROUP BY ALL").fetchall():
            out[(name, s, "clean")] = n
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quarantine_counts_match_brute_force(spark, folder):
    root = data_dir(folder)
    got = {(r["table_name"], r["scenario_id"], r["rule"]): r["row_count"] for r in Q.quarantine_bad_rows(spark, root).collect()}
    assert got == brute(root)
