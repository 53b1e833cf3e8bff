"""Ingest counts against a brute-force DuckDB version of its rules.

Per table in parent-first order: exact repeats and superseded work orders
are dropped; remaining rows with a NULL required column, a key that still
repeats or a parent missing among loaded parents are quarantined.
"""

from __future__ import annotations

import pytest
from compare import data_dir, duck

from fabkpi import queries as Q
from fabkpi.sources.tables import KEY, LINKS, TABLES, required_columns


def brute(root):
    """(table, scenario) -> (read, loaded, quarantined, dropped), computed table by table in DuckDB."""
    con = duck(root)
    out = {}
    for name in TABLES:
        key = KEY[name]
        if name == "fact_work_order":
            con.execute(f"""CREATE OR REPLACE TEMP TABLE rem AS
            WITH d AS (SELECT DISTINCT * FROM fact_work_order),
            m AS (SELECT scenario_id, work_order_id, max(created_at) AS mc FROM d GROUP BY ALL),
            d2 AS (SELECT d.* FROM d JOIN m ON d.scenario_id IS NOT DISTINCT FROM m.scenario_id AND d.work_order_id IS NOT DISTINCT FROM m.work_order_id
                   WHERE d.created_at IS NOT DISTINCT FROM m.mc),
            m2 AS (SELECT scenario_id, work_order_id, max(work_order_start_time) AS ms FROM d2 GROUP BY ALL)
            SELECT d2.* FROM d2 JOIN m2 ON d2.scenario_id IS NOT DISTINCT FROM m2.scenario_id AND d2.work_order_id IS NOT DISTINCT FROM m2.work_order_id
            WHERE d2.work_order_start_time IS NOT DISTINCT FROM m2.ms""")
        else:
            con.execute(f"CREATE OR REPLACE TEMP TABLE rem AS SELECT DISTINCT * FROM {name}")
        keys = ["scenario_id"] if name == "dim_scenario" else ["scenario_id", key]
        conds = [" OR ".join(f"{c} IS NULL" for c in required_columns(name))]
        kc = ", ".join(keys)
        conds.append(f"({kc}) IN (SELECT ({kc}) FROM rem GROUP BY ALL HAVING count(*) > 1)")
        for child, col, parent in LINKS:
            if child != name:
                continue
            pk = "scenario_id" if col == "scenario_id" else KEY[parent]
            if col == "scenario_id":
                conds.append(f"(scenario_id IS NOT NULL AND scenario_id NOT IN (SELECT scenario_id FROM loaded_{parent} WHERE scenario_id IS NOT NULL))")
            else:
                conds.append(f"(scenario_id IS NOT NULL AND {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded_{parent} p WHERE p.scenario_id = rem.scenario_id AND p.{pk} = rem.{col}))")
        bad = " OR ".join(f"({c})" for c in conds)
        con.execute(f"CREATE OR REPLACE TEMP TABLE loaded_{name} AS SELECT * FROM rem WHERE NOT ({bad})")
        rows = con.execute(f"""
          WITH r AS (SELECT scenario_id, count(*) n FROM {name} GROUP BY ALL),
          k AS (SELECT scenario_id, count(*) n FROM rem GROUP BY ALL),
          l AS (SELECT scenario_id, count(*) n FROM loaded_{name} GROUP BY ALL)
          SELECT r.scenario_id, r.n, coalesce(l.n,0), coalesce(k.n,0) - coalesce(l.n,0), r.n - coalesce(k.n,0)
          FROM r LEFT JOIN k ON r.scenario_id IS NOT DISTINCT FROM k.scenario_id
                 LEFT JOIN l ON r.scenario_id IS NOT DISTINCT FROM l.scenario_id""").fetchall()
        for s, *v in rows:
            out[(name, s)] = tuple(v)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ingest_counts_match_brute_force(spark, folder):
    root = data_dir(folder)
    want = brute(root)
    got = {
        (r["table_name"], r["scenario_id"]): (r["rows_read"], r["rows_loaded"], r["rows_quarantined"], r["rows_dropped"])
        for r in Q.ingest_warehouse(spark, root).collect()
    }
    assert got == want
