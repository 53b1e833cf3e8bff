"""Warehouse jobs: round trips, re-runs, refusals, replacements and merges on built rows."""

from __future__ import annotations

import datetime as dt
import os

from plant_example import LOADED, replace, warehouse
from pyspark.sql import functions as F

from fabkpi.sources import files, store
from fabkpi.sources.tables import SCHEMAS, TABLES, Warehouse, read_table


def counts(df):
    return {(r["table_name"], r["scenario_id"]): r["row_count"] for r in df.collect()}


def test_export_round_trip(spark, scratch):
    wh = warehouse(spark)
    manifest = files.export_run(wh, scratch, " run:1/a. ", random_seed=7)
    got = {(r["scenario_id"], r["table_name"]): (r["file_name"], r["row_count"]) for r in manifest.collect()}
    assert got[("S1", "fact_production_event")] == ("fact_production_event.csv", 5)
    assert got[("S3", "fact_work_order")] == ("fact_work_order.csv", 0)
    run_dir = os.path.join(scratch, "S1", "run-1-a")
    back = files.read_exported_table(spark, os.path.join(run_dir, "fact_production_event.csv"), "fact_production_event")
    want = wh.table("fact_production_event").where("scenario_id = 'S1'")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    text = spark.read.text(os.path.join(run_dir, "manifest.json")).collect()
    assert '"random_seed": 7' in "\n".join(r[0] for r in text)


def test_exported_text_and_times_come_back_unchanged(spark, scratch):
    # Made-up names with everything that CSV tends to change.
    names = ["a\nb", 'say "x"', "back\\slash", "", None, " both ", "\u00a0", "c,d", "NULL", "e\r\nf", '"', "\\"]
    time = dt.datetime(2026, 1, 2, 3, 4, 5, 678901)
    rows = [("S1", name, i + 0.1, i, 0, None, time) for i, name in enumerate(names)]
    table = spark.createDataFrame(rows, SCHEMAS["dim_scenario"])
    files.export_table(table, os.path.join(scratch, "dim_scenario.csv"))
    back = read_table(spark, scratch, "dim_scenario", fmt="csv")
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_rows_without_or_with_unlisted_scenario_are_loaded_and_refreshed(spark, scratch):
    wh = warehouse(spark)
    orders = wh.table("fact_work_order")
    strays = [orders.where("work_order_id = 'W1'").withColumn("scenario_id", F.lit(s).cast("string")) for s in (None, "S9")]
    wh.raw["fact_work_order"] = orders.unionByName(strays[0]).unionByName(strays[1])
    loaded = os.path.join(scratch, "loaded")
    status = {r[0]: r[1] for r in store.load_run(wh, loaded).collect()}
    assert status[None] == "loaded" and status["S9"] == "loaded"
    assert counts(store.table_counts(store.read_loaded(spark, loaded))) == counts(store.table_counts(wh))
    assert set(r[1] for r in store.load_run(wh, loaded).collect()) == {"refused"}
    views = {(r[0], r[1]): r[2] for r in store.refresh_views(wh, os.path.join(scratch, "views")).collect()}
    assert views[("work_order_lifecycle", None)] == 1 and views[("work_order_lifecycle", "S9")] == 1


def test_safe_run_id():
    assert files.safe_run_id("  my run: 2025/01/01.. ") == "my-run--2025-01-01"


def test_ingest_is_repeatable(spark, scratch):
    def edit(rs):
        late = [r[:13] + (LOADED + dt.timedelta(days=3),) for r in rs if r[0] == 2 and r[12] == "S1"]
        return replace(rs, lambda r: r[0] == 3 and r[12] == "S1", {2: 99}) + rs[:1] + late

    wh = warehouse(spark, {"fact_production_event": edit})
    first = {(r[0], r[1]): tuple(r[2:]) for r in store.ingest(wh, scratch).collect()}
    second = {(r[0], r[1]): tuple(r[2:]) for r in store.ingest(wh, scratch).collect()}
    assert first == second
    read, loaded, quarantined, dropped = first[("fact_production_event", "S1")]
    assert read == 7 and dropped == 1
    assert quarantined == 3 and loaded == 3  # machine 99, and event 2 whose key now repeats
    quarantine = spark.read.parquet(os.path.join(scratch, "_quarantine"))
    assert quarantine.where(F.array_contains("rules", "foreign_key")).count() == 1
    assert store.read_loaded(spark, scratch).table("fact_production_event").count() == 3 + 1  # S1 and S2


def test_load_refuses_then_replaces(spark, scratch):
    wh = warehouse(spark)
    status = {r[0]: r[1] for r in store.load_run(wh.restrict(["S1"]), scratch).collect()}
    assert status == {"S1": "loaded"}
    again = {r[0]: r[1] for r in store.load_run(wh, scratch).collect()}
    assert again == {"S1": "refused", "S2": "loaded", "S3": "loaded"}
    before = counts(store.table_counts(store.read_loaded(spark, scratch)))
    assert before[("fact_production_event", "S1")] == 5
    smaller = Warehouse(
        {n: (df.where("event_id <> 5") if n.startswith("fact_") and "event_id" in df.columns else df)
         for n, df in wh.restrict(["S1"]).raw.items()}
    )
    smaller.raw["fact_downtime_event"] = smaller.raw["fact_downtime_event"].limit(0)
    status = {r[0]: r[1] for r in store.load_run(smaller, scratch, replace=True).collect()}
    assert status == {"S1": "replaced"}
    after = counts(store.table_counts(store.read_loaded(spark, scratch)))
    assert after[("fact_production_event", "S1")] == 4
    assert ("fact_downtime_event", "S1") not in after
    assert after[("fact_production_event", "S2")] == before[("fact_production_event", "S2")]


def test_merge_is_idempotent(spark, scratch):
    wh = warehouse(spark)
    orders = wh.table("fact_work_order")
    table = os.path.join(scratch, "orders")
    earlier = orders.where("work_order_id <> 'W3'")
    older = earlier.withColumn("created_at", F.lit(None).cast("timestamp_ntz")).withColumn("priority", F.lit(0))
    store.merge_work_orders(spark, table, earlier.unionByName(older), os.path.join(scratch, "st0"))
    newer = orders.where("work_order_id in ('W1', 'W3')").withColumn("priority", F.lit(3)).withColumn(
        "created_at", F.lit(LOADED + dt.timedelta(days=1))
    )
    first = sorted(tuple(r) for r in store.merge_work_orders(spark, table, newer, os.path.join(scratch, "st1")).collect())
    second = sorted(tuple(r) for r in store.merge_work_orders(spark, table, newer, os.path.join(scratch, "st2")).collect())
    assert first == second
    merged = {(r["scenario_id"], r["work_order_id"]): r["priority"]
              for r in store.read_stored(spark, table, SCHEMAS["fact_work_order"]).collect()}
    assert merged[("S1", "W1")] == 3 and merged[("S1", "W3")] == 3 and merged[("S1", "W2")] == 1
    assert len(merged) == 4


def test_refresh_replaces_only_given_scenarios(spark, scratch):
    wh = warehouse(spark)
    store.refresh_views(wh, scratch)
    shrunk = Warehouse({n: (df.where("work_order_id <> 'W3'") if "work_order_id" in df.columns else df)
                        for n, df in wh.raw.items()})
    got = {(r[0], r[1]): r[2] for r in store.refresh_views(shrunk, scratch, ["S2"]).collect()}
    assert got[("work_order_lifecycle", "S1")] == 3  # S1 kept its stored rows
    assert got[("work_order_lifecycle", "S2")] == 1
    assert got[("scenario_comparison", "S3")] == 1


def test_all_tables_have_schemas():
    assert set(SCHEMAS) == set(TABLES)


def test_materialize_keeps_rows_schema_and_partitions(spark, scratch):
    from fabkpi.plans import views

    wh = warehouse(spark)
    view = views.work_order_lifecycle(wh)
    path = os.path.join(scratch, "work_order_lifecycle")
    stored = store.materialize(view, path)
    assert stored.schema == view.schema
    assert stored.exceptAll(view).count() == 0 and view.exceptAll(stored).count() == 0
    folders = sorted(d for d in os.listdir(path) if d.startswith("scenario_id="))
    assert folders == ["scenario_id=S1", "scenario_id=S2"]


def test_stored_views_have_few_files_a_scenario(spark, scratch):
    from fabkpi.plans import views

    steps = views.production_step_execution(warehouse(spark)).repartition(5)
    store.materialize(steps, scratch)
    parts = [f for f in os.listdir(os.path.join(scratch, "scenario_id=S1")) if f.startswith("part-")]
    assert len(parts) == 1


def test_staged_rows_are_not_divided_by_scenario(spark, scratch):
    store.stage_rows(warehouse(spark), scratch)
    assert not [d for name in TABLES for d in os.listdir(os.path.join(scratch, name)) if d.startswith("scenario_id=")]


def test_report_pack_computes_the_order_view_once(spark, scratch, monkeypatch):
    from fabkpi.plans import views

    built, build = [], views.order_facts
    monkeypatch.setattr(views, "order_facts", lambda *args: built.append(1) or build(*args))
    files.report_pack(warehouse(spark), scratch)
    assert len(built) == 2  # the order view and the scenario summary


def test_report_pack_files(spark, scratch):
    import glob

    wh = warehouse(spark)
    counts = {(r["report_name"], r["scenario_id"]): r["row_count"] for r in files.report_pack(wh, scratch).collect()}
    assert counts[("machine_downtime_ratio", "S1")] == 3
    assert counts[("scenario_comparison", "S3")] == 1
    assert counts[("arrival_rate", None)] == 1
    parts = sorted(glob.glob(os.path.join(scratch, "machine_downtime_ratio", "scenario_id=S1", "part-*.csv")))
    lines = []
    for part in parts:
        with open(part) as f:
            text = f.read().splitlines()
        assert text[0] == "machine_id,total_downtime,total_processing_time,downtime_ratio"
        lines += text[1:]
    assert [ln.split(",")[0] for ln in lines] == ["1", "2", "3"]
    assert lines[0].split(",")[3].startswith("0.1666")
    assert lines[2] == "3,NULL,NULL,NULL"
    assert not [d for d in os.listdir(scratch) if d.startswith("_rows")]


def test_export_rerun_finishes_missing_scenarios(spark, scratch):
    import shutil

    wh = warehouse(spark)
    files.export_run(wh, scratch, "run-2", random_seed=1)
    kept = os.path.join(scratch, "S1", "run-2", "manifest.json")
    before = os.path.getmtime(kept)
    # Simulate a stop before S2's run folder was moved into place.
    shutil.rmtree(os.path.join(scratch, "S2", "run-2"))
    files.export_run(wh, scratch, "run-2", random_seed=1)
    assert os.path.getmtime(kept) == before
    back = files.read_exported_table(
        spark, os.path.join(scratch, "S2", "run-2", "fact_work_order.csv"), "fact_work_order"
    )
    assert back.count() == 1
    assert not [d for d in os.listdir(scratch) if d.startswith("_staging")]


def test_stage_rows_holds_distinct_rows(spark, scratch):
    raw = warehouse(spark)
    doubled = Warehouse({n: raw.table(n).unionByName(raw.table(n)) for n in TABLES})
    staged = store.stage_rows(doubled, os.path.join(scratch, "rows"))
    assert staged.clean and store.stage_rows(staged, os.path.join(scratch, "again")) is staged
    for name in TABLES:
        got, want = staged.table(name), raw.table(name).distinct()
        assert got.schema == SCHEMAS[name]
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name
    store.remove_staged(spark, os.path.join(scratch, "rows"))
    assert not os.path.exists(os.path.join(scratch, "rows"))


def test_lookups_read_the_stored_summary(spark, scratch, monkeypatch):
    from fabkpi import queries as Q

    wh = warehouse(spark)
    for name in TABLES:
        wh.table(name).write.parquet(f"{scratch}/{name}.parquet")
    first = Q.scenario_summary_lookup(spark, scratch, "S1").collect()
    assert [r.total_work_orders for r in first] == [3]
    writes, write = [], store.write_scenarios
    monkeypatch.setattr(store, "write_scenarios", lambda df, path, *rest: (writes.append(path), write(df, path, *rest)))
    assert Q.scenario_summary_lookup(spark, scratch, "S1").collect() == first and not writes
    assert Q.scenario_summary_lookup(spark, scratch, "S2").first().total_work_orders == 1 and not writes
    wh.table("fact_work_order").where("work_order_id != 'W3'").write.mode("overwrite").parquet(f"{scratch}/fact_work_order.parquet")
    assert Q.scenario_summary_lookup(spark, scratch, "S1").first().total_work_orders == 2 and len(writes) == 1
