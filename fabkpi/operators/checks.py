"""Data-quality checks over the nine tables.

Parquet tables enforce no constraints, so each check scans the tables and
returns one row per violation instead of stopping at the first one. Parent links
are looked up per distinct id; the few ids without a parent are then
joined back to the rows, which are not shuffled for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.functions.columns import row_prints
from fabkpi.functions.running import max_before
from fabkpi.session import written_once
from fabkpi.sources.tables import (
    FACTS,
    KEY,
    LINKS,
    SCENARIO,
    TABLES,
    Warehouse,
    required_columns,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _key_text(name: str) -> Column:
    return F.col(KEY[name]).cast("string")


# ------------------------------------------------------------------ unique keys


def check_unique_keys(wh: Warehouse) -> DataFrame:
    """Keys held by more than one distinct row: the nine primary keys and the production batch id."""
    frames = []
    for name in TABLES:
        rows = _told_apart(wh, name)
        if name == "dim_scenario":
            cols, text = [SCENARIO], F.col(SCENARIO)
        else:
            cols, text = [SCENARIO, KEY[name]], _key_text(name)
        frames.append(_repeats(rows, name, "primary_key", cols, text))
    prod = _told_apart(wh, "fact_production_event", "batch_id")
    frames.append(
        _repeats(prod, "fact_production_event", "unique_batch", [SCENARIO, "batch_id"], F.col("batch_id").cast("string"))
    )
    return _union(frames)


def _told_apart(wh: Warehouse, name: str, key: str | None = None) -> DataFrame:
    """Scenario and key of each distinct row of a table."""
    keys = dict.fromkeys([SCENARIO, key or KEY[name]])
    if wh.clean:
        return wh.table(name).select(*keys)
    return wh.table(name).select(*keys, *row_prints(wh.table(name).columns)).distinct()


def _repeats(rows: DataFrame, name: str, rule: str, cols: list[str], text: Column) -> DataFrame:
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (
        rows.where(present)
        .groupBy(*cols)
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(name).alias("table_name"),
            F.lit(rule).alias("rule"),
            SCENARIO,
            text.alias("key_value"),
            "occurrences",
        )
    )


# ----------------------------------------------------------------- parent links


def _parent_ids(wh: Warehouse, parent: str) -> DataFrame:
    return wh.table(parent).select(*dict.fromkeys([SCENARIO, KEY[parent]]))


def missing_ids(rows: DataFrame, name: str, parent_ids: Callable[[str], DataFrame]) -> DataFrame:
    """The parent ids that rows of table ``name`` give and the parent lacks: column_name, scenario and id as text.

    ``parent_ids`` gives the scenario and key of a parent table's rows. Each id is looked up once, however many
    rows give it, and without their other columns.
    """
    found = []
    for child, col, parent in LINKS:
        if child != name:
            continue
        keys = list(dict.fromkeys([SCENARIO, col]))
        ids = rows.dropna(subset=keys).select(*keys).distinct()
        lacking = ids.join(parent_ids(parent).toDF(*keys), keys, "left_anti")
        found.append(lacking.select(F.lit(col).alias("column_name"), SCENARIO, F.col(col).cast("string").alias("id")))
    return _union(found)


def flag_missing(rows: DataFrame, name: str, missing: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Add one flag column per parent link of ``name``: true when the parent id is among the `missing_ids`.

    NULL ids are never flagged. Returns the frame and (flag column, child column) pairs. Missing ids are mostly
    few: where ``missing`` was written before, Spark knows its size and leaves the rows where they are.
    """
    flags, out = [], rows
    for i, (child, col, _) in enumerate(LINKS):
        if child != name:
            continue
        keys, flag = list(dict.fromkeys([SCENARIO, col])), f"_fk{i}"
        ids = missing.where(F.col("column_name") == col).withColumn(col, F.col("id").cast(rows.schema[col].dataType))
        out = out.join(ids.select(*keys, F.lit(True).alias(flag)), keys, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
        flags.append((flag, col))
    return out, flags


def with_link_flags(wh: Warehouse, name: str, rows: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Rows of table ``name`` with the flags of `flag_missing`. The missing ids of all tables are written once."""
    if "missing" not in wh._cache:
        ids = [missing_ids(wh.table(t), t, lambda p: _parent_ids(wh, p)).withColumn("table_name", F.lit(t)) for t in TABLES[1:]]
        wh._cache["missing"] = written_once(_union(ids).repartition("id"), "missing-parents")
    return flag_missing(rows, name, wh._cache["missing"].where(F.col("table_name") == name))


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Rows whose parent id is missing from the parent table of the same scenario (23 links)."""
    frames = []
    for name in TABLES[1:]:
        flagged, flags = with_link_flags(wh, name, wh.table(name))
        found = F.array(
            *[
                F.when(F.col(flag), F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("v")))
                for flag, col in flags
            ]
        )
        any_flag = F.lit(False)
        for flag, _ in flags:
            any_flag = any_flag | F.col(flag)
        frames.append(
            flagged.where(any_flag)
            .select(SCENARIO, _key_text(name).alias("row_key"), F.explode(F.filter(found, lambda x: x.isNotNull())).alias("_f"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("_f.column_name").alias("column_name"),
                SCENARIO,
                "row_key",
                F.col("_f.v").alias("missing_value"),
            )
        )
    return _union(frames).distinct()


# -------------------------------------------------------------- required columns


def null_columns(name: str) -> Column:
    """Array of the required columns that are NULL in this row."""
    found = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required_columns(name)])
    return F.filter(found, lambda x: x.isNotNull())


def any_null(name: str) -> Column:
    out = F.lit(False)
    for c in required_columns(name):
        out = out | F.col(c).isNull()
    return out


def check_required_columns(wh: Warehouse) -> DataFrame:
    """Required columns that are NULL; an unfinished order shows as a NULL end time."""
    frames = []
    for name in TABLES:
        frames.append(
            wh.table(name)
            .where(any_null(name))
            .select(SCENARIO, _key_text(name).alias("row_key"), F.explode(null_columns(name)).alias("column_name"))
            .groupBy("column_name", SCENARIO, "row_key")
            .agg(F.count("*").alias("occurrences"))
            .select(F.lit(name).alias("table_name"), "column_name", SCENARIO, "row_key", "occurrences")
        )
    return _union(frames)


# ------------------------------------------------------------------- time order


def time_rules(name: str) -> list[tuple[str, Column]]:
    """(rule, violated) pairs for one table; comparisons with NULL are not violations."""
    if name == "fact_production_event":
        return [
            ("step_interval", F.col("process_start") > F.col("process_end")),
            ("cycle_time", F.col("actual_cycle_time") <= 0),
        ]
    if name == "fact_work_order":
        return [("due_date", F.col("due_date") <= F.col("start_date"))]
    return []


def check_time_order(wh: Warehouse) -> DataFrame:
    """Steps ending before they start, non-positive cycle times, orders due no later than they start."""
    frames = []
    for name in ("fact_production_event", "fact_work_order"):
        for rule, bad in time_rules(name):
            frames.append(
                wh.rows(name)
                .where(F.coalesce(bad, F.lit(False)))
                .select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), SCENARIO, _key_text(name).alias("row_key"))
            )
    return _union(frames).distinct()


# ------------------------------------------------------------------ unit balance


def carried_input(wh: Warehouse) -> DataFrame:
    """Distinct inspections with the units each should have received.

    The expected input is the approved units of the order's next lower step
    (ties: larger event time, then larger quality_id), or the order's planned
    quantity at its lowest step. Inspections are laid out by order and sorted
    once: the row before a step's first one is the last of the step below.
    """
    from fabkpi.plans.views import rows_by_order

    key, place = [SCENARIO, "work_order_id"], ["event_time", "quality_id", "units_approved"]
    # An inspection without a step number has no place in the order of steps. Such rows are sorted first.
    before = Window.partitionBy(*key).orderBy("step_number", *place)
    step = Window.partitionBy(*key, "step_number").orderBy(*place)
    below = F.struct(F.lag("step_number").over(before).alias("step_number"), F.lag("units_approved").over(before).alias("units_approved"))
    planned = wh.orders().select(*key, F.col("planned_quantity").cast("bigint").alias("_planned"))
    lowest = F.col("_below.step_number").isNull()
    return (
        rows_by_order(wh, "fact_quality_event")
        .withColumn("_below", below)
        .withColumn("_below", F.first("_below").over(step))
        .join(planned, key, "left")
        .withColumn(
            "expected_input",
            F.when(F.col("step_number").isNotNull(), F.when(lowest, F.col("_planned")).otherwise(F.col("_below.units_approved"))),
        )
        .drop("_below", "_planned")
    )


def balance_broken() -> Column:
    return F.coalesce(
        (F.col("units_approved") + F.col("units_scrapped")) != F.col("initial_quantity"), F.lit(False)
    )


def unbalanced_inspections(wh: Warehouse) -> DataFrame:
    """One row per distinct inspection and unit rule that it breaks."""
    rows = carried_input(wh)
    carry = F.coalesce(F.col("initial_quantity") != F.col("expected_input"), F.lit(False))
    return rows.select(
        SCENARIO,
        "quality_id",
        "work_order_id",
        "step_number",
        F.explode(
            F.filter(
                F.array(F.when(balance_broken(), F.lit("balance")), F.when(carry, F.lit("carry"))),
                lambda x: x.isNotNull(),
            )
        ).alias("rule"),
    )


def check_unit_balance(wh: Warehouse) -> DataFrame:
    """Inspections whose units do not balance, or whose input differs from what the previous step passed on."""
    return unbalanced_inspections(wh).groupBy("rule", SCENARIO, "quality_id").agg(
        F.min("work_order_id").alias("work_order_id"), F.min("step_number").alias("step_number")
    )


# --------------------------------------------------------------- machine overlap


def check_machine_overlap(wh: Warehouse) -> DataFrame:
    """Steps that start while an earlier step on the same machine is still running.

    The running maximum of earlier end times is computed per (machine, day of
    start) and carried across days, so one busy machine is not one task.
    """
    rows = wh.rows("fact_production_event").where(
        F.col("machine_id").isNotNull() & F.col("process_start").isNotNull() & F.col("process_end").isNotNull()
    )
    flagged = max_before(
        rows.select(SCENARIO, "machine_id", "event_id", "process_start", "process_end"),
        [SCENARIO, "machine_id"],
        ["process_start", "process_end", "event_id"],
        "process_end",
        "_prev_end",
        F.floor(F.col("process_start") / 86400),
    )
    return flagged.where(F.col("process_start") < F.col("_prev_end")).select(
        SCENARIO,
        "machine_id",
        "event_id",
        "process_start",
        (F.col("_prev_end") - F.col("process_start")).alias("overlap_seconds"),
    )


# -------------------------------------------------------------- route conformance


def planned_steps(wh: Warehouse) -> DataFrame:
    """(scenario, order, route step) for every step an order's route requires."""
    route = wh.dim("dim_process_route").select(SCENARIO, "process_route_id", "process_id")
    proc = wh.dim("dim_process").select(SCENARIO, "process_id", "product_id")
    orders = wh.orders().select(SCENARIO, "work_order_id", "product_id")
    return route.join(proc, [SCENARIO, "process_id"]).join(orders, [SCENARIO, "product_id"]).select(
        SCENARIO, "work_order_id", "process_route_id"
    )


def check_route_conformance(wh: Warehouse) -> DataFrame:
    """Orders whose executed steps differ from their route, and steps on a machine of the wrong type.

    Planned and executed steps are counted together, so both are shuffled once for all rules.
    """
    key = [SCENARIO, "work_order_id", "process_route_id"]
    mtype = wh.dim("dim_machine").select(SCENARIO, "machine_id", F.col("machine_type").alias("_mt"))
    rtype = wh.dim("dim_process_route").select(SCENARIO, "process_route_id", F.col("machine_type").alias("_rt"))
    executed = (
        wh.rows("fact_production_event")
        .select(*key, "machine_id")
        .join(mtype, [SCENARIO, "machine_id"], "left")
        .join(rtype, [SCENARIO, "process_route_id"], "left")
        .select(*key, F.lit(0).alias("_planned"), F.lit(1).alias("_ran"), F.when(F.col("_mt") != F.col("_rt"), 1).otherwise(0).alias("_wrong"))
    )
    planned = planned_steps(wh).select(*key, F.lit(1).alias("_planned"), F.lit(0).alias("_ran"), F.lit(0).alias("_wrong"))
    steps = planned.unionByName(executed).groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("_planned", "_ran", "_wrong")))
    is_planned, ran = F.col("_planned") > 0, F.col("_ran") > 0
    # A step without an id is no other step.
    unknown = F.col(SCENARIO).isNull() | F.col("work_order_id").isNull() | F.col("process_route_id").isNull()
    broken = {
        "missing_step": is_planned & (~ran | unknown),
        "extra_step": ran & (~is_planned | unknown),
        "repeated_step": F.col("_ran") > 1,
        "wrong_machine_type": F.col("_wrong") > 0,
    }
    rules = F.array_compact(F.array(*[F.when(found, F.lit(rule)) for rule, found in broken.items()]))
    return steps.select(F.explode(rules).alias("rule"), *key)


# -------------------------------------------------------------------- quarantine


def tag_rules(wh: Warehouse, name: str) -> DataFrame:
    """Distinct rows of one fact table with ``rules``: every quality rule the row breaks."""
    rows, flags = with_link_flags(wh, name, wh.rows(name))
    tags = [F.when(any_null(name), F.lit("required"))]
    fk = F.lit(False)
    for flag, _ in flags:
        fk = fk | F.col(flag)
    tags.append(F.when(fk, F.lit("foreign_key")))
    for rule, bad in time_rules(name):
        tags.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(rule)))
    if name == "fact_quality_event":
        tags.append(F.when(balance_broken(), F.lit("balance")))
    return rows.withColumn("rules", F.filter(F.array(*tags), lambda x: x.isNotNull())).drop(*[f for f, _ in flags])


def quarantine_counts(tagged: dict[str, DataFrame]) -> DataFrame:
    """Per (table, scenario, rule): rows breaking the rule, plus 'clean' rows breaking none."""
    frames = []
    for name, df in tagged.items():
        t = df.select(
            SCENARIO,
            F.explode(F.when(F.size("rules") == 0, F.array(F.lit("clean"))).otherwise(F.col("rules"))).alias("rule"),
        )
        broken = t.where(F.col("rule") != "clean").groupBy(SCENARIO, "rule").agg(F.count("*").alias("row_count"))
        clean = df.groupBy(SCENARIO).agg(
            F.sum(F.when(F.size("rules") == 0, 1).otherwise(0)).cast("bigint").alias("row_count")
        ).withColumn("rule", F.lit("clean"))
        frames.append(
            broken.unionByName(clean).select(F.lit(name).alias("table_name"), SCENARIO, "rule", "row_count")
        )
    return _union(frames)


def quarantine(wh: Warehouse, out_dir: str) -> DataFrame:
    """Write clean and quarantined rows of every fact table; return the counts per rule.

    Clean rows go to ``out_dir/clean/<table>``; quarantined rows, with the
    rules they break, to ``out_dir/quarantine/<table>``; both partitioned by
    scenario. Each table is tagged once and saved before the counts are read.
    """
    spark = wh.table("fact_work_order").sparkSession
    counted = {}
    for name in FACTS:
        tagged = tag_rules(wh, name)
        staged = f"{out_dir}/_tagged/{name}"
        tagged.write.mode("overwrite").parquet(staged)
        saved = spark.read.parquet(staged)
        saved.where(F.size("rules") == 0).drop("rules").write.mode("overwrite").partitionBy(SCENARIO).parquet(
            f"{out_dir}/clean/{name}"
        )
        saved.where(F.size("rules") > 0).write.mode("overwrite").partitionBy(SCENARIO).parquet(
            f"{out_dir}/quarantine/{name}"
        )
        counted[name] = saved.select(SCENARIO, "rules")
    return quarantine_counts(counted)
