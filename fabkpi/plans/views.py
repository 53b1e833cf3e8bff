"""Base views and KPI views.

Base views: work-order lifecycle (one row per order), production step
execution (one row per executed step), machine utilization (one row per
machine, idle ones included) and the time calendar (distinct instants).
KPI views are thin projections of them.

Every view aggregates facts to the join key before joining, so joins never
fan out, and every key includes ``scenario_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabkpi.functions.columns import (
    EPOCH,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    normalized_text,
    positive_ratio,
    ratio,
    sim_date,
)
from fabkpi.sources.tables import SCENARIO, Warehouse

ORDER_KEY = [SCENARIO, "work_order_id"]
MACHINE_KEY = [SCENARIO, "machine_id"]


# ---------------------------------------------------------------- work orders


def route_totals(wh: Warehouse) -> DataFrame:
    """Per (scenario, product): number of route steps and their summed ideal time."""
    proc = wh.dim("dim_process").select(SCENARIO, "process_id", "product_id")
    route = wh.dim("dim_process_route").select(SCENARIO, "process_id", "step_cycle_time")
    return (
        proc.join(route, [SCENARIO, "process_id"])
        .groupBy(SCENARIO, "product_id")
        .agg(F.count("*").alias("num_steps"), F.sum("step_cycle_time").alias("total_ideal_cycle_time"))
    )


def order_downtime(wh: Warehouse) -> DataFrame:
    """Per order: failure count and summed repair time (on the order layout, one shuffle)."""
    return (
        rows_by_order(wh, "fact_downtime_event")
        .groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("num_failures"),
            F.sum(F.col("failure_end") - F.col("failure_start")).alias("total_downtime"),
        )
    )


def last_inspection(wh: Warehouse) -> DataFrame:
    """Per order: approved and scrapped units of the inspection with the latest event time.

    Ties on event time go to the larger quality_id, then to rows whose unit
    counts are set. Only that last step is kept, so ``units_scrapped`` is the
    final step's scrap, not a total.
    """
    q = rows_by_order(wh, "fact_quality_event")
    pick = F.max_by(
        F.struct("units_approved", "units_scrapped"),
        F.struct("event_time", "quality_id", "units_approved", "units_scrapped"),
    )
    return (
        q.groupBy(*ORDER_KEY)
        .agg(pick.alias("_last"))
        .select(*ORDER_KEY, "_last.units_approved", "_last.units_scrapped")
    )


def order_facts(wh: Warehouse, orders: DataFrame | None = None) -> DataFrame:
    """Order rows, the winning ones unless given, with family and route totals: what most KPIs need of the lifecycle."""
    orders = wh.orders() if orders is None else orders
    family = wh.dim("dim_product").select(SCENARIO, "product_id", "product_family")
    return (
        orders.join(family, [SCENARIO, "product_id"], "left")
        .join(route_totals(wh), [SCENARIO, "product_id"], "left")
        .withColumn("work_order_lead_time", F.col("work_order_end_time") - F.col("work_order_start_time"))
    )


LIFECYCLE_COLUMNS = [
    "work_order_id",
    "product_id",
    "product_family",
    "planned_quantity",
    "target_yield_rate",
    "priority",
    "start_date",
    "due_date",
    "sim_start_date",
    "work_order_start_time",
    "work_order_end_time",
    "work_order_lead_time",
    "num_steps",
    "total_ideal_cycle_time",
    "num_failures",
    "total_downtime",
    "units_approved",
    "units_scrapped",
    "effective_yield_rate",
    SCENARIO,
]


def work_order_lifecycle(wh: Warehouse) -> DataFrame:
    """One row per work order: lead time, route totals, failures, downtime and final-step yield.

    ``num_failures`` and ``total_downtime`` are NULL for an order that never
    failed; ``effective_yield_rate`` is final approved units over planned.
    """
    return (
        order_facts(wh)
        .join(order_downtime(wh), ORDER_KEY, "left")
        .join(last_inspection(wh), ORDER_KEY, "left")
        .withColumn("sim_start_date", F.lit(EPOCH).cast("date"))
        .withColumn("effective_yield_rate", positive_ratio("units_approved", "planned_quantity"))
        .select(*LIFECYCLE_COLUMNS)
    )


# ------------------------------------------------------------ production steps


def rows_by_order(wh: Warehouse, name: str) -> DataFrame:
    """Distinct rows of a fact table, hash-partitioned by (scenario_id, work_order_id).

    The distinct is satisfied by that partitioning, so it adds no shuffle of
    its own, and later aggregates and joins keyed by the order (or by the
    order plus more columns) reuse it. An order has a bounded number of
    steps, so no partition holds a hot key.
    """
    laid_out = wh.table(name).repartition(SCENARIO, "work_order_id")
    return laid_out if wh.clean else laid_out.distinct()


def step_failures(wh: Warehouse, rows: DataFrame | None = None) -> DataFrame:
    """Per (order, route step, machine): failures, failure modes, repair time, mean run time to failure."""
    return (
        (wh.rows("fact_downtime_event") if rows is None else rows)
        .groupBy(SCENARIO, "work_order_id", "process_route_id", "machine_id")
        .agg(
            F.count("*").alias("num_failures"),
            F.count_distinct(normalized_text("failure_type")).alias("num_failure_modes"),
            F.sum(F.col("failure_end") - F.col("failure_start")).alias("total_failure_duration"),
            F.avg("usage_duration").alias("avg_operating_duration_till_failure"),
        )
    )


def step_quality(wh: Warehouse, rows: DataFrame | None = None) -> DataFrame:
    """Per (order, batch): units entering the step and units approved and scrapped."""
    return (
        (wh.rows("fact_quality_event") if rows is None else rows)
        .groupBy(SCENARIO, "work_order_id", "batch_id")
        .agg(
            F.max("initial_quantity").alias("step_input_quantity"),
            F.sum("units_approved").alias("units_approved"),
            F.sum("units_scrapped").alias("units_scrapped"),
        )
    )


STEP_COLUMNS = [
    "work_order_id",
    "machine_id",
    "process_route_id",
    "process_id",
    "step_number",
    "batch_id",
    "process_start",
    "process_end",
    "cycle_duration",
    "ideal_cycle_time",
    "actual_cycle_time",
    "cycle_time_difference",
    "event_status",
    "num_failures",
    "total_failure_duration",
    "num_failure_modes",
    "avg_operating_duration_till_failure",
    "step_input_quantity",
    "units_approved",
    "units_scrapped",
    "step_yield_rate",
    SCENARIO,
]


def production_step_execution(wh: Warehouse) -> DataFrame:
    """One row per distinct production row, with its failures and inspected yield.

    ``cycle_duration`` (end - start) includes repairs; ``cycle_time_difference``
    (actual - ideal) does not. The failure columns are 0 for a step that
    never failed; the quantity columns are NULL for an uninspected step.

    All three fact tables are laid out by order once (``rows_by_order``);
    each order's step failures and inspections are folded into one small map
    per order (keyed by route step and machine, and by batch), so both joins
    are on the order key alone and run on the existing layout without
    shuffling the steps again. A map holds one entry per step of the order.
    """
    fail_cols = ["num_failures", "total_failure_duration", "num_failure_modes", "avg_operating_duration_till_failure"]
    qty_cols = ["step_input_quantity", "units_approved", "units_scrapped"]
    order = [SCENARIO, "work_order_id"]
    fails = (
        step_failures(wh, rows_by_order(wh, "fact_downtime_event"))
        .where(F.col("process_route_id").isNotNull() & F.col("machine_id").isNotNull())
        .groupBy(*order)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(F.struct("process_route_id", "machine_id"), F.struct(*fail_cols)))
            ).alias("_fails")
        )
    )
    inspected = (
        step_quality(wh, rows_by_order(wh, "fact_quality_event"))
        .where(F.col("batch_id").isNotNull())
        .groupBy(*order)
        .agg(F.map_from_entries(F.collect_list(F.struct("batch_id", F.struct(*qty_cols)))).alias("_quality"))
    )
    step_key = F.struct("process_route_id", "machine_id")
    fail = F.when(
        F.col("process_route_id").isNotNull() & F.col("machine_id").isNotNull(), F.try_element_at("_fails", step_key)
    )
    quality = F.when(F.col("batch_id").isNotNull(), F.try_element_at("_quality", F.col("batch_id")))
    steps = (
        rows_by_order(wh, "fact_production_event")
        .join(fails, order, "left")
        .join(inspected, order, "left")
        .withColumn("_f", fail)
        .withColumn("_q", quality)
        .select(
            "*",
            *[F.col(f"_f.{c}").alias(c) for c in fail_cols],
            *[F.col(f"_q.{c}").alias(c) for c in qty_cols],
        )
        .withColumn("cycle_duration", F.col("process_end") - F.col("process_start"))
        .withColumn("cycle_time_difference", F.col("actual_cycle_time") - F.col("ideal_cycle_time"))
        .withColumn("step_yield_rate", positive_ratio("units_approved", "step_input_quantity"))
    )
    for c in fail_cols:
        steps = steps.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(steps.schema[c].dataType)))
    return steps.select(*STEP_COLUMNS)


# ------------------------------------------------------------------- machines


def machines(wh: Warehouse) -> DataFrame:
    """One row per machine with its latest type and ideal cycle time."""
    return wh.dim("dim_machine").select("machine_id", "machine_type", "ideal_cycle_time", SCENARIO)


def machine_production(wh: Warehouse) -> DataFrame:
    """Per machine with production: events, distinct orders, busy time, cycle variance, own horizon."""
    return (
        wh.rows("fact_production_event")
        .groupBy(*MACHINE_KEY)
        .agg(
            F.count("*").alias("num_production_events"),
            F.count_distinct("work_order_id").alias("num_work_orders_processed"),
            F.sum(F.col("process_end") - F.col("process_start")).alias("total_processing_time"),
            F.avg(F.col("actual_cycle_time") - F.col("ideal_cycle_time")).alias("avg_cycle_time_difference"),
            F.max("process_end").alias("simulation_horizon_time"),
        )
        .withColumn("utilization_pct", ratio("total_processing_time", "simulation_horizon_time"))
    )


def machine_quality(wh: Warehouse) -> DataFrame:
    """Per machine with inspections: batches, unit totals and means, and step yield."""
    return (
        wh.rows("fact_quality_event")
        .groupBy(*MACHINE_KEY)
        .agg(
            F.count_distinct("batch_id").alias("num_batches_completed"),
            F.sum("initial_quantity").alias("total_units_input"),
            F.avg("initial_quantity").alias("avg_input_quantity"),
            F.sum("units_approved").alias("total_units_approved"),
            F.sum("units_scrapped").alias("total_units_scrapped"),
            F.avg("units_approved").alias("avg_num_approved_units"),
            F.avg("units_scrapped").alias("avg_num_scrapped_units"),
        )
        .withColumn("machine_yield_rate", ratio("total_units_approved", "total_units_input"))
    )


def machine_failures(wh: Warehouse) -> DataFrame:
    """Per machine that failed: failures, distinct normalized failure modes, mean run time, repair time."""
    return (
        wh.rows("fact_downtime_event")
        .groupBy(*MACHINE_KEY)
        .agg(
            F.count("*").alias("num_failures"),
            F.count_distinct(normalized_text("failure_type")).alias("num_failure_modes"),
            F.avg("usage_duration").alias("avg_operating_duration_till_failure"),
            F.sum(F.col("failure_end") - F.col("failure_start")).alias("total_downtime"),
        )
    )


def machine_interrupted_time(wh: Warehouse) -> DataFrame:
    """Per machine: time sums over failure-interrupted steps, the inputs of the interrupted-time MTBF.

    Each failure is matched to its step (same order, machine, process and
    route step) when the step's status reads 'interrupted'; distinct
    (process_start, process_end, failure_start, failure_end) combinations are
    summed per machine. A step with n failures enters ``total_process_f`` n
    times, which inflates the derived MTBF; that definition is kept.
    """
    order = [SCENARIO, "work_order_id"]
    step_key = ["machine_id", "process_id", "process_route_id"]
    # Both facts are laid out by order once; each order's failure times are
    # folded into one map keyed by (machine, process, route step), so the
    # match is a join on the order key that reuses the layout.
    steps = (
        rows_by_order(wh, "fact_production_event")
        .where(normalized_text("event_status") == "interrupted")
        .select(*order, *step_key, "process_start", "process_end")
    )
    fails = (
        rows_by_order(wh, "fact_downtime_event")
        .where(F.col("machine_id").isNotNull() & F.col("process_id").isNotNull() & F.col("process_route_id").isNotNull())
        .groupBy(*order, *step_key)
        .agg(F.collect_list(F.struct("failure_start", "failure_end")).alias("_times"))
        .groupBy(*order)
        .agg(F.map_from_entries(F.collect_list(F.struct(F.struct(*step_key), "_times"))).alias("_fails"))
    )
    matched = F.when(
        F.col("machine_id").isNotNull() & F.col("process_id").isNotNull() & F.col("process_route_id").isNotNull(),
        F.try_element_at("_fails", F.struct(*step_key)),
    )
    return (
        steps.join(fails, order)
        .select(SCENARIO, "machine_id", "process_start", "process_end", F.explode(matched).alias("_t"))
        .select(SCENARIO, "machine_id", "process_start", "process_end", "_t.failure_start", "_t.failure_end")
        .distinct()
        .groupBy(*MACHINE_KEY)
        .agg(
            F.sum(F.col("process_end") - F.col("process_start")).alias("total_process_f"),
            F.sum(F.col("process_end") - F.col("failure_end")).alias("total_final_stretch_f"),
            F.sum(F.col("failure_end") - F.col("failure_start")).alias("total_downtime_f"),
        )
    )


def machine_route_positions(wh: Warehouse) -> DataFrame:
    """Per machine: distinct route steps requiring its exact machine type; 0 when none."""
    per_type = (
        wh.rows("dim_process_route")
        .groupBy(SCENARIO, "machine_type")
        .agg(F.count_distinct("process_route_id").alias("num_assigned_process_positions"))
    )
    return (
        machines(wh)
        .join(per_type, [SCENARIO, "machine_type"], "left")
        .select(
            SCENARIO,
            "machine_id",
            "machine_type",
            F.coalesce("num_assigned_process_positions", F.lit(0).cast("bigint")).alias(
                "num_assigned_process_positions"
            ),
        )
    )


def machine_utilization_pct(wh: Warehouse) -> DataFrame:
    """Per machine, idle ones included: processing time, own horizon and utilization (0-1).

    Utilization is busy time over the machine's own last end time, and repair
    time inside a step counts as busy. Idle machines get zero counts and
    NULL sums.
    """
    prod = machine_production(wh).drop("avg_cycle_time_difference")
    return (
        machines(wh)
        .join(prod, MACHINE_KEY, "left")
        .select(
            "machine_id",
            "machine_type",
            F.coalesce("num_production_events", F.lit(0).cast("bigint")).alias("num_production_events"),
            F.coalesce("num_work_orders_processed", F.lit(0).cast("bigint")).alias("num_work_orders_processed"),
            "total_processing_time",
            "simulation_horizon_time",
            "utilization_pct",
            SCENARIO,
        )
    )


def machine_yield_report(wh: Warehouse) -> DataFrame:
    """Per machine: batches inspected, units in, approved and scrapped, their means and step yield."""
    qual = machine_quality(wh)
    return (
        machines(wh)
        .select(*MACHINE_KEY)
        .join(qual, MACHINE_KEY, "left")
        .select(
            "machine_id",
            F.coalesce("num_batches_completed", F.lit(0).cast("bigint")).alias("num_batches_completed"),
            "total_units_input",
            "total_units_approved",
            "total_units_scrapped",
            "avg_input_quantity",
            "avg_num_approved_units",
            "avg_num_scrapped_units",
            "machine_yield_rate",
            SCENARIO,
        )
    )


def machine_failure_summary(wh: Warehouse) -> DataFrame:
    """Per machine, idle ones included: failures, modes, mean run time before failure, repair time."""
    return (
        machines(wh)
        .select(*MACHINE_KEY)
        .join(machine_failures(wh), MACHINE_KEY, "left")
        .select(
            SCENARIO,
            "machine_id",
            "num_failures",
            "num_failure_modes",
            "avg_operating_duration_till_failure",
            "total_downtime",
        )
    )


MACHINE_UTILIZATION_COLUMNS = [
    "machine_id",
    "machine_type",
    "ideal_cycle_time",
    "num_assigned_process_positions",
    "num_failures",
    "num_failure_modes",
    "avg_operating_duration_till_failure",
    "total_downtime",
    "num_production_events",
    "num_work_orders_processed",
    "total_processing_time",
    "avg_cycle_time_difference",
    "simulation_horizon_time",
    "utilization_pct",
    "num_batches_completed",
    "total_units_input",
    "avg_input_quantity",
    "total_units_approved",
    "total_units_scrapped",
    "avg_num_approved_units",
    "avg_num_scrapped_units",
    "machine_yield_rate",
    "total_process_f",
    "total_final_stretch_f",
    "total_downtime_f",
    SCENARIO,
]


def machine_utilization(wh: Warehouse) -> DataFrame:
    """One row per machine, idle ones included: route positions, failures, production, quality
    and interrupted-time sums. Failure columns stay NULL for a machine that never failed."""
    positions = machine_route_positions(wh).drop("machine_type")
    return (
        machines(wh)
        .join(positions, MACHINE_KEY, "left")
        .join(machine_failures(wh), MACHINE_KEY, "left")
        .join(machine_production(wh), MACHINE_KEY, "left")
        .join(machine_quality(wh), MACHINE_KEY, "left")
        .join(machine_interrupted_time(wh), MACHINE_KEY, "left")
        .select(*MACHINE_UTILIZATION_COLUMNS)
    )


# ------------------------------------------------------------------- calendar


def event_instants(wh: Warehouse) -> DataFrame:
    """(scenario_id, sim_time) for every step start and end, failure start and end and inspection."""
    prod = wh.table("fact_production_event")
    down = wh.table("fact_downtime_event")
    qual = wh.table("fact_quality_event")
    parts = [
        prod.select(SCENARIO, F.col("process_start").alias("sim_time")),
        prod.select(SCENARIO, F.col("process_end").alias("sim_time")),
        down.select(SCENARIO, F.col("failure_start").alias("sim_time")),
        down.select(SCENARIO, F.col("failure_end").alias("sim_time")),
        qual.select(SCENARIO, F.col("event_time").alias("sim_time")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("sim_time").isNotNull())


def time_calendar(wh: Warehouse) -> DataFrame:
    """Distinct simulation instants per scenario with hour and day buckets; gaps are not filled."""
    return (
        event_instants(wh)
        .distinct()
        .select(
            "sim_time",
            (F.col("sim_time") / SECONDS_PER_HOUR).alias("sim_hour"),
            (F.col("sim_time") / SECONDS_PER_DAY).alias("sim_day"),
            F.floor(F.col("sim_time") / SECONDS_PER_HOUR).cast("bigint").alias("sim_hour_floor"),
            F.floor(F.col("sim_time") / SECONDS_PER_DAY).cast("bigint").alias("sim_day_floor"),
            SCENARIO,
        )
    )


def last_day_index(wh: Warehouse) -> DataFrame:
    """Per scenario: the largest zero-based day index over calendar instants.

    The maximum of floor(t / 86400) is floor of the maximum, so this reads
    per-table maxima and never materializes the distinct calendar.
    """
    prod = wh.table("fact_production_event").groupBy(SCENARIO).agg(
        F.greatest(F.max("process_start"), F.max("process_end")).alias("_t")
    )
    down = wh.table("fact_downtime_event").groupBy(SCENARIO).agg(
        F.greatest(F.max("failure_start"), F.max("failure_end")).alias("_t")
    )
    qual = wh.table("fact_quality_event").groupBy(SCENARIO).agg(F.max("event_time").alias("_t"))
    return (
        prod.unionByName(down)
        .unionByName(qual)
        .groupBy(SCENARIO)
        .agg(F.floor(F.max("_t") / SECONDS_PER_DAY).cast("bigint").alias("total_days"))
    )


# ------------------------------------------------------------------ KPI views


def kpi_cycle_time_performance(steps: DataFrame) -> DataFrame:
    """Per executed step: ideal time, observed duration (with repairs) and cycle variance (without)."""
    return steps.select(
        "work_order_id",
        "machine_id",
        "process_id",
        "process_route_id",
        "ideal_cycle_time",
        "cycle_duration",
        "cycle_time_difference",
        SCENARIO,
    )


def kpi_cycle_time_from_events(wh: Warehouse) -> DataFrame:
    """The cycle-time view computed from production rows alone (no failure or quality joins)."""
    return wh.rows("fact_production_event").select(
        "work_order_id",
        "machine_id",
        "process_id",
        "process_route_id",
        "ideal_cycle_time",
        (F.col("process_end") - F.col("process_start")).alias("cycle_duration"),
        (F.col("actual_cycle_time") - F.col("ideal_cycle_time")).alias("cycle_time_difference"),
        SCENARIO,
    )


def kpi_work_order_lead_time(orders: DataFrame) -> DataFrame:
    """Per order: lead time in seconds and days, planned dates and completion date."""
    lead = F.col("work_order_end_time") - F.col("work_order_start_time")
    return orders.select(
        "work_order_id",
        "product_id",
        "product_family",
        "priority",
        lead.alias("lead_time_seconds"),
        (lead / SECONDS_PER_DAY).alias("lead_time_days"),
        "start_date",
        "due_date",
        sim_date("work_order_end_time").alias("completion_date"),
        SCENARIO,
    )


def on_time_flag() -> F.Column:
    """1 when the order's end date is on or before its due date, else 0 (NULL end counts as late)."""
    return (
        F.when(sim_date("work_order_end_time") <= F.col("due_date"), F.lit(1)).otherwise(F.lit(0)).cast("int")
    )


def kpi_work_order_ontime_delivery(orders: DataFrame) -> DataFrame:
    """Per order: actual start and end dates and the 0/1 on-time flag."""
    return orders.select(
        "work_order_id",
        "product_family",
        "due_date",
        "work_order_start_time",
        sim_date("work_order_start_time").alias("actual_start_date"),
        "work_order_end_time",
        sim_date("work_order_end_time").alias("actual_end_date"),
        on_time_flag().alias("on_time_flag"),
        SCENARIO,
    )


def kpi_throughput_machine(steps: DataFrame) -> DataFrame:
    """Per executed step: machine, route step, batch and its units."""
    return steps.select(
        SCENARIO,
        "machine_id",
        "process_route_id",
        "batch_id",
        "step_input_quantity",
        "units_approved",
        "units_scrapped",
    )


def kpi_throughput_daily(lifecycle: DataFrame) -> DataFrame:
    """Per finished order: completion date, lead time, approved and planned units."""
    return lifecycle.where(F.col("work_order_end_time").isNotNull()).select(
        SCENARIO,
        "work_order_id",
        sim_date("work_order_end_time").alias("completion_date"),
        "work_order_lead_time",
        "units_approved",
        "planned_quantity",
    )


def kpi_throughput_product(lifecycle: DataFrame) -> DataFrame:
    """Per finished order, without its id: family, completion date, units and yield; equal rows are kept."""
    return lifecycle.where(F.col("work_order_end_time").isNotNull()).select(
        SCENARIO,
        "product_family",
        sim_date("work_order_end_time").alias("completion_date"),
        "units_approved",
        "planned_quantity",
        "effective_yield_rate",
    )
