"""Scenario reports over the base and KPI views.

Each report covers every scenario and carries ``scenario_id``; the order
stated in its docstring applies within a scenario (rows are sorted by
scenario first). Arrival, completion and order-start reports pool all
scenarios, as the source's versions do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.functions.columns import positive_ratio, ratio, sim_date
from fabkpi.plans import views as V
from fabkpi.sources.tables import SCENARIO, Warehouse

# Rate multipliers: seconds per day, week, 365/12-day month and 90-day quarter.
RATE_PERIODS = {"day": 86400, "week": 604800, "month": 2628000, "quarter": 7776000}


def _rates(count_col: F.Column, horizon_col: F.Column, prefix: str) -> list[F.Column]:
    per_second = F.try_divide(count_col.cast("double"), horizon_col.cast("double"))
    return [per_second.alias(f"{prefix}_per_second")] + [
        (per_second * F.lit(float(s))).alias(f"{prefix}_per_{name}") for name, s in RATE_PERIODS.items()
    ]


def arrival_rate(orders: DataFrame, by_scenario: bool = False) -> DataFrame:
    """Arrivals per second (count / latest release time), day, week, month and quarter.

    Pooled over all scenarios, as the source reports it; ``by_scenario``
    gives one row per scenario instead.
    """
    keys = [SCENARIO] if by_scenario else []
    agg = orders.groupBy(*keys).agg(F.count("*").alias("n"), F.max("work_order_start_time").alias("t"))
    out = agg.select(*keys, *_rates(F.col("n"), F.col("t"), "arrivals"))
    return out.orderBy(*keys) if keys else out


def completion_rate(orders: DataFrame, by_scenario: bool = False) -> DataFrame:
    """Finished orders per second (count / latest end time), day, week, month and quarter.

    Pooled over all scenarios unless ``by_scenario`` is set.
    """
    keys = [SCENARIO] if by_scenario else []
    agg = (
        orders.where(F.col("work_order_end_time").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.max("work_order_end_time").alias("t"))
    )
    out = agg.select(*keys, *_rates(F.col("n"), F.col("t"), "completions"))
    return out.orderBy(*keys) if keys else out


def order_starts_by_day(orders: DataFrame, by_scenario: bool = False) -> DataFrame:
    """Number of orders per planned start date (NULL is a date of its own).

    Pooled over all scenarios unless ``by_scenario`` is set.
    """
    keys = [SCENARIO] if by_scenario else []
    return (
        orders.groupBy(*keys, "start_date")
        .agg(F.count("*").alias("work_order_count"))
        .orderBy(*keys, F.col("start_date").asc_nulls_last())
    )


def machine_cycle_time(cycle: DataFrame) -> DataFrame:
    """Mean observed step duration per (machine, ideal cycle time); by machine."""
    return (
        cycle.groupBy(SCENARIO, "machine_id", "ideal_cycle_time")
        .agg(F.avg("cycle_duration").alias("avg_machine_cycle_time"))
        .orderBy(SCENARIO, F.col("machine_id").asc_nulls_last(), F.col("ideal_cycle_time").asc_nulls_last())
    )


def family_on_time_rate(ontime: DataFrame) -> DataFrame:
    """Share of orders finished on or before the due date per family; lowest first."""
    return (
        ontime.groupBy(SCENARIO, "product_family")
        .agg(ratio(F.sum("on_time_flag"), F.count("*")).alias("on_time_delivery_rate"))
        .orderBy(SCENARIO, F.col("on_time_delivery_rate").asc_nulls_last(), F.col("product_family").asc_nulls_last())
    )


def daily_throughput(daily: DataFrame) -> DataFrame:
    """Per completion date: orders finished, units produced and planned, and yield; by date."""
    return (
        daily.groupBy(SCENARIO, "completion_date")
        .agg(
            F.count_distinct("work_order_id").alias("total_work_orders_completed"),
            F.sum("units_approved").alias("total_units_produced"),
            F.sum("planned_quantity").cast("bigint").alias("total_units_planned"),
        )
        .withColumn("effective_yield_rate", ratio("total_units_produced", "total_units_planned"))
        .orderBy(SCENARIO, F.col("completion_date").asc_nulls_last())
    )


def family_throughput(product: DataFrame) -> DataFrame:
    """Per family over finished orders: units produced and planned, and yield; lowest yield first."""
    return (
        product.groupBy(SCENARIO, "product_family")
        .agg(
            F.sum("units_approved").alias("total_units_produced"),
            F.sum("planned_quantity").cast("bigint").alias("total_units_planned"),
        )
        .withColumn("effective_yield_rate", ratio("total_units_produced", "total_units_planned"))
        .orderBy(SCENARIO, F.col("effective_yield_rate").asc_nulls_last(), F.col("product_family").asc_nulls_last())
    )


def machine_throughput(wh: Warehouse) -> DataFrame:
    """Per machine with inspections (NULL machine a group): units in and produced, and step yield;
    most produced first."""
    return (
        wh.rows("fact_quality_event")
        .groupBy(SCENARIO, "machine_id")
        .agg(
            F.sum("initial_quantity").alias("total_quantity_input"),
            F.sum("units_approved").alias("total_units_produced"),
        )
        .withColumn("effective_yield_rate", ratio("total_units_produced", "total_quantity_input"))
        .orderBy(SCENARIO, F.col("total_units_produced").desc_nulls_first(), F.col("machine_id").asc_nulls_last())
    )


def longest_work_orders(lead: DataFrame, k: int = 20) -> DataFrame:
    """The k finished orders with the longest lead time per scenario (ties by order id)."""
    w = Window.partitionBy(SCENARIO).orderBy(F.col("lead_time_days").desc(), F.col("work_order_id").asc())
    return (
        lead.where(F.col("lead_time_days").isNotNull())
        .withColumn("rank_in_scenario", F.row_number().over(w))
        .where(F.col("rank_in_scenario") <= k)
        .select(
            SCENARIO,
            "rank_in_scenario",
            "work_order_id",
            "product_family",
            "priority",
            "lead_time_days",
        )
        .orderBy(SCENARIO, "rank_in_scenario")
    )


def lead_time_by_family_priority(lead: DataFrame) -> DataFrame:
    """Mean lead time in days and order count per (family, priority); longest first."""
    return (
        lead.groupBy(SCENARIO, "product_family", "priority")
        .agg(F.avg("lead_time_days").alias("avg_lead_time_days"), F.count("*").alias("num_work_orders"))
        .orderBy(
            SCENARIO,
            F.col("avg_lead_time_days").desc_nulls_last(),
            F.col("product_family").asc_nulls_last(),
            F.col("priority").asc_nulls_last(),
        )
    )


def lead_time_by_completion_date(lead: DataFrame) -> DataFrame:
    """Mean lead time in days of the orders finished on each date; by date."""
    return (
        lead.where(F.col("completion_date").isNotNull())
        .groupBy(SCENARIO, "completion_date")
        .agg(F.avg("lead_time_days").alias("avg_lead_time_days"))
        .orderBy(SCENARIO, "completion_date")
    )


def mean_time_between_failures(wh: Warehouse) -> DataFrame:
    """Per machine: mean run time before a failure, and the interrupted-time MTBF.

    ``mtbf_interval`` averages ``usage_duration``, which runs only from the
    step's start or last repair, so it is not a true MTBF. ``mtbf_total_time``
    = (P - D - F) / failures over failure-interrupted steps, where a step
    with n failures enters P n times; both are kept as the source defines them.
    """
    fails = V.machine_failures(wh).select(
        *V.MACHINE_KEY, "num_failures", F.col("avg_operating_duration_till_failure").alias("mtbf_interval")
    )
    return (
        V.machines(wh)
        .join(fails, V.MACHINE_KEY, "left")
        .join(V.machine_interrupted_time(wh), V.MACHINE_KEY, "left")
        .select(
            SCENARIO,
            "machine_id",
            "machine_type",
            "num_failures",
            "mtbf_interval",
            ratio(
                F.col("total_process_f") - F.col("total_downtime_f") - F.col("total_final_stretch_f"),
                F.col("num_failures"),
            ).alias("mtbf_total_time"),
        )
    )


def machine_downtime_ratio(wh: Warehouse) -> DataFrame:
    """Repair time over processing time per machine; highest first, never-failed machines last."""
    down = V.machine_failures(wh).select(*V.MACHINE_KEY, "total_downtime")
    busy = V.machine_production(wh).select(*V.MACHINE_KEY, "total_processing_time")
    return (
        V.machines(wh)
        .select(*V.MACHINE_KEY)
        .join(down, V.MACHINE_KEY, "left")
        .join(busy, V.MACHINE_KEY, "left")
        .select(
            SCENARIO,
            "machine_id",
            "total_downtime",
            "total_processing_time",
            ratio("total_downtime", "total_processing_time").alias("downtime_ratio"),
        )
        .orderBy(SCENARIO, F.col("downtime_ratio").desc_nulls_last(), "machine_id")
    )


def flow_efficiency(lifecycle: DataFrame) -> DataFrame:
    """Per order: ideal route time over lead time, lowest first, NULL last; not capped at one."""
    return lifecycle.select(
        SCENARIO,
        "work_order_id",
        "work_order_lead_time",
        "total_ideal_cycle_time",
        ratio("total_ideal_cycle_time", "work_order_lead_time").alias("flow_efficiency"),
    ).orderBy(SCENARIO, F.col("flow_efficiency").asc_nulls_last(), "work_order_id")


def machine_capacity_efficiency(wh: Warehouse) -> DataFrame:
    """Utilization and approved units per machine; highest utilization first, idle machines last."""
    util = V.machine_production(wh).select(*V.MACHINE_KEY, "utilization_pct")
    approved = V.machine_quality(wh).select(*V.MACHINE_KEY, "total_units_approved")
    return (
        V.machines(wh)
        .select(*V.MACHINE_KEY)
        .join(util, V.MACHINE_KEY, "left")
        .join(approved, V.MACHINE_KEY, "left")
        .select(SCENARIO, "machine_id", "utilization_pct", "total_units_approved")
        .orderBy(SCENARIO, F.col("utilization_pct").desc_nulls_last(), "machine_id")
    )


def machine_type_capacity_efficiency(util: DataFrame) -> DataFrame:
    """Mean, maximum and minimum utilization per machine type; highest mean first, all-idle types first."""
    return (
        util.groupBy(SCENARIO, "machine_type")
        .agg(
            F.avg("utilization_pct").alias("avg"),
            F.max("utilization_pct").alias("max"),
            F.min("utilization_pct").alias("min"),
        )
        .orderBy(SCENARIO, F.col("avg").desc_nulls_first(), F.col("machine_type").asc_nulls_last())
    )


def bottleneck_machines(wh: Warehouse, threshold: float = 0.85) -> DataFrame:
    """Machines whose utilization is strictly above ``threshold``, with cycle variance and downtime;
    highest utilization first."""
    prod = V.machine_production(wh).where(F.col("utilization_pct") > F.lit(threshold))
    down = V.machine_failures(wh).select(*V.MACHINE_KEY, "total_downtime")
    return (
        V.machines(wh)
        .join(prod, V.MACHINE_KEY)
        .join(down, V.MACHINE_KEY, "left")
        .select(
            SCENARIO,
            "machine_id",
            "machine_type",
            "utilization_pct",
            "avg_cycle_time_difference",
            "total_downtime",
        )
        .orderBy(SCENARIO, F.col("utilization_pct").desc_nulls_last(), "machine_id")
    )


def lead_time_percentiles_by_family(lead: DataFrame) -> DataFrame:
    """Exact median, 90th and 99th percentile lead time in days per (scenario, family)."""
    from fabkpi.functions.quantiles import exact_percentiles

    return exact_percentiles(
        lead,
        [SCENARIO, "product_family"],
        "lead_time_days",
        {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99},
        count_name="num_orders",
    ).orderBy(SCENARIO, F.col("product_family").asc_nulls_last())


def scrap_by_route_step(wh: Warehouse) -> DataFrame:
    """Units scrapped and scrap rate by product family and route step position."""
    orders = wh.orders().select(SCENARIO, "work_order_id", "product_id")
    family = wh.dim("dim_product").select(SCENARIO, "product_id", "product_family")
    return (
        wh.rows("fact_quality_event")
        .join(orders, [SCENARIO, "work_order_id"], "left")
        .join(family, [SCENARIO, "product_id"], "left")
        .groupBy(SCENARIO, "product_family", "step_number")
        .agg(
            F.count("*").alias("inspections"),
            F.sum("initial_quantity").alias("units_input"),
            F.sum("units_scrapped").alias("units_scrapped"),
        )
        .withColumn("scrap_rate", positive_ratio("units_scrapped", "units_input"))
        .orderBy(SCENARIO, F.col("product_family").asc_nulls_last(), F.col("step_number").asc_nulls_last())
    )


def machine_oee(wh: Warehouse) -> DataFrame:
    """Overall equipment effectiveness per machine and simulation day.

    Steps (distinct production rows with a machine and an end time) count on
    the day they end. ``availability`` is the share of loaded time (step
    start to end) not spent on repairs; ``performance`` is ideal over
    actual cycle time, over steps that have both; ``quality`` is approved
    over input units, over inspected steps; ``oee`` is their product. Each
    ratio is NULL when its divisor is not positive. One aggregation keyed by
    (scenario, machine, day), combined map-side, so a busy machine never
    gathers its steps in one task.
    """
    steps = V.production_step_execution(wh).where(
        F.col("machine_id").isNotNull() & F.col("process_end").isNotNull()
    )
    timed = F.col("ideal_cycle_time").isNotNull() & F.col("actual_cycle_time").isNotNull()
    inspected = F.col("units_approved").isNotNull() & F.col("step_input_quantity").isNotNull()
    daily = steps.groupBy(SCENARIO, "machine_id", sim_date("process_end").alias("sim_date")).agg(
        F.count("*").alias("num_steps"),
        F.sum("cycle_duration").alias("loaded_seconds"),
        F.sum("total_failure_duration").cast("double").alias("repair_seconds"),
        F.sum(F.when(timed, F.col("ideal_cycle_time"))).alias("_ideal"),
        F.sum(F.when(timed, F.col("actual_cycle_time"))).alias("_actual"),
        F.sum(F.when(inspected, F.col("units_approved"))).alias("_approved"),
        F.sum(F.when(inspected, F.col("step_input_quantity"))).alias("_input"),
    )
    types = wh.dim("dim_machine").select(SCENARIO, "machine_id", "machine_type")
    availability = positive_ratio(F.col("loaded_seconds") - F.col("repair_seconds"), "loaded_seconds")
    performance = positive_ratio("_ideal", "_actual")
    quality = positive_ratio("_approved", "_input")
    return (
        daily.join(types, [SCENARIO, "machine_id"], "left")
        .withColumn("availability", availability)
        .withColumn("performance", performance)
        .withColumn("quality", quality)
        .select(
            SCENARIO,
            "machine_id",
            "machine_type",
            "sim_date",
            "num_steps",
            "loaded_seconds",
            "repair_seconds",
            "availability",
            "performance",
            "quality",
            (F.col("availability") * F.col("performance") * F.col("quality")).alias("oee"),
        )
    )
