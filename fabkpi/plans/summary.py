"""The scenario summary: one row of headline KPIs per scenario, and comparisons of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabkpi.functions.columns import SECONDS_PER_DAY, ratio, sim_date
from fabkpi.functions.quantiles import exact_percentiles
from fabkpi.plans import views as V
from fabkpi.sources.tables import SCENARIO, Warehouse, latest_per_key

SUMMARY_COLUMNS = [
    SCENARIO,
    "scenario_name",
    "total_days",
    "total_work_orders",
    "avg_waiting_time",
    "avg_processing_time",
    "on_time_delivery_rate",
    "median_lead_time_days",
    "p90_lead_time_days",
    "avg_utilization_pct",
    "total_failures",
    "avg_plant_yield",
    "avg_flow_efficiency",
    "avg_daily_throughput",
]
METRIC_COLUMNS = SUMMARY_COLUMNS[2:]


def scenario_names(wh: Warehouse) -> DataFrame:
    """One row per scenario of dim_scenario, named by its latest row."""
    return latest_per_key(
        wh.table("dim_scenario").where(F.col(SCENARIO).isNotNull()),
        [SCENARIO],
        [F.col("created_at").desc_nulls_last(), F.col("scenario_name").asc_nulls_last()],
    ).select(SCENARIO, "scenario_name")


def order_kpis(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Order-level KPIs per group of ``keys`` in one pass over ``views.order_facts`` rows."""
    lead = F.col("work_order_lead_time")
    finished = F.col("work_order_end_time").isNotNull()
    return orders.groupBy(*keys).agg(
        F.count("*").alias("total_work_orders"),
        F.avg(lead - F.col("total_ideal_cycle_time")).alias("avg_waiting_time"),
        F.avg("total_ideal_cycle_time").alias("avg_processing_time"),
        ratio(F.sum(V.on_time_flag()), F.count("*")).alias("on_time_delivery_rate"),
        F.avg(ratio("total_ideal_cycle_time", lead)).alias("avg_flow_efficiency"),
        ratio(
            F.count(F.when(finished, F.lit(1))),
            F.count_distinct(sim_date("work_order_end_time")),
        ).alias("avg_daily_throughput"),
    )


def lead_time_quantiles(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median and 90th percentile of lead time in days per group of ``keys``."""
    days = orders.select(*keys, (F.col("work_order_lead_time") / SECONDS_PER_DAY).alias("d"))
    probs = {"median_lead_time_days": 0.5, "p90_lead_time_days": 0.9}
    return exact_percentiles(days, keys, "d", probs)


def machine_kpis(wh: Warehouse) -> DataFrame:
    """Unweighted means of machine utilization and machine yield per scenario."""
    util = V.machine_production(wh).select(*V.MACHINE_KEY, "utilization_pct")
    qual = V.machine_quality(wh).select(*V.MACHINE_KEY, "machine_yield_rate")
    return (
        V.machines(wh)
        .select(*V.MACHINE_KEY)
        .join(util, V.MACHINE_KEY, "left")
        .join(qual, V.MACHINE_KEY, "left")
        .groupBy(SCENARIO)
        .agg(
            F.avg("utilization_pct").alias("avg_utilization_pct"),
            F.avg("machine_yield_rate").alias("avg_plant_yield"),
        )
    )


def failure_totals(wh: Warehouse) -> DataFrame:
    return wh.rows("fact_downtime_event").groupBy(SCENARIO).agg(F.count("*").alias("total_failures"))


def scenario_comparison(wh: Warehouse) -> DataFrame:
    """One summary row per scenario of dim_scenario.

    Order KPIs come from the winning order rows, machine KPIs are unweighted
    means over machines, and ``total_days`` is the last zero-based day index
    of any event instant. A scenario with no orders gets 0 orders and NULL
    KPIs; every division by zero gives NULL.
    """
    orders = V.order_facts(wh)
    return (
        scenario_names(wh)
        .join(V.last_day_index(wh), SCENARIO, "left")
        .join(order_kpis(orders, [SCENARIO]), SCENARIO, "left")
        .join(lead_time_quantiles(orders, [SCENARIO]), SCENARIO, "left")
        .join(machine_kpis(wh), SCENARIO, "left")
        .join(failure_totals(wh), SCENARIO, "left")
        .withColumn("total_work_orders", F.coalesce("total_work_orders", F.lit(0).cast("bigint")))
        .select(*SUMMARY_COLUMNS)
        .orderBy(SCENARIO)
    )


def scenario_kpis(wh: Warehouse, scenario_id: str) -> DataFrame:
    """The summary row of one scenario, computed from that scenario's rows alone."""
    return scenario_comparison(wh.only(scenario_id))


def busiest_scenario(wh: Warehouse) -> DataFrame:
    """The scenario with the most production rows (ties: smallest id), as a one-row frame."""
    counts = wh.table("fact_production_event").groupBy(SCENARIO).count()
    return counts.orderBy(F.col("count").desc(), F.col(SCENARIO).asc()).limit(1).select(SCENARIO)


LOOKUP_COLUMNS = [
    SCENARIO,
    "scenario_name",
    "total_days",
    "total_work_orders",
    "on_time_delivery_rate",
    "median_lead_time_days",
    "avg_utilization_pct",
    "total_failures",
    "avg_daily_throughput",
]


def scenario_summary_lookup(stored: DataFrame, scenario_id: str) -> DataFrame:
    """One scenario's row of a stored summary (exact id match), or no rows."""
    return stored.where(F.col(SCENARIO) == F.lit(scenario_id)).select(*LOOKUP_COLUMNS)


def summary_long(summary: DataFrame) -> DataFrame:
    """The summary's numeric metrics as (scenario_id, metric, value) rows."""
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                for m in METRIC_COLUMNS
            ]
        )
    ).alias("_m")
    return summary.select(SCENARIO, stack).select(SCENARIO, "_m.metric", "_m.value")


def scenario_delta_vs_baseline(summary: DataFrame, baseline: str) -> DataFrame:
    """Every numeric summary metric of every scenario beside the baseline scenario's value.

    One row per (scenario, metric) with value, baseline_value, delta and
    ratio; no rows when the baseline is missing.
    """
    long = summary_long(summary)
    base = long.where(F.col(SCENARIO) == F.lit(baseline)).select(
        "metric", F.col("value").alias("baseline_value")
    )
    return (
        long.join(base, "metric")
        .select(
            SCENARIO,
            "metric",
            "value",
            "baseline_value",
            (F.col("value") - F.col("baseline_value")).alias("delta"),
            ratio("value", "baseline_value").alias("ratio"),
        )
        .orderBy(SCENARIO, "metric")
    )


def scenario_sensitivity(summary: DataFrame, wh: Warehouse) -> DataFrame:
    """How each summary metric moves with the WIP limit across capped scenarios.

    Per metric: the least-squares slope of the metric against the scenario's
    wip_limit (change per one unit of limit), its intercept, the
    coefficient of determination r2 and the number of scenarios used.
    Scenarios without a cap (wip_limit 0) and NULL metric values are left
    out; slope and intercept are NULL when fewer than two distinct limits
    remain. Works on the summary (one row per scenario), so it is small
    however large the runs are.
    """
    limits = wh.dim("dim_scenario").where(F.col("wip_limit") > 0).select(SCENARIO, "wip_limit")
    pairs = summary_long(summary).where(F.col("value").isNotNull()).join(limits, SCENARIO)
    return (
        pairs.groupBy("metric")
        .agg(
            F.count("*").alias("num_scenarios"),
            F.regr_slope("value", "wip_limit").alias("slope_per_wip_unit"),
            F.regr_intercept("value", "wip_limit").alias("intercept"),
            F.regr_r2("value", "wip_limit").alias("r2"),
        )
        .orderBy("metric")
    )
