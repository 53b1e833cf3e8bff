"""How well machines and machine types perform: capacity, effectiveness per shift, quality limits and bottlenecks."""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.functions.columns import SECONDS_PER_DAY, ratio, sim_date
from fabkpi.functions.running import max_before, running_sum
from fabkpi.plans import views as V
from fabkpi.sources.tables import SCENARIO, Warehouse, latest_per_key

SECONDS_PER_SHIFT = 8 * 3600
SHIFTS_PER_DAY = SECONDS_PER_DAY // SECONDS_PER_SHIFT
MACHINE = [SCENARIO, "machine_id"]
#: What ties a failure to the step that it interrupted.
STEP = [SCENARIO, "work_order_id", "process_route_id", "machine_id"]
_SPANS = "array<struct<begin:double,end:double>>"


def timed_steps(rows: DataFrame) -> DataFrame:
    """Production rows on a known machine that end after they start."""
    return rows.where(F.col("machine_id").isNotNull() & (F.col("process_start") < F.col("process_end")))


def capacity_vs_demand(wh: Warehouse) -> DataFrame:
    """Per machine type, the orders a day it could sustain against those that arrive.

    An order needs every route step of its product's processes. Orders are counted per product
    before they meet the route, so the joins see only dimension-sized tables. ``is_ceiling`` marks
    the type with the scenario's lowest capacity.
    """
    newest = [F.col(c).desc_nulls_last() for c in ("created_at", "work_order_start_time", "product_id")]
    orders = latest_per_key(wh.table("fact_work_order"), [SCENARIO, "work_order_id"], newest)
    per_product = orders.groupBy(SCENARIO, "product_id").agg(
        F.count("*").alias("orders"), F.max("work_order_start_time").alias("last_release")
    )
    needed = (
        per_product.join(wh.dim("dim_process").select(SCENARIO, "process_id", "product_id"), [SCENARIO, "product_id"])
        .join(wh.dim("dim_process_route"), [SCENARIO, "process_id"])
        .select(SCENARIO, "machine_type", F.lit(None).cast("bigint").alias("machine_id"), (F.col("orders") * F.col("step_cycle_time")).alias("work"))
    )
    present = wh.rows("dim_machine").select(SCENARIO, "machine_type", "machine_id", F.lit(0).cast("bigint").alias("work"))
    types = present.unionByName(needed).groupBy(SCENARIO, "machine_type").agg(
        F.count_distinct("machine_id").alias("machines"), F.sum("work").alias("work_seconds")
    )
    demand = per_product.groupBy(SCENARIO).agg(F.sum("orders").alias("orders"), F.max("last_release").alias("last_release"))
    # The product is a whole number, so equal capacities are equal doubles.
    capacity = ratio(F.lit(SECONDS_PER_DAY) * F.col("machines") * F.coalesce("orders", F.lit(0)), "work_seconds")
    lowest = F.min("capacity_per_day").over(Window.partitionBy(SCENARIO))
    return (
        types.join(demand, SCENARIO, "left")
        .withColumn("capacity_per_day", capacity)
        .withColumn("demand_per_day", ratio(F.lit(SECONDS_PER_DAY) * F.col("orders"), "last_release"))
        .select(
            SCENARIO,
            "machine_type",
            "machines",
            "work_seconds",
            "capacity_per_day",
            "demand_per_day",
            ratio("demand_per_day", "capacity_per_day").alias("load"),
            F.coalesce(F.col("capacity_per_day") == lowest, F.lit(False)).alias("is_ceiling"),
        )
    )


def _running_spans() -> Column:
    """The parts of [process_start, process_end) outside ``repairs``, which is sorted and may overlap."""
    start, end = F.col("process_start"), F.col("process_end")

    def span(begin: Column, until: Column) -> Column:
        return F.array(F.struct(begin.alias("begin"), until.alias("end")))

    def after(state: Column, repair: Column) -> Column:
        begin = F.least(repair["begin"], end)
        ran = F.when(begin > state["at"], F.concat(state["spans"], span(state["at"], begin))).otherwise(state["spans"])
        return F.struct(F.greatest(state["at"], repair["end"]).alias("at"), ran.alias("spans"))

    return F.aggregate(
        F.coalesce("repairs", F.array().cast(_SPANS)),
        F.struct(start.alias("at"), F.array().cast(_SPANS).alias("spans")),
        after,
        lambda s: F.when(s["at"] < end, F.concat(s["spans"], span(s["at"], end))).otherwise(s["spans"]),
    )


def machine_oee_by_shift(wh: Warehouse) -> DataFrame:
    """Overall equipment effectiveness per machine and eight-hour shift that one of its steps reaches into.

    A step runs except during its repairs; its ideal time is spread over shifts in proportion to
    its running time. Inspections count in the shift in which they happen. The repairs of one step
    on one machine are gathered into one row; steps have few of them.
    """
    repairs = (
        wh.rows("fact_downtime_event")
        .where("failure_start < failure_end")
        .groupBy(*STEP)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("failure_start").alias("begin"), F.col("failure_end").alias("end")))).alias("repairs"))
    )
    steps = timed_steps(wh.rows("fact_production_event")).join(repairs, STEP, "left").withColumn("spans", _running_spans())
    first = F.floor(F.col("process_start") / SECONDS_PER_SHIFT)
    last = F.ceil(F.col("process_end") / SECONDS_PER_SHIFT) - 1
    split = steps.select(
        *MACHINE,
        F.coalesce("ideal_cycle_time", F.lit(0)).alias("ideal"),
        "spans",
        F.aggregate("spans", F.lit(0.0), lambda n, s: n + s["end"] - s["begin"]).alias("total"),
        F.explode(F.sequence(first, last)).alias("slot"),
    )
    begin, end = F.col("slot") * F.lit(float(SECONDS_PER_SHIFT)), (F.col("slot") + 1) * F.lit(float(SECONDS_PER_SHIFT))
    within = F.aggregate(
        "spans", F.lit(0.0), lambda n, s: n + F.greatest(F.lit(0.0), F.least(s["end"], end) - F.greatest(s["begin"], begin))
    )
    key = [*MACHINE, "slot"]
    ran = split.withColumn("run", within).groupBy(*key).agg(
        F.sum("run").alias("run_seconds"), F.sum(F.coalesce(ratio(F.col("ideal") * F.col("run"), "total"), F.lit(0.0))).alias("ideal_seconds")
    )
    inspected = (
        wh.rows("fact_quality_event")
        .where("event_time is not null and units_approved is not null and initial_quantity is not null")
        .groupBy(*MACHINE, F.floor(F.col("event_time") / SECONDS_PER_SHIFT).alias("slot"))
        .agg(ratio(F.sum("units_approved"), F.sum("initial_quantity")).alias("quality"))
    )
    product = F.col("availability") * F.col("performance") * F.col("quality")
    return (
        ran.join(inspected, key, "left")
        .withColumn("availability", F.col("run_seconds") / SECONDS_PER_SHIFT)
        .withColumn("performance", ratio("ideal_seconds", "run_seconds"))
        .select(
            *MACHINE,
            sim_date(begin).alias("sim_date"),
            (F.pmod("slot", F.lit(SHIFTS_PER_DAY)) + 1).cast("int").alias("shift"),
            "run_seconds",
            "availability",
            "performance",
            "quality",
            F.when(F.col("run_seconds") == 0, F.lit(0.0)).otherwise(product).alias("oee"),
        )
    )


def scrap_control_chart(wh: Warehouse) -> DataFrame:
    """Daily scrap rate of each machine with the limits of an individuals chart.

    The limits lie 2.66 mean moving ranges around the mean rate. A machine's window holds one row a day.
    """
    valid = "event_time is not null and initial_quantity > 0 and units_scrapped between 0 and initial_quantity"
    daily = (
        wh.rows("fact_quality_event")
        .where(valid)
        .groupBy(*MACHINE, sim_date("event_time").alias("sim_date"))
        .agg(ratio(F.sum("units_scrapped"), F.sum("initial_quantity")).alias("scrap_rate"))
    )
    days = Window.partitionBy(*MACHINE)
    before = F.lag("scrap_rate").over(days.orderBy("sim_date"))
    margin = F.lit(2.66) * F.avg("moving").over(days)
    charted = (
        daily.withColumn("moving", F.abs(F.col("scrap_rate") - before))
        .withColumn("center", F.avg("scrap_rate").over(days))
        .withColumn("margin", margin)
        .withColumn("upper_limit", F.col("center") + F.col("margin"))
        .withColumn("lower_limit", F.when(F.col("margin").isNotNull(), F.greatest(F.lit(0.0), F.col("center") - F.col("margin"))))
    )
    # Differences below this are rounding, as where all days have one rate.
    noise = F.lit(1e-9)
    signal = (
        F.when(F.col("scrap_rate") > F.col("upper_limit") + noise, "high")
        .when(F.col("scrap_rate") < F.col("lower_limit") - noise, "low")
        .otherwise("none")
    )
    return charted.select(*MACHINE, "sim_date", "scrap_rate", "center", "lower_limit", "upper_limit", signal.alias("signal"))


# ----------------------------------------------------------------- bottlenecks


def active_periods(wh: Warehouse) -> DataFrame:
    """Each machine's steps merged where they overlap or touch: (scenario_id, machine_id, begin, end)."""
    steps = timed_steps(wh.table("fact_production_event")).select(*MACHINE, "process_start", "process_end").distinct()
    order, day = ["process_start", "process_end"], F.floor(F.col("process_start") / SECONDS_PER_DAY)
    seen = max_before(steps, MACHINE, order, "process_end", "busy_until", day)
    opens = F.when(F.col("process_start") <= F.col("busy_until"), 0).otherwise(1)
    numbered = running_sum(seen.withColumn("opens", opens), MACHINE, order, "opens", "period", day)
    return numbered.groupBy(*MACHINE, "period").agg(F.min("process_start").alias("begin"), F.max("process_end").alias("end")).drop("period")


def leading_seconds(periods: pd.DataFrame) -> dict[int, float]:
    """Seconds for which each machine's period outranks all others that are active.

    Rows have machine_id, begin, end (both cut to one stretch of time), length and began (those of
    the whole period). One sweep over time keeps the active periods in a heap.
    """
    rows = sorted(zip(periods["begin"], periods["end"], -periods["length"], periods["began"], periods["machine_id"], strict=True))
    active: list[tuple] = []
    led: dict[int, float] = {}
    at, now = 0, 0.0
    while at < len(rows) or active:
        if not active:
            now = rows[at][0]
        while at < len(rows) and rows[at][0] <= now:
            _, end, length, began, machine = rows[at]
            heapq.heappush(active, (length, began, machine, end))
            at += 1
        while active and active[0][3] <= now:
            heapq.heappop(active)
        if active:
            until = min(active[0][3], rows[at][0]) if at < len(rows) else active[0][3]
            led[active[0][2]] = led.get(active[0][2], 0.0) + until - now
            now = until
    return led


def shifting_bottleneck(wh: Warehouse, stretch_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """For how long each machine was the plant's bottleneck: the one in the longest active period.

    Ties go to the period that began earlier, then to the smaller machine id. Time is cut into
    stretches that are swept independently, so a task holds one scenario's periods of one stretch.
    """
    periods = active_periods(wh).withColumn("length", F.col("end") - F.col("begin"))
    first = F.floor(F.col("begin") / stretch_seconds)
    last = F.ceil(F.col("end") / stretch_seconds) - 1
    cut = periods.withColumn("stretch", F.explode(F.sequence(first, last))).select(
        *MACHINE,
        "stretch",
        "length",
        F.col("begin").alias("began"),
        F.greatest("begin", F.col("stretch") * F.lit(float(stretch_seconds))).alias("begin"),
        F.least("end", (F.col("stretch") + 1) * F.lit(float(stretch_seconds))).alias("end"),
    )

    def sweep(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        led = leading_seconds(rows)
        return pd.DataFrame({SCENARIO: key[0], "machine_id": list(led), "led": list(led.values())})

    led = cut.groupBy(SCENARIO, "stretch").applyInPandas(sweep, f"{SCENARIO} string, machine_id bigint, led double")
    both = periods.select(*MACHINE, "length", F.lit(0.0).alias("led")).unionByName(led.withColumn("length", F.lit(None).cast("double")))
    # Whenever a machine is active, one machine leads, so the led seconds add up to the active time.
    share = ratio("bottleneck_seconds", F.sum("bottleneck_seconds").over(Window.partitionBy(SCENARIO)))
    return (
        both.groupBy(*MACHINE)
        .agg(
            F.count("length").alias("active_periods"),
            F.sum("length").alias("active_seconds"),
            F.max("length").alias("longest_period"),
            F.sum("led").alias("bottleneck_seconds"),
        )
        .withColumn("bottleneck_share", share)
    )


def yield_commonality(wh: Warehouse) -> DataFrame:
    """Per route step and machine: the mean final yield of the orders that passed it there, and of those that didn't.

    An order's final yield is its ``effective_yield_rate``; only finished orders with one count. The other
    orders did the same route step on other machines alone. ``score`` is the gap of the means in standard errors,
    NULL where a group has fewer than two orders or no yield varies.

    Orders are first summed up per set of machines that they passed at the step, as the sets of one step are few.
    """
    step = [SCENARIO, "process_route_id"]
    orders = V.work_order_lifecycle(wh).where("work_order_end_time is not null and effective_yield_rate is not null")
    passed = wh.table("fact_production_event").where("machine_id is not null").groupBy(SCENARIO, "work_order_id", "process_route_id")
    rows = passed.agg(F.array_sort(F.collect_set("machine_id")).alias("machines")).join(
        orders.select(SCENARIO, "work_order_id", F.col("effective_yield_rate").alias("y")), [SCENARIO, "work_order_id"]
    )
    sets = rows.groupBy(*step, "machines").agg(
        F.count("*").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("variance"), F.min("y").alias("low"), F.max("y").alias("high")
    )
    pairs = sets.select(*step, F.explode("machines").alias("machine_id")).distinct().join(sets, step)
    here = F.array_contains("machines", F.col("machine_id"))

    def merged(side: Column, name: str) -> list[Column]:
        of = lambda value: F.when(side, value)
        total = F.sum(of(F.col("n")))
        mean = F.sum(of(F.col("n") * F.col("mean"))) / total
        return [total.alias(f"n{name}"), mean.alias(f"mean{name}"), F.min(of(F.col("low"))).alias(f"low{name}"), F.max(of(F.col("high"))).alias(f"high{name}")]

    key = [*step, "machine_id"]
    means = pairs.groupBy(*key).agg(*merged(here, "1"), *merged(~here, "2"))
    # Squares are taken around the merged means, so that close yields keep their small variance.
    mean = F.when(here, F.col("mean1")).otherwise(F.col("mean2"))
    square = F.col("n") * (F.col("variance") + (F.col("mean") - mean) ** 2)
    squares = pairs.join(means.select(*key, "mean1", "mean2"), key).groupBy(*key).agg(
        F.sum(F.when(here, square)).alias("square1"), F.sum(F.when(~here, square)).alias("square2")
    )
    variance = lambda i: F.when(F.col(f"low{i}") == F.col(f"high{i}"), 0.0).otherwise(F.col(f"square{i}") / (F.col(f"n{i}") - 1))
    error = F.sqrt(variance(1) / F.col("n1") + variance(2) / F.col("n2"))
    gap = F.col("mean1") - F.col("mean2")
    return means.join(squares, key).select(
        *key,
        F.col("n1").alias("orders"),
        F.col("mean1").alias("mean_yield"),
        F.coalesce("n2", F.lit(0).cast("bigint")).alias("other_orders"),
        F.col("mean2").alias("other_mean_yield"),
        gap.alias("yield_gap"),
        F.when((F.col("n1") > 1) & (F.col("n2") > 1) & (error > 0), gap / error).alias("score"),
    )
