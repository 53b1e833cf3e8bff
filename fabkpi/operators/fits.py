"""Failure and repair statistics: distribution fits, Pareto ranking, impact, approximate counts.

All fits are aggregations: no group is ever collected into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fabkpi.functions.columns import normalized_text, ratio, sim_day_index
from fabkpi.functions.quantiles import approx_nearest_rank, exact_percentiles
from fabkpi.functions.running import max_before, running_sum
from fabkpi.plans import views as V
from fabkpi.sources.tables import SCENARIO, Warehouse

# ---------------------------------------------------------------- Weibull fit

_GRID = 48
_PASSES = 4


def weibull_mle(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Maximum-likelihood Weibull shape and scale of positive ``value`` per group.

    With y the logarithm of a value over its group's largest, the shape k solves
    g(k) = sum(e^(ky) y) / sum(e^(ky)) - mean(y) - 1/k = 0, and g increases with k.
    With D = -mean(y), the root lies between 1/D and (1 + n/e)/D, so the search
    starts there and finds any shape. Each pass evaluates g on a grid of
    candidate shapes for every group at once (one aggregation over the data)
    and narrows each group's bracket; the last bracket is closed by linear
    interpolation. scale = (mean of x^k)^(1/k). Groups with fewer than two
    values, or with all values equal, get NULL parameters.
    """
    x = df.where(F.col(value) > 0).select(*keys, F.col(value).cast("double").alias("_x"))
    base = x.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.max("_x").alias("_xmax"),
        F.min("_x").alias("_xmin"),
        F.avg("_x").alias("mean_usage"),
    )
    part = F.col("_x") / F.col("_xmax")
    # log1p keeps the difference of nearly equal values.
    log_part = F.when(part < 0.5, F.log(part)).otherwise(F.log1p((F.col("_x") - F.col("_xmax")) / F.col("_xmax")))
    # Saved once: each pass reads only these narrow rows.
    scaled = (
        x.join(base.where((F.col("n") >= 2) & (F.col("_xmax") > F.col("_xmin"))).select(*keys, "_xmax"), keys)
        .select(*keys, "_xmax", log_part.alias("_ly"))
        .checkpoint()
    )
    depth = -F.avg("_ly")
    fit = scaled.groupBy(*keys).agg(
        F.avg("_ly").alias("_mean"),
        (-F.log(depth)).alias("_lo"),
        (F.log(1 + F.count("*") / math.e) - F.log(depth)).alias("_hi"),
    )
    for _ in range(_PASSES):
        grid = [F.exp(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (i / (_GRID - 1))) for i in range(_GRID)]
        aggs = []
        for i, k in enumerate(grid):
            power = F.exp(k * F.col("_ly"))
            aggs += [F.sum(power).alias(f"_s0_{i}"), F.sum(power * F.col("_ly")).alias(f"_s1_{i}")]
        # One aggregation per pass: every candidate shape is a pair of sums,
        # so no value is copied per candidate.
        sums = scaled.join(fit.select(*keys, "_mean", "_lo", "_hi"), keys).groupBy(*keys, "_mean", "_lo", "_hi").agg(*aggs)
        gs = F.array(*[F.col(f"_s1_{i}") / F.col(f"_s0_{i}") - F.col("_mean") - 1 / k for i, k in enumerate(grid)])
        # The last candidate not above the root; rounding at the bracket's ends must not lose it.
        last = F.greatest(F.lit(1), F.least(F.lit(_GRID - 1), F.size(F.filter("_gs", lambda value: value <= 0))))
        step = (F.col("_hi") - F.col("_lo")) / (_GRID - 1)
        # The bracket table has one row per group; saving it keeps each pass's plan short.
        fit = (
            sums.select(*keys, "_mean", "_lo", "_hi", gs.alias("_gs"))
            .withColumn("_j", last)
            .select(
                *keys,
                "_mean",
                (F.col("_lo") + step * (F.col("_j") - 1)).alias("_lo"),
                (F.col("_lo") + step * F.col("_j")).alias("_hi"),
                F.element_at("_gs", F.col("_j")).alias("_g"),
                F.element_at("_gs", F.col("_j") + 1).alias("_g_next"),
            )
            .checkpoint()
        )
    rise = F.when(F.col("_g_next") > F.col("_g"), -F.col("_g") / (F.col("_g_next") - F.col("_g"))).otherwise(0.5)
    inside = F.greatest(F.lit(0.0), F.least(F.lit(1.0), rise))
    root = fit.select(*keys, F.exp(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * inside).alias("shape"))
    scale = (
        scaled.join(root, keys)
        .groupBy(*keys)
        .agg(F.avg(F.exp(F.col("shape") * F.col("_ly"))).alias("_m"), F.first("shape").alias("shape"), F.first("_xmax").alias("_xmax"))
        .select(*keys, "shape", (F.col("_xmax") * F.pow(F.col("_m"), 1 / F.col("shape"))).alias("scale"))
    )
    return base.join(scale, keys, "left").select(*keys, "n", "shape", "scale", "mean_usage")


def weibull_failure_fit(wh: Warehouse) -> DataFrame:
    """Weibull fit of run time before failure per (scenario, machine type)."""
    types = V.machines(wh).select(SCENARIO, "machine_id", "machine_type")
    usage = wh.rows("fact_downtime_event").join(types, [SCENARIO, "machine_id"]).select(
        SCENARIO, "machine_type", "usage_duration"
    )
    return weibull_mle(usage, [SCENARIO, "machine_type"], "usage_duration")


# ---------------------------------------------------------------- repair times


def repair_time_fit(wh: Warehouse) -> DataFrame:
    """Log-normal repair-time parameters, exact median and maximum repair per failure type."""
    rep = (
        wh.rows("fact_downtime_event")
        .where(F.col("failure_end") > F.col("failure_start"))
        .select(
            SCENARIO,
            normalized_text("failure_type").alias("failure_type"),
            (F.col("failure_end") - F.col("failure_start")).alias("repair"),
        )
    )
    stats = rep.groupBy(SCENARIO, "failure_type").agg(
        F.count("*").alias("n"),
        F.avg(F.log("repair")).alias("mu"),
        F.stddev_pop(F.log("repair")).alias("sigma"),
        F.max("repair").alias("max_repair"),
    )
    med = exact_percentiles(rep, [SCENARIO, "failure_type"], "repair", {"median_repair": 0.5}).select(
        F.col(SCENARIO).alias("_s"), F.col("failure_type").alias("_f"), "median_repair"
    )
    return stats.join(
        med, (F.col(SCENARIO) == F.col("_s")) & F.col("failure_type").eqNullSafe(F.col("_f")), "left"
    ).select(SCENARIO, "failure_type", "n", "mu", "sigma", "median_repair", "max_repair")


# --------------------------------------------------------------------- Pareto


def failure_type_pareto(wh: Warehouse) -> DataFrame:
    """Failures and repair time per failure type within each machine type, ranked by downtime.

    ``share`` is the type's part of its machine type's downtime and
    ``cumulative_share`` the running total in rank order.
    """
    types = V.machines(wh).select(SCENARIO, "machine_id", "machine_type")
    per_type = (
        wh.rows("fact_downtime_event")
        .join(types, [SCENARIO, "machine_id"], "left")
        .groupBy(SCENARIO, "machine_type", normalized_text("failure_type").alias("failure_type"))
        .agg(
            F.count("*").alias("num_failures"),
            F.sum(F.col("failure_end") - F.col("failure_start")).alias("downtime_seconds"),
        )
    )
    group = Window.partitionBy(SCENARIO, "machine_type")
    order = group.orderBy(F.col("downtime_seconds").desc_nulls_last(), F.col("failure_type").asc_nulls_last())
    return (
        per_type.withColumn("rank", F.row_number().over(order))
        .withColumn("share", ratio("downtime_seconds", F.sum("downtime_seconds").over(group)))
        .withColumn("cumulative_share", F.sum("share").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .select(
            SCENARIO,
            "machine_type",
            "failure_type",
            "num_failures",
            "downtime_seconds",
            F.col("rank").cast("int").alias("rank"),
            "share",
            "cumulative_share",
        )
    )


# ------------------------------------------------------------ failure impact


def failure_impact_index(wh: Warehouse) -> DataFrame:
    """Per machine: how much of its busy time failures take, and how often they strike.

    ``failure_rate`` is failures per production step, ``downtime_share`` is
    repair time over processing time, and ``impact_index`` is their product
    (repair seconds lost per busy second, weighted by how often steps fail);
    machines are ranked by it within each scenario, highest first.
    """
    fails = wh.rows("fact_downtime_event").groupBy(SCENARIO, "machine_id").agg(
        F.count("*").alias("num_failures"),
        F.sum(F.col("failure_end") - F.col("failure_start")).alias("total_downtime"),
    )
    prod = wh.rows("fact_production_event").groupBy(SCENARIO, "machine_id").agg(
        F.count("*").alias("num_steps"),
        F.sum(F.col("process_end") - F.col("process_start")).alias("total_processing_time"),
    )
    joined = prod.join(fails, [SCENARIO, "machine_id"], "full").select(
        SCENARIO,
        "machine_id",
        F.coalesce("num_steps", F.lit(0).cast("bigint")).alias("num_steps"),
        F.coalesce("num_failures", F.lit(0).cast("bigint")).alias("num_failures"),
        "total_downtime",
        "total_processing_time",
    )
    rate = ratio("num_failures", "num_steps")
    share = ratio("total_downtime", "total_processing_time")
    w = Window.partitionBy(SCENARIO).orderBy(F.col("impact_index").desc_nulls_last(), F.col("machine_id").asc_nulls_last())
    return (
        joined.withColumn("failure_rate", rate)
        .withColumn("downtime_share", share)
        .withColumn("impact_index", F.col("failure_rate") * F.col("downtime_share"))
        .withColumn("impact_rank", F.row_number().over(w).cast("int"))
    )


# --------------------------------------------------------------- approximate


def approx_distinct_orders_per_machine(wh: Warehouse, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct orders per machine (HyperLogLog++, relative error ``rsd``) and exact row counts."""
    return (
        wh.table("fact_production_event")
        .where(F.col("machine_id").isNotNull() & F.col("work_order_id").isNotNull())
        .groupBy(SCENARIO, "machine_id")
        .agg(F.approx_count_distinct("work_order_id", rsd).alias("approx_orders"), F.count("*").alias("num_events"))
    )


def approx_lead_time_quantiles(lead: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile lead time in days per scenario, from one sketch pass."""
    return approx_nearest_rank(lead, [SCENARIO], "lead_time_days", {"q50": 0.5, "q90": 0.9, "q99": 0.99})


def failure_survival_curve(wh: Warehouse, bucket_seconds: int = 60) -> DataFrame:
    """Kaplan-Meier estimate, per machine type, that a machine runs a given time without failing.

    Each failure ends a run of ``usage_duration`` seconds. A finished step also ends a run, without
    failure, which began with the step or with its last repair. Equal run times are counted first;
    sums along the run times are then carried per bucket, so no task holds a whole machine type.
    """
    types = wh.dim("dim_machine").select(SCENARIO, "machine_id", "machine_type")
    failures = wh.rows("fact_downtime_event")
    step = [SCENARIO, "work_order_id", "process_route_id", "machine_id"]
    spans = (
        wh.rows("fact_production_event")
        .where("process_start < process_end")
        .groupBy(*step, "process_start", "process_end")
        .agg(F.count("*").alias("runs"))
    )
    repairs = failures.select(*step, "failure_end")
    inside = F.when(F.col("failure_end").between(F.col("process_start"), F.col("process_end")), F.col("failure_end"))
    survived = (
        spans.join(repairs, step, "left")
        .groupBy(*step, "process_start", "process_end", "runs")
        .agg((F.col("process_end") - F.coalesce(F.max(inside), "process_start")).alias("run_time"))
        .select(SCENARIO, "machine_id", "run_time", F.lit(0).cast("bigint").alias("failures"), "runs")
    )
    one = F.lit(1).cast("bigint")
    failed = failures.select(SCENARIO, "machine_id", F.col("usage_duration").alias("run_time"), one.alias("failures"), one.alias("runs"))
    key = [SCENARIO, "machine_type"]
    lengths = (
        failed.unionByName(survived)
        .where("run_time > 0")
        .join(types, [SCENARIO, "machine_id"])
        .groupBy(*key, "run_time")
        .agg(F.sum("failures").alias("failures"), F.sum("runs").alias("runs"))
    )
    # Longest first, so that the running sum is the number of runs at least this long.
    from_longest = lengths.withColumn("_before", -F.col("run_time"))
    at_risk = running_sum(from_longest, key, ["_before"], "runs", "at_risk", F.floor(F.col("_before") / bucket_seconds))
    # Where all runs at risk fail, the survival is zero, whose logarithm SQL leaves NULL.
    kept = F.when(F.col("failures") == F.col("at_risk"), F.lit(float("-inf"))).otherwise(F.log1p(-F.col("failures") / F.col("at_risk")))
    ended = at_risk.where("failures > 0").withColumn("_log", kept)
    curve = running_sum(ended, key, ["run_time"], "_log", "_total", F.floor(F.col("run_time") / bucket_seconds))
    return curve.select(*key, "run_time", "failures", "at_risk", F.exp("_total").alias("survival"))


def _digamma(x: np.ndarray) -> np.ndarray:
    """The logarithmic derivative of the gamma function, for x > 0."""
    shift = sum(1 / (x + i) for i in range(8))
    z = x + 8
    return np.log(z) - 1 / (2 * z) - 1 / (12 * z**2) + 1 / (120 * z**4) - 1 / (252 * z**6) - shift


def gamma_shape(gap: np.ndarray) -> np.ndarray:
    """The most likely shape of a gamma distribution, from ln(mean) - mean(ln) of its values.

    ln(k) - digamma(k) falls steadily from endless to 0, so k is found by halving.
    """
    low, high = np.full(len(gap), -30.0), np.full(len(gap), 40.0)
    for _ in range(80):
        middle = (low + high) / 2
        k = np.exp(middle)
        # Far out the difference of two large logarithms says nothing, so its series is used.
        value = np.where(k > 1e4, 1 / (2 * k) + 1 / (12 * k**2), np.log(k) - _digamma(np.minimum(k, 1e5)))
        low, high = np.where(value > gap, middle, low), np.where(value > gap, high, middle)
    return np.exp((low + high) / 2)


def calibrate_run_config(wh: Warehouse) -> DataFrame:
    """Per scenario, the simulation settings under which its recorded data are most likely.

    Arrivals are distinct release times, whose gaps follow a gamma distribution; noise is actual over ideal cycle
    time; repairs are log-normal. Settings without data are NULL.
    """
    per_order = [SCENARIO, "work_order_start_time"]
    arrivals = wh.orders().groupBy(*per_order).agg(F.count("*").alias("orders"))
    gaps = max_before(arrivals, [SCENARIO], ["work_order_start_time"], "work_order_start_time", "before", sim_day_index("work_order_start_time"))
    gap = F.col("work_order_start_time") - F.col("before")
    arrived = gaps.groupBy(SCENARIO).agg(
        (F.sum("orders") / F.count("work_order_start_time")).alias("mean_group_size"),
        F.avg(gap).alias("mean_gap"),
        F.when(F.min(gap) < F.max(gap), F.log(F.avg(gap)) - F.avg(F.log(gap))).alias("spread"),
    )

    def shaped(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["arrival_shape"] = gamma_shape(frame["spread"].to_numpy(float))
            yield frame

    # One row per scenario.
    known = arrived.where("spread is not null").select(SCENARIO, "spread", "mean_gap")
    shapes = known.mapInPandas(shaped, StructType([*known.schema.fields, StructField("arrival_shape", DoubleType())]))

    noise = F.col("actual_cycle_time") / F.col("ideal_cycle_time")
    steps = wh.rows("fact_production_event").where("actual_cycle_time > 0 and ideal_cycle_time > 0").groupBy(SCENARIO).agg(
        F.avg(noise).alias("noise_mean"), F.stddev_samp(noise).alias("noise_sd"), F.min(noise).alias("noise_min"), F.max(noise).alias("noise_max")
    )
    length = F.log((F.col("failure_end") - F.col("failure_start")) / 60)
    repairs = wh.rows("fact_downtime_event").where("failure_end > failure_start").groupBy(SCENARIO).agg(
        F.exp(F.avg(length)).alias("repair_minutes"), F.stddev_samp(length).alias("repair_sigma")
    )
    routes = V.route_totals(wh).groupBy(SCENARIO).agg(F.min("num_steps").alias("min_steps"), F.max("num_steps").alias("max_steps"))
    out = wh.dim("dim_scenario").where(F.col(SCENARIO).isNotNull()).select(SCENARIO)
    for part in (arrived.select(SCENARIO, "mean_group_size"), shapes.select(SCENARIO, "arrival_shape", "mean_gap"), steps, repairs, routes):
        out = out.join(part, SCENARIO, "left")
    return out.select(
        SCENARIO, "arrival_shape", (F.col("mean_gap") / F.col("arrival_shape")).alias("arrival_scale"), "mean_group_size",
        "noise_mean", "noise_sd", "noise_min", "noise_max", "repair_minutes", "repair_sigma", "min_steps", "max_steps",
    )
