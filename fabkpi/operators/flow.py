"""Order flow: dispatch, release groups, batches, work in progress, queue waits and step yield.

These operators restate, as jobs over the recorded tables, what the plant
does order by order: expand orders into route steps, cut them into release
groups, split quantities into batches, track work in progress over time,
measure how long steps waited for a machine, and compare step yields with
the yield the order's target implies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.functions.columns import SECONDS_PER_DAY, positive_ratio, sim_date
from fabkpi.functions.quantiles import exact_percentiles
from fabkpi.functions.ranking import numbered
from fabkpi.functions.running import running_sum
from fabkpi.plans import views as V
from fabkpi.sources.tables import SCENARIO, Warehouse

#: Most orders that enter the plant together.
MAX_GROUP = 12

# ------------------------------------------------------------------ dispatch


def dispatch_rows(wh: Warehouse) -> DataFrame:
    """Route steps left-joined to their process, then to the orders of that product.

    A route step that no order uses keeps one row with NULL order columns.
    Written as orders inner-joined to the small step table, plus the steps
    whose product has no order (an anti-join against the distinct order
    products): the big order side is never the build side of an outer join,
    so a product holding most orders does not land in one task.
    """
    route = wh.rows("dim_process_route").select(
        SCENARIO, "process_route_id", "process_id", "step_number", "machine_type", "step_cycle_time"
    )
    proc = wh.rows("dim_process").select(SCENARIO, "process_id", "product_id")
    steps = route.join(proc, [SCENARIO, "process_id"], "left")
    order_cols = ["work_order_id", "start_date", "priority", "planned_quantity"]
    orders = wh.orders().select(SCENARIO, "product_id", *order_cols)
    matched = orders.join(steps, [SCENARIO, "product_id"], "inner")
    used = orders.select(SCENARIO, "product_id").distinct()
    unused = steps.join(used, [SCENARIO, "product_id"], "left_anti").select(
        *steps.columns, *[F.lit(None).cast(orders.schema[c].dataType).alias(c) for c in order_cols]
    )
    return matched.unionByName(unused)


def dispatch_order() -> list[Column]:
    """Default dispatch order: order id, planned start, priority, step, route step; NULLs last."""
    return [
        F.col(c).asc_nulls_last()
        for c in ("work_order_id", "start_date", "priority", "step_number", "process_route_id")
    ]


def dispatch_list(wh: Warehouse, order: list[Column] | None = None) -> DataFrame:
    """Every order expanded into its product's route steps, numbered in dispatch order.

    The default order starts with the unique order id, so priority never
    reorders orders; pass ``order`` to dispatch differently. Numbering is
    spread over many tasks even when one scenario holds most rows.
    """
    ranked = numbered(dispatch_rows(wh), [SCENARIO], order or dispatch_order(), "dispatch_rank")
    return ranked.select(
        SCENARIO,
        "dispatch_rank",
        "work_order_id",
        "product_id",
        "process_id",
        "process_route_id",
        "step_number",
        "machine_type",
        "step_cycle_time",
        "start_date",
        "priority",
        "planned_quantity",
    )


def ranked_orders(wh: Warehouse) -> DataFrame:
    """Per scenario, the orders that have route steps, numbered from 1 by their first dispatch row.

    As dispatch order starts with the order id, that is their order by id.
    """
    per_order = (
        dispatch_rows(wh)
        .where(F.col("work_order_id").isNotNull())
        .groupBy(SCENARIO, "work_order_id")
        .agg(F.count("*").alias("num_steps"))
    )
    return numbered(per_order, [SCENARIO], [F.col("work_order_id").asc()], "order_rank")


def release_groups(wh: Warehouse, group_size: int = 5) -> DataFrame:
    """Cut each scenario's dispatch-ordered orders into consecutive groups of ``group_size`` (1..12).

    All steps of an order stay in its group; the last group may be short.
    """
    size = max(1, min(MAX_GROUP, int(group_size)))
    rank = F.col("order_rank")
    return ranked_orders(wh).select(
        SCENARIO,
        "work_order_id",
        F.ceil(rank / F.lit(size)).cast("bigint").alias("group_id"),
        (((rank - 1) % size) + 1).cast("int").alias("position_in_group"),
        "num_steps",
    )


def release_schedule(wh: Warehouse, calls: DataFrame) -> DataFrame:
    """Which of the plant's calls for orders takes each order, and when.

    ``calls`` has scenario_id, call_id, call_time and group_size (clamped to
    1..12; NULL counts as 1). Calls are served by time, then id, and each
    takes the next orders in dispatch order; the last group may be short.
    Orders left when the calls run out have NULL call_id, release_time and
    position_in_group. Calls left when the orders run out give no row.

    A call becomes one row per place, so an order finds its place by number:
    an equi-join that spreads one large scenario over all tasks.
    """
    size = F.greatest(F.least(F.col("group_size"), F.lit(MAX_GROUP)), F.lit(1))
    sized = calls.select(SCENARIO, "call_id", "call_time", size.cast("bigint").alias("size"))
    served = running_sum(sized, [SCENARIO], ["call_time", "call_id"], "size", "upto", sim_date("call_time"))
    places = served.select(
        SCENARIO,
        "call_id",
        F.col("call_time").alias("release_time"),
        F.posexplode(F.sequence(F.col("upto") - F.col("size") + 1, F.col("upto"))).alias("place", "order_rank"),
    )
    return (
        ranked_orders(wh)
        .join(places, [SCENARIO, "order_rank"], "left")
        .select(SCENARIO, "work_order_id", "call_id", "release_time", (F.col("place") + 1).alias("position_in_group"))
    )


def split_batches(orders: DataFrame, max_batches: int = 5, qty_col: str = "planned_quantity") -> DataFrame:
    """Split each order's quantity q into n = min(max_batches, q) near-equal batches.

    The first q mod n batches get q div n + 1 units, the rest q div n; no rows
    when q is NULL or not positive (``sequence(1, 0)`` would count down).
    """
    q = F.col(qty_col)
    n = F.least(F.lit(max_batches), q)
    return (
        orders.where(q > 0)
        .select(SCENARIO, "work_order_id", q.alias("_q"), n.alias("_n"))
        .withColumn("batch_number", F.explode(F.sequence(F.lit(1), F.col("_n"))))
        .select(
            SCENARIO,
            "work_order_id",
            F.col("batch_number").cast("int").alias("batch_number"),
            (
                F.floor(F.col("_q") / F.col("_n"))
                + F.when(F.col("batch_number") <= F.col("_q") % F.col("_n"), 1).otherwise(0)
            )
            .cast("int")
            .alias("batch_quantity"),
        )
    )


# ------------------------------------------------------------ work in progress


def wip_timeline(wh: Warehouse, bucket_seconds: int = 60) -> DataFrame:
    """Work in progress at every release or completion instant, and whether it reaches the WIP limit.

    Each order adds +1 at its release and -1 at its end. The running sum is
    carried per time bucket (a simulation minute by default): bucket totals
    are summed over a scenario's buckets, and rows are summed within their
    bucket, so no window holds more than one bucket of a scenario's events
    or one row per bucket of its horizon, however many orders it has.
    """
    o = wh.orders()
    moves = o.select(SCENARIO, F.col("work_order_start_time").alias("sim_time"), F.lit(1).alias("d")).unionByName(
        o.select(SCENARIO, F.col("work_order_end_time").alias("sim_time"), F.lit(-1).alias("d"))
    )
    deltas = (
        moves.where(F.col("sim_time").isNotNull())
        .groupBy(SCENARIO, "sim_time")
        .agg(F.sum("d").cast("bigint").alias("delta"))
    )
    bucket = F.floor(F.col("sim_time") / F.lit(bucket_seconds))
    timeline = running_sum(deltas, [SCENARIO], ["sim_time"], "delta", "wip", bucket)
    limits = wh.dim("dim_scenario").select(SCENARIO, "wip_limit")
    return timeline.join(limits, SCENARIO, "left").select(
        SCENARIO,
        "sim_time",
        "delta",
        F.col("wip").cast("bigint").alias("wip"),
        F.coalesce((F.col("wip_limit") > 0) & (F.col("wip") >= F.col("wip_limit")), F.lit(False)).alias("at_limit"),
    )


def daily_wip_peak(timeline: DataFrame) -> DataFrame:
    """Per simulation day with changes: peak and end-of-day WIP, changes, and instants at the limit."""
    return (
        timeline.withColumn("_day", F.floor(F.col("sim_time") / SECONDS_PER_DAY))
        .groupBy(SCENARIO, "_day")
        .agg(
            F.max("wip").alias("peak_wip"),
            F.max_by("wip", "sim_time").alias("end_wip"),
            F.count("*").alias("changes"),
            F.sum(F.col("at_limit").cast("bigint")).alias("limit_hits"),
        )
        .select(
            SCENARIO,
            sim_date(F.col("_day") * SECONDS_PER_DAY).alias("sim_date"),
            "peak_wip",
            "end_wip",
            "changes",
            "limit_hits",
        )
    )


# ----------------------------------------------------------------- queue waits


def step_queue_wait(wh: Warehouse) -> DataFrame:
    """Time each step waited: its start minus the previous step's end, or minus the order's release.

    Steps of an order are ordered by step number, start and event id (NULLs last).
    Negative waits are kept.
    """
    key = [SCENARIO, "work_order_id"]
    # Step, start and event id order the steps; end, load time and machine only break ties.
    w = Window.partitionBy(*key).orderBy(
        *[F.col(c).asc_nulls_last() for c in ("step_number", "process_start", "event_id", "process_end")],
        F.col("created_at").asc_nulls_first(),
        F.col("machine_id").asc_nulls_last(),
    )
    steps = V.rows_by_order(wh, "fact_production_event").select(
        *key, "event_id", "step_number", "machine_id", "process_start", "process_end", "created_at"
    )
    release = wh.orders().select(*key, "work_order_start_time")
    return (
        steps.withColumn("_prev_end", F.lag("process_end").over(w))
        .withColumn("_first", F.row_number().over(w) == 1)
        .join(release, key, "left")
        .select(
            SCENARIO,
            "event_id",
            "work_order_id",
            "step_number",
            "machine_id",
            (
                F.col("process_start")
                - F.when(F.col("_first"), F.col("work_order_start_time")).otherwise(F.col("_prev_end"))
            ).alias("queue_wait"),
        )
    )


def queue_wait_by_machine_type(waits: DataFrame, wh: Warehouse) -> DataFrame:
    """Steps, mean, exact 90th percentile and maximum queue wait, and share waiting, per machine type."""
    typed = (
        waits.where(F.col("queue_wait").isNotNull())
        .join(V.machines(wh).select(SCENARIO, "machine_id", "machine_type"), [SCENARIO, "machine_id"], "left")
        .select(SCENARIO, "machine_type", "queue_wait")
    )
    stats = typed.groupBy(SCENARIO, "machine_type").agg(
        F.count("*").alias("steps"),
        F.avg("queue_wait").alias("mean_wait"),
        F.max("queue_wait").alias("max_wait"),
        F.avg(F.when(F.col("queue_wait") > 0, 1.0).otherwise(0.0)).alias("share_waiting"),
    )
    p90 = exact_percentiles(typed, [SCENARIO, "machine_type"], "queue_wait", {"p90_wait": 0.9}).select(
        F.col(SCENARIO).alias("_s"), F.col("machine_type").alias("_t"), "p90_wait"
    )
    return stats.join(
        p90, (F.col(SCENARIO) == F.col("_s")) & F.col("machine_type").eqNullSafe(F.col("_t")), "left"
    ).select(SCENARIO, "machine_type", "steps", "mean_wait", "p90_wait", "max_wait", "share_waiting")


# ------------------------------------------------------------------ step yield


def expected_step_yield(wh: Warehouse, penalty: float = 0.02, floor: float = 0.85) -> DataFrame:
    """Expected yield of each step, max(floor, target^(1/num_steps) - penalty * failures),
    beside the observed step yield and their gap."""
    steps = V.production_step_execution(wh)
    orders = V.order_facts(wh).select(SCENARIO, "work_order_id", "target_yield_rate", "num_steps")
    target = F.col("target_yield_rate").cast("double")
    per_step = F.pow(target, F.lit(1.0) / F.col("num_steps").cast("double"))
    expected = F.when(
        target.isNotNull() & F.col("num_steps").isNotNull(),
        F.greatest(F.lit(floor), per_step - F.lit(penalty) * F.col("num_failures")),
    )
    return (
        steps.join(orders, [SCENARIO, "work_order_id"], "left")
        .select(
            SCENARIO,
            "work_order_id",
            "batch_id",
            "step_number",
            "num_failures",
            expected.alias("expected_yield"),
            F.col("step_yield_rate").alias("observed_yield"),
            "process_end",
            "machine_id",
            "target_yield_rate",
            "num_steps",
        )
        .withColumn("yield_gap", F.col("observed_yield") - F.col("expected_yield"))
    )


# ------------------------------------------------------------ daily utilization


def machine_daily_utilization(wh: Warehouse) -> DataFrame:
    """Busy seconds and utilization of each machine per simulation day.

    Each step's interval [start, end) is split at midnight; overlapping steps
    on one machine are summed, so utilization can exceed 1.
    """
    steps = wh.rows("fact_production_event").where(
        F.col("machine_id").isNotNull()
        & F.col("process_start").isNotNull()
        & F.col("process_end").isNotNull()
        & (F.col("process_start") < F.col("process_end"))
    )
    first = F.floor(F.col("process_start") / SECONDS_PER_DAY)
    last = F.ceil(F.col("process_end") / SECONDS_PER_DAY) - 1
    split = steps.select(
        SCENARIO, "machine_id", "process_start", "process_end", F.explode(F.sequence(first, last)).alias("_day")
    )
    overlap = F.least(F.col("process_end"), (F.col("_day") + 1) * SECONDS_PER_DAY) - F.greatest(
        F.col("process_start"), F.col("_day") * SECONDS_PER_DAY
    )
    return (
        split.withColumn("_busy", overlap)
        .where(F.col("_busy") > 0)
        .groupBy(SCENARIO, "machine_id", "_day")
        .agg(F.sum("_busy").alias("busy_seconds"))
        .select(
            SCENARIO,
            "machine_id",
            sim_date(F.col("_day") * SECONDS_PER_DAY).alias("sim_date"),
            "busy_seconds",
            (F.col("busy_seconds") / SECONDS_PER_DAY).alias("utilization"),
        )
    )


def order_route_delay(wh: Warehouse) -> DataFrame:
    """Where each order's lead time went: queueing, ideal work, cycle noise and repairs.

    Per order with executed steps: ``queue_seconds`` sums the steps' queue
    waits (see ``step_queue_wait``), ``ideal_seconds`` their ideal cycle
    times, ``cycle_noise_seconds`` actual minus ideal cycle time and
    ``repair_seconds`` the repair time of their failures. What the four do
    not explain (time after the last step, overlaps) is ``residual_seconds``;
    ``queue_share`` is queueing over lead time. Both sides are aggregated to
    one row per order before the join, so nothing fans out.
    """
    key = [SCENARIO, "work_order_id"]
    waits = step_queue_wait(wh).groupBy(*key).agg(
        F.count("*").alias("num_steps"), F.sum("queue_wait").alias("queue_seconds")
    )
    steps = V.production_step_execution(wh).groupBy(*key).agg(
        F.sum("ideal_cycle_time").cast("double").alias("ideal_seconds"),
        F.sum("cycle_time_difference").alias("cycle_noise_seconds"),
        F.sum("total_failure_duration").cast("double").alias("repair_seconds"),
    )
    orders = V.order_facts(wh).select(*key, "product_family", F.col("work_order_lead_time").alias("lead_time_seconds"))
    explained = F.col("queue_seconds") + F.col("ideal_seconds") + F.col("cycle_noise_seconds") + F.col("repair_seconds")
    return (
        orders.join(waits, key)
        .join(steps, key)
        .select(
            *key,
            "product_family",
            "lead_time_seconds",
            "num_steps",
            "queue_seconds",
            "ideal_seconds",
            "cycle_noise_seconds",
            "repair_seconds",
            (F.col("lead_time_seconds") - explained).alias("residual_seconds"),
            positive_ratio("queue_seconds", "lead_time_seconds").alias("queue_share"),
        )
    )


# -------------------------------------------------------------------- event log

#: Activities in the order in which they follow each other at equal times.
ACTIVITIES = ("released", "repaired", "step_ended", "inspected", "step_started", "failed", "finished")


def work_order_event_log(wh: Warehouse) -> DataFrame:
    """Everything that happened to each work order, numbered in order of time.

    Orders give their release and end, production rows their start and end, failures their start
    and repair, and inspections their time. Events without a time are left out; those of orders
    that the order table lacks stay.
    """

    def events(rows: DataFrame, source: str | None, times: dict[str, str]) -> DataFrame:
        found = [F.struct(F.lit(a).alias("activity"), F.lit(ACTIVITIES.index(a)).alias("turn"), F.col(t).alias("event_time")) for a, t in times.items()]
        machine, step, row = (F.col(c) if source else F.lit(None) for c in ("machine_id", "process_route_id", source or ""))
        return rows.select(
            SCENARIO,
            "work_order_id",
            machine.cast("bigint").alias("machine_id"),
            step.cast("bigint").alias("process_route_id"),
            row.cast("bigint").alias("source_id"),
            F.inline(F.array(*found)),
        )

    log = (
        events(wh.orders(), None, {"released": "work_order_start_time", "finished": "work_order_end_time"})
        .unionByName(events(V.rows_by_order(wh, "fact_production_event"), "event_id", {"step_started": "process_start", "step_ended": "process_end"}))
        .unionByName(events(V.rows_by_order(wh, "fact_downtime_event"), "downtime_id", {"failed": "failure_start", "repaired": "failure_end"}))
        .unionByName(events(V.rows_by_order(wh, "fact_quality_event"), "quality_id", {"inspected": "event_time"}))
        .where(F.col("event_time").isNotNull())
    )
    w = Window.partitionBy(SCENARIO, "work_order_id").orderBy("event_time", "turn", "source_id", "machine_id", "process_route_id")
    return log.select(
        SCENARIO,
        "work_order_id",
        F.row_number().over(w).cast("bigint").alias("position"),
        "event_time",
        "activity",
        "machine_id",
        "process_route_id",
        "source_id",
        (F.col("event_time") - F.lag("event_time").over(w)).alias("seconds_since_previous"),
    )
