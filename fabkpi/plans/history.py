"""How each scenario's summary changed with every delivery of facts.

The facts of one load date are folded into a small state: sums and maxima per machine and scenario,
and the order rows. A later delivery adds the state of its own dates, and the history is merged from these
states without reading earlier production, downtime or quality rows again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.functions.columns import SECONDS_PER_DAY, ratio
from fabkpi.plans import summary as S
from fabkpi.plans import views as V
from fabkpi.sources.tables import FACTS, ORDER_KEY, SCENARIO, SCHEMAS, Warehouse, latest_per_key, order_winner_columns

DATE = "load_date"
#: Stands for rows without a load date, which are there from the start.
START = "0001-01-01"
HISTORY_COLUMNS = [SCENARIO, DATE, *S.METRIC_COLUMNS]
_MACHINE = [SCENARIO, "machine_id"]
_SUMS = {"busy": "double", "last_end": "double", "approved": "bigint", "input": "bigint"}
#: Columns of each state, as in its files.
STATES = {
    "machines": f"{SCENARIO} string, machine_id bigint, " + ", ".join(f"{name} {kind}" for name, kind in _SUMS.items()),
    "scenarios": f"{SCENARIO} string, last_time double, failures bigint",
    "orders": SCHEMAS["fact_work_order"],
}


def fold(facts: dict[str, DataFrame], by: list[str]) -> dict[str, DataFrame]:
    """The state of distinct fact rows, kept apart by the columns ``by``.

    Takes any of the fact tables. Returns the states ``machines``, ``scenarios`` and ``orders``, as far as these tables tell.
    """
    sums = {
        "fact_production_event": {"busy": F.sum(F.col("process_end") - F.col("process_start")), "last_end": F.max("process_end")},
        "fact_quality_event": {"approved": F.sum("units_approved"), "input": F.sum("initial_quantity")},
    }
    times = {
        "fact_work_order": [],
        "fact_production_event": ["process_start", "process_end"],
        "fact_downtime_event": ["failure_start", "failure_end"],
        "fact_quality_event": ["event_time"],
    }
    machines = [
        facts[name].groupBy(*by, *_MACHINE).agg(*(found.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in _SUMS.items()))
        for name, found in sums.items()
        if name in facts
    ]
    seen = [
        facts[name].groupBy(*by, SCENARIO).agg(
            reduce(F.greatest, [F.max(c) for c in columns], F.lit(float("-inf"))).alias("last_time"),
            (F.count("*") if name == "fact_downtime_event" else F.lit(None).cast("long")).alias("failures"),
        )
        for name, columns in times.items()
        if name in facts
    ]
    states = {"scenarios": reduce(DataFrame.unionByName, seen)}
    if machines:
        states["machines"] = reduce(DataFrame.unionByName, machines)
    if "fact_work_order" in facts:
        states["orders"] = facts["fact_work_order"]
    return states


def add_deliveries(wh: Warehouse, folder: str) -> None:
    """Store the state of the facts in ``wh``, which holds all rows of its load dates.

    Adding a load date again replaces its state, so a repeated or restarted run changes nothing.
    """
    dated = F.coalesce(F.to_date("created_at"), F.lit(START).cast("date"))
    for name, state in fold({name: wh.rows(name).withColumn(DATE, dated) for name in FACTS}, [DATE]).items():
        writer = state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(DATE).parquet(f"{folder}/{name}")


def order_figures(wh: Warehouse, orders: DataFrame) -> DataFrame:
    """The part of each scenario's summary that its orders alone decide, from the order rows so far."""
    facts = V.order_facts(wh, latest_per_key(orders, ORDER_KEY, order_winner_columns()))
    return S.order_kpis(facts, [SCENARIO]).join(S.lead_time_quantiles(facts, [SCENARIO]), SCENARIO, "left")


def merged_summary(wh: Warehouse, states: dict[str, DataFrame], figures: DataFrame) -> DataFrame:
    """The scenario summary from the dimensions of ``wh``, the merged states of all facts so far and their ``order_figures``."""
    totals = states["scenarios"].groupBy(SCENARIO).agg(F.max("last_time").alias("last"), F.sum("failures").alias("total_failures"))
    days = F.when(F.col("last") > float("-inf"), F.floor(F.col("last") / SECONDS_PER_DAY)).cast("bigint")
    machines = (
        states["machines"]
        .groupBy(*_MACHINE)
        .agg(
            ratio(F.sum("busy"), F.max("last_end")).alias("utilization"),
            ratio(F.sum("approved"), F.sum("input")).alias("yield"),
        )
        .join(V.machines(wh).select(*_MACHINE), _MACHINE)
        .groupBy(SCENARIO)
        .agg(F.avg("utilization").alias("avg_utilization_pct"), F.avg("yield").alias("avg_plant_yield"))
    )
    return (
        S.scenario_names(wh)
        .join(totals.withColumn("total_days", days), SCENARIO, "left")
        .join(figures, SCENARIO, "left")
        .join(machines, SCENARIO, "left")
        .withColumn("total_work_orders", F.coalesce("total_work_orders", F.lit(0).cast("bigint")))
        .select(*S.SUMMARY_COLUMNS)
    )


def _winning_spans(orders: DataFrame) -> DataFrame:
    """Order rows that ever win, with the first date on which they do and that on which another row takes over."""
    key = Window.partitionBy(*ORDER_KEY)
    ranked = orders.withColumn("place", F.row_number().over(key.orderBy(*order_winner_columns())))
    earlier = key.orderBy(DATE, "place").rowsBetween(Window.unboundedPreceding, -1)
    won = ranked.withColumn("best", F.min("place").over(earlier)).where("best is null or place < best")
    return won.withColumn("until", F.lead(DATE).over(key.orderBy(DATE)))


def summary_history(wh: Warehouse, folder: str) -> DataFrame:
    """Each scenario's summary as of each date on which facts of it arrived, from the states below ``folder``.

    Only the dimensions of ``wh`` are read. A row's figures are those of ``scenario_comparison`` over the facts
    that arrived up to its date. Facts without a load date count from the start and make no row of their own.
    """
    spark = wh.table("dim_scenario").sparkSession
    read = lambda name: spark.read.parquet(f"{folder}/{name}").withColumn(SCENARIO, F.col(SCENARIO).cast("string"))
    keys = [SCENARIO, DATE]
    upto = Window.partitionBy(SCENARIO).orderBy(DATE)
    last = F.max("last_time").over(upto)
    totals = (
        read("scenarios")
        .groupBy(*keys)
        .agg(F.max("last_time").alias("last_time"), F.sum("failures").alias("failures"))
        .select(
            *keys,
            F.when(last > float("-inf"), F.floor(last / SECONDS_PER_DAY)).cast("bigint").alias("total_days"),
            F.sum("failures").over(upto).alias("total_failures"),
        )
        .where(F.col(DATE) > F.lit(START).cast("date"))
    )
    dates = totals.select(*keys)

    state = read("machines").select(DATE, *_MACHINE, *_SUMS)
    every = V.machines(wh).select(*_MACHINE).join(dates, SCENARIO)
    so_far = Window.partitionBy(*_MACHINE).orderBy(DATE)
    merged = state.unionByName(every.withColumn("listed", F.lit(True)), allowMissingColumns=True).select(
        *keys,
        "listed",
        ratio(F.sum("busy").over(so_far), F.max("last_end").over(so_far)).alias("utilization"),
        ratio(F.sum("approved").over(so_far), F.sum("input").over(so_far)).alias("yield"),
    )
    machines = merged.where("listed").groupBy(*keys).agg(
        F.avg("utilization").alias("avg_utilization_pct"), F.avg("yield").alias("avg_plant_yield")
    )

    spans = V.order_facts(wh, _winning_spans(read("orders"))).withColumnRenamed(DATE, "since")
    held = spans.join(dates, SCENARIO).where((F.col(DATE) >= F.col("since")) & (F.col("until").isNull() | (F.col(DATE) < F.col("until"))))
    return (
        S.scenario_names(wh)
        .join(totals, SCENARIO)
        .join(S.order_kpis(held, keys), keys, "left")
        .join(S.lead_time_quantiles(held, keys), keys, "left")
        .join(machines, keys, "left")
        .withColumn("total_work_orders", F.coalesce("total_work_orders", F.lit(0).cast("bigint")))
        .select(*HISTORY_COLUMNS)
    )
