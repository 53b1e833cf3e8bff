"""Which data faults each delivery of facts brought, and which it repaired.

Fact rows arrive on the date of their ``created_at``; rows without one, and all dimension rows, are there
from the start. Every fault found by the checks gets the span of dates over which it is open, from the
arrival dates of the rows that cause or cure it. One pass thus tells the state after every delivery, and
its cost doesn't grow with their number. Faults of whole orders are looked for again only on the dates on
which rows of that order arrived.

Facts name their scenario and their order; rows that don't are not assigned to a delivery.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.functions.columns import row_prints
from fabkpi.functions.running import max_before
from fabkpi.operators import checks as C
from fabkpi.plans import views as V
from fabkpi.session import written_once
from fabkpi.sources.tables import DIMENSIONS, FACTS, KEY, LINKS, ORDER_KEY, SCENARIO, TABLES, Warehouse

#: The arrival date of what is there from the start, and the end of faults that stay open.
START, OPEN = dt.date(1000, 1, 1), dt.date(9999, 12, 31)
CHECKS = (
    "check_unique_keys",
    "check_foreign_keys",
    "check_required_columns",
    "check_time_order",
    "check_unit_balance",
    "check_machine_overlap",
    "check_route_conformance",
)
#: What tells one fault of a scenario from another. ``details`` holds values beside the row's key, as text.
FAULT = ["check_name", SCENARIO, "table_name", "rule", "row_key", "details"]


def _arrived(name: str) -> Column:
    return F.lit(START) if name in DIMENSIONS else F.coalesce(F.to_date("created_at"), F.lit(START))


def _faults(rows: DataFrame, check: str | Column, table: str, rule: Column, key: str, details: list[str], since: Column, until: Column | None = None) -> DataFrame:
    texts = F.array(*(F.col(name).cast("string") for name in details)).cast("array<string>")
    return rows.select(
        F.lit(check).alias("check_name"),
        SCENARIO,
        F.lit(table).alias("table_name"),
        rule.alias("rule"),
        F.col(key).cast("string").alias("row_key"),
        texts.alias("details"),
        since.alias("since"),
        (F.lit(OPEN) if until is None else until).alias("until"),
    )


def _distinct_rows(wh: Warehouse, name: str, key: str, *columns: str) -> DataFrame:
    """Scenario, key, arrival and the named columns of each distinct row that has a key, laid out by scenario and key."""
    keys = list(dict.fromkeys([SCENARIO, key]))
    rows = wh.table(name).dropna(subset=keys).select(*keys, *columns, _arrived(name).alias("arrived"), *row_prints(wh.table(name).columns))
    return rows.repartition(*keys).distinct()


def _repeated_keys(wh: Warehouse) -> list[DataFrame]:
    """A key is repeated from the arrival of its second row on."""
    keys = [(name, "primary_key", KEY[name]) for name in TABLES] + [("fact_production_event", "unique_batch", "batch_id")]
    found = []
    for name, rule, key in keys:
        order = Window.partitionBy(*dict.fromkeys([SCENARIO, key])).orderBy("arrived")
        second = _distinct_rows(wh, name, key).withColumn("place", F.row_number().over(order)).where("place = 2")
        found.append(_faults(second, "check_unique_keys", name, F.lit(rule), key, [], F.col("arrived")))
    return found


def _missing_parents(wh: Warehouse) -> list[DataFrame]:
    """A parent is missing from the arrival of the row that names it until its own.

    Orders are looked up once per id, and only those that come late or never are joined to the rows.
    """
    found = []
    for name in TABLES[1:]:
        rows, late, missing = wh.table(name).withColumn("arrived", _arrived(name)), [], []
        for child, column, parent in LINKS:
            if child != name:
                continue
            keys, arrival, otherwise = list(dict.fromkeys([SCENARIO, column])), f"{column}_arrived", OPEN
            parents = wh.table(parent).select(*(F.col(p).alias(c) for p, c in zip([SCENARIO, KEY[parent]], keys)), _arrived(parent).alias("day"))
            parents = parents.groupBy(*keys).agg(F.min("day").alias(arrival))
            if parent in FACTS:
                named = wh.table(name).dropna(subset=keys).groupBy(*keys).agg(F.min(_arrived(name)).alias("first"))
                parents = named.join(parents, keys, "left").withColumn(arrival, F.coalesce(arrival, F.lit(OPEN)))
                parents = written_once(parents.where(F.col(arrival) > F.col("first")).drop("first"), "late-parents")
                otherwise = START
            rows = rows.join(parents, keys, "left")
            until = F.coalesce(arrival, F.lit(otherwise))
            late.append(F.col(column).isNotNull() & (until > F.col("arrived")))
            value = F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("value"), until.alias("until"))
            missing.append(F.when(late[-1], value))
        rows = rows.where(reduce(or_, late)).withColumn("missing", F.explode(F.array_compact(F.array(*missing)))).select("*", "missing.*")
        found.append(_faults(rows, "check_foreign_keys", name, F.col("column"), KEY[name], ["value"], F.col("arrived"), F.col("until")))
    return found


def _faulty_rows(wh: Warehouse) -> list[DataFrame]:
    """Missing values and times out of order, which stay from the arrival of their row on."""
    found = []
    for name in TABLES:
        fault = lambda check, rule: F.struct(F.lit(check).alias("check"), rule.alias("rule"))
        rules = C.time_rules(name)
        missing = F.transform(C.null_columns(name), lambda column: fault("check_required_columns", column))
        mistimed = F.array_compact(F.array(*(F.when(bad, fault("check_time_order", F.lit(rule))) for rule, bad in rules)))
        rows = wh.table(name).where(reduce(or_, [bad for _, bad in rules], C.any_null(name)))
        rows = rows.withColumn("fault", F.explode(F.concat(missing, mistimed) if rules else missing)).select("*", "fault.*")
        found.append(_faults(rows, F.col("check"), name, F.col("rule"), KEY[name], [], _arrived(name)))
    return found


def _overlaps(wh: Warehouse) -> DataFrame:
    """A step overlaps from the first date on which it and an earlier, still running step have both arrived.

    Steps that overlap in the end are set among the steps that arrived on each date, apart from other dates.
    """
    machine, order = [SCENARIO, "machine_id"], ["process_start", "process_end", "event_id", "arrived"]
    steps = (
        _distinct_rows(wh, "fact_production_event", "event_id", "machine_id", "process_start", "process_end")
        .dropna(subset=["machine_id", "process_start", "process_end"])
        .groupBy(*machine, *order)
        .agg(F.count("*").alias("copies"))
    )
    steps = written_once(steps, "arrived-steps")
    day = F.floor(F.col("process_start") / 86400)
    late = max_before(steps, machine, order, "process_end", "busy_until", day)
    twice = (F.col("copies") > 1) & (F.col("process_end") > F.col("process_start"))
    late = written_once(late.where((F.col("process_start") < F.col("busy_until")) | twice), "overlapping-steps")
    dates = steps.select(*machine, F.col("arrived").alias("date")).distinct()
    asked = late.join(dates, machine).withColumn("asked", F.lit(0))
    placed = steps.withColumn("date", F.col("arrived")).withColumn("asked", F.lit(1)).withColumn("ends", F.col("process_end"))
    among = max_before(
        asked.drop("busy_until").unionByName(placed, allowMissingColumns=True), [*machine, "date"], [*order, "asked"], "ends", "busy_until", day
    )
    since = F.when(twice, F.col("arrived")).otherwise(F.greatest("arrived", "date"))
    found = among.where((F.col("asked") == 0) & ((F.col("process_start") < F.col("busy_until")) | twice))
    return _faults(found, "check_machine_overlap", "fact_production_event", F.lit("overlap"), "event_id", ["machine_id", "process_start"], since)


def _order_states(wh: Warehouse) -> Warehouse:
    """Every order as it was after each date on which it, or steps or inspections of it, arrived.

    In the returned tables each state is an order of its own: its id holds since when and until when the state
    lasts, and the order's id.
    """
    facts = ("fact_work_order", "fact_production_event", "fact_quality_event")
    seen = reduce(DataFrame.unionByName, [wh.table(name).select(*ORDER_KEY, _arrived(name).alias("arrived")).distinct() for name in facts])
    dates = written_once(seen.groupBy(*ORDER_KEY).agg(F.sort_array(F.collect_set("arrived")).alias("dates")), "order-dates")
    spans = F.transform("dates", lambda day, n: F.struct(day.alias("since"), F.coalesce(F.get("dates", n + 1), F.lit(OPEN)).alias("until")))
    raw = dict(wh.raw)
    for name in facts:
        rows = V.rows_by_order(wh, name).withColumn("arrived", _arrived(name)).join(dates, ORDER_KEY)
        rows = rows.withColumn("span", F.explode(F.filter(spans, lambda span: span["since"] >= F.col("arrived"))))
        raw[name] = rows.withColumn("work_order_id", F.struct("span.since", "span.until", "work_order_id")).select(*wh.table(name).columns)
    return Warehouse(raw, clean=True)


def _unbalanced(states: Warehouse) -> DataFrame:
    """Inspections whose units don't fit. An id that several of them share is one fault, with the least order and step."""
    rows = C.unbalanced_inspections(states).select("rule", SCENARIO, "quality_id", "step_number", "work_order_id.*")
    rows = written_once(rows, "unbalanced-inspections")
    key = ["rule", SCENARIO, "quality_id"]
    changes = rows.select(*key, F.explode(F.array("since", "until")).alias("day")).distinct()
    changes = changes.withColumn("next", F.lead("day").over(Window.partitionBy(*key).orderBy("day")))
    found = (
        rows.join(changes, key)
        .where((F.col("day") >= F.col("since")) & (F.col("day") < F.col("until")))
        .groupBy(*key, "day", "next")
        .agg(F.min("work_order_id").alias("work_order_id"), F.min("step_number").alias("step_number"))
    )
    details = ["work_order_id", "step_number"]
    return _faults(found, "check_unit_balance", "fact_quality_event", F.col("rule"), "quality_id", details, F.col("day"), F.col("next"))


def _off_route(states: Warehouse) -> DataFrame:
    found = C.check_route_conformance(states).select("rule", SCENARIO, "process_route_id", "work_order_id.*")
    return _faults(
        found, "check_route_conformance", "fact_production_event", F.col("rule"), "work_order_id", ["process_route_id"], F.col("since"), F.col("until")
    )


def load_dates(wh: Warehouse) -> DataFrame:
    """The dates on which facts of each scenario arrived."""
    days = [wh.table(name).select(SCENARIO, F.to_date("created_at").alias("load_date")) for name in FACTS]
    return reduce(DataFrame.unionByName, days).dropna().distinct()


def fault_spans(wh: Warehouse) -> DataFrame:
    """Every fault with the load date ``since`` which it is open and that ``until`` which it was (9999-12-31: still open).

    A fault that comes back has several rows, apart from each other. Faults there from the start count
    from the scenario's first load date; those gone by then are left out.
    """
    states = _order_states(wh)
    found = [*_repeated_keys(wh), *_missing_parents(wh), *_faulty_rows(wh), _overlaps(wh), _unbalanced(states), _off_route(states)]
    first = load_dates(wh).groupBy(SCENARIO).agg(F.min("load_date").alias("first"))
    spans = (
        reduce(DataFrame.unionByName, found)
        .groupBy(*FAULT, "since")
        .agg(F.max("until").alias("until"))
        .join(first, SCENARIO)
        .withColumn("since", F.greatest("since", "first"))
        .where(F.col("since") < F.col("until"))
    )
    order = Window.partitionBy(*FAULT).orderBy("since", "until")
    before = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("starts", (before.isNull() | (F.col("since") > before)).cast("int"))
    return (
        apart.withColumn("part", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*FAULT, "part")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .drop("part")
    )


def delivery_changes(spans: DataFrame) -> DataFrame:
    """The faults that appeared or were resolved with each delivery, one row each, from `fault_spans`."""
    change = lambda name, day: F.struct(F.lit(name).alias("change"), F.col(day).alias("load_date"))
    both = F.explode(F.array(change("appeared", "since"), change("resolved", "until")))
    return spans.select(*FAULT, both.alias("at")).select(*FAULT, "at.*").where(F.col("load_date") < OPEN)


def check_deliveries(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """Per scenario, load date and check: faults that appeared, were resolved and are open after it.

    ``changes`` is the list of `delivery_changes`. Dates and checks without a fault have a row of zeros.
    """
    key = [SCENARIO, "load_date", "check_name"]
    counts = changes.groupBy(*key).agg(*(F.count_if(F.col("change") == name).alias(name) for name in ("appeared", "resolved")))
    every = load_dates(wh).withColumn("check_name", F.explode(F.array(*map(F.lit, CHECKS))))
    upto = Window.partitionBy(SCENARIO, "check_name").orderBy("load_date")
    return (
        every.join(counts, key, "left")
        .fillna(0, ["appeared", "resolved"])
        .withColumn("open_faults", F.sum(F.col("appeared") - F.col("resolved")).over(upto))
    )
