"""Fact tables published in versions that readers see whole or not at all.

Layout: ``<store>/rows/<batch>/<table>/version=<date>/scenario_id=<id>/part-*.parquet`` for the rows
that a version brought, and ``<store>/versions/<date>.<generation>.json`` naming the batches that it is made of.
The latest generation counts; compaction makes new ones.
Rows are only ever added. A version file is written last and appears with one rename, so a publication that
stopped midway leaves files that no version names. Readers merge: of an order's rows up to a
version, the winning delivery counts.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fabkpi.sources.store import publish_file
from fabkpi.sources.tables import (
    FACTS,
    ORDER_KEY,
    SCENARIO,
    SCHEMAS,
    latest_per_key,
    order_winner_columns,
)

VERSION = "version_date"
ORDERS = "fact_work_order"


def versions(spark: SparkSession, store: str) -> dict[dt.date, dict[str, str]]:
    """The published versions, oldest first: per batch of rows, the last date that counts."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/versions")
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(place) or not any(status.getPath().getName().endswith(".json") for status in fs.listStatus(place)):
        return {}
    found = [json.loads(row["value"]) for row in spark.read.text(f"{store}/versions/*.json", wholetext=True).collect()]
    found.sort(key=lambda v: (v["version"], v["generation"]))
    return {dt.date.fromisoformat(v["version"]): v["batches"] for v in found}


def _name_version(spark: SparkSession, store: str, date: dt.date, batches: dict[str, str], generation: int) -> None:
    text = json.dumps({"version": str(date), "generation": generation, "batches": batches})
    publish_file(spark, f"{store}/versions/{date}.{generation}.json", text)


def _rows(spark: SparkSession, store: str, name: str, batches: dict[str, str]) -> DataFrame:
    """The rows of a table that these batches brought, with the date of their version."""
    schema = StructType([*SCHEMAS[name].fields, StructField(VERSION, DateType())])
    found = spark.createDataFrame([], schema)
    for batch, until in batches.items():
        part = spark.read.schema(schema).parquet(f"{store}/rows/{batch}/{name}")
        found = found.unionByName(part.where(F.col(VERSION) <= F.lit(until).cast("date")))
    return found


def publish(spark: SparkSession, store: str, facts: dict[str, DataFrame], arrived: Column) -> list[dt.date]:
    """Publish one version for each date on which rows arrive; returns the new versions.

    ``facts`` holds any of the fact tables, and ``arrived`` gives a row's date. Rows without one arrive with the first. A row that the store
    holds already is left out, so applying a delivery again, or going on after a stop, changes
    nothing that was published. A new row dated no later than the last version is an error, as
    published versions don't change.
    """
    published = versions(spark, store)
    last = max(published, default=None)
    batches = published[last] if last else {}
    given = {name: facts.get(name, spark.createDataFrame([], SCHEMAS[name])) for name in FACTS}
    dated = {name: rows.select(*SCHEMAS[name].fieldNames(), arrived.cast("date").alias(VERSION)) for name, rows in given.items()}
    days = reduce(DataFrame.union, [rows.select(VERSION).distinct() for rows in dated.values()]).distinct()
    found = {row[0] for row in days.collect()}
    dates = sorted(found - {None}) or ([dt.date.today()] if found else [])
    if not dates:
        return []
    batch = uuid.uuid4().hex[:12]
    for name, rows in dated.items():
        new = rows.withColumn(VERSION, F.coalesce(VERSION, F.lit(dates[0]))).withColumn("held", F.lit(False))
        both = new.unionByName(_rows(spark, store, name, batches).withColumn("held", F.lit(True))) if batches else new
        merged = both.groupBy(*SCHEMAS[name].fieldNames()).agg(F.min(VERSION).alias(VERSION), F.max("held").alias("held"))
        merged.where("not held").drop("held").hint("rebalance", VERSION, SCENARIO).write.partitionBy(VERSION, SCENARIO).parquet(f"{store}/rows/{batch}/{name}")
    added = [_rows(spark, store, name, {batch: str(dates[-1])}).select(VERSION).distinct() for name in dated]
    brought = sorted(row[0] for row in reduce(DataFrame.union, added).distinct().collect())
    if last and brought and brought[0] <= last:
        raise ValueError(f"rows dated {brought[0]} arrived after version {last}")
    for date in brought:
        _name_version(spark, store, date, {**batches, batch: str(date)}, 0)
    return brought


def compact(spark: SparkSession, store: str) -> None:
    """Gather the rows of all versions in one batch, so that readers open fewer files.

    Every version keeps its content, and readers find the old files until its new ones are named. Old
    batches stay for readers that have begun on them.
    """
    published = versions(spark, store)
    if not published:
        return
    batch, generation = uuid.uuid4().hex[:12], time.time_ns()
    for name in FACTS:
        rows = _rows(spark, store, name, published[max(published)])
        rows.hint("rebalance", VERSION, SCENARIO).write.partitionBy(VERSION, SCENARIO).parquet(f"{store}/rows/{batch}/{name}")
    for date in published:
        _name_version(spark, store, date, {batch: str(date)}, generation)


def read_version(spark: SparkSession, store: str, name: str, version: dt.date | None = None) -> DataFrame:
    """A fact table as of a version, the last one unless given: distinct rows, and one row per work order."""
    published = versions(spark, store)
    batches = published[version or max(published)] if published else {}
    rows = _rows(spark, store, name, batches).drop(VERSION)
    return latest_per_key(rows, ORDER_KEY, order_winner_columns()) if name == ORDERS else rows


def _order_changes(rows: DataFrame) -> DataFrame:
    """Per version, the orders whose winning row it brings, and whether another row gave way."""
    key = Window.partitionBy(*ORDER_KEY)
    ranked = rows.withColumn("place", F.row_number().over(key.orderBy(*order_winner_columns())))
    best = ranked.groupBy(*ORDER_KEY, VERSION).agg(F.min("place").alias("place"))
    earlier = F.min("place").over(key.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, -1))
    return best.withColumn("earlier", earlier).where("earlier is null or place < earlier").select(
        VERSION, SCENARIO, F.lit(1).alias("added"), F.col("earlier").isNotNull().cast("int").alias("removed")
    )


def version_history(spark: SparkSession, store: str) -> DataFrame:
    """Per version, table and scenario: the rows held, and those added and removed since the version before."""
    published = versions(spark, store)
    batches = published[max(published)] if published else {}
    changes = []
    for name in FACTS:
        rows = _rows(spark, store, name, batches)
        one = _order_changes(rows) if name == ORDERS else rows.select(VERSION, SCENARIO, F.lit(1).alias("added"), F.lit(0).alias("removed"))
        changes.append(one.groupBy(VERSION, SCENARIO).agg(*(F.sum(c).alias(c) for c in ("added", "removed"))).withColumn("table_name", F.lit(name)))
    changed = reduce(DataFrame.unionByName, changes)
    # A table may hold rows of a scenario in versions that change none of them.
    dates = F.array(*(F.lit(date) for date in published)).cast("array<date>")
    every = changed.select("table_name", SCENARIO).distinct().withColumn(VERSION, F.explode(dates)).withColumns({"added": F.lit(0), "removed": F.lit(0)})
    upto = Window.partitionBy("table_name", SCENARIO).orderBy(VERSION)
    totals = changed.unionByName(every).groupBy(VERSION, "table_name", SCENARIO).agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    return (
        totals.withColumn("row_count", F.sum(F.col("added") - F.col("removed")).over(upto))
        .where("row_count > 0")
        .select(VERSION, "table_name", SCENARIO, "row_count", "added", "removed")
    )
