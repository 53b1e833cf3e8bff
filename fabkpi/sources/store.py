"""The scenario-partitioned warehouse: ingest, load, merge and materialized views.

Layout: ``<warehouse>/<table>/scenario_id=<id>/part-*.parquet`` for the nine
tables, ``<warehouse>/_quarantine`` for rejected rows and
``<warehouse>/_loads`` for when each scenario's loads began and finished. Every write
replaces whole scenario partitions, so re-running a job after a stop
rewrites the same partitions instead of adding duplicates.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampNTZType

from fabkpi.operators.checks import any_null, flag_missing, missing_ids
from fabkpi.sources.tables import (
    KEY,
    SCENARIO,
    SCHEMAS,
    TABLES,
    Warehouse,
    latest_per_key,
    order_winner_columns,
    partition_dir,
)

LOADS = "_loads"
QUARANTINE = "_quarantine"
COUNTS = "_counts"
_LOADS_SCHEMA = StructType(
    [
        StructField(SCENARIO, StringType()),
        StructField("loaded_at", TimestampNTZType()),
        StructField("finished", BooleanType()),
    ]
)


def _partition_files(spark: SparkSession, folder: str) -> frozenset | None:
    """Names of the files in one partition folder, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return frozenset(st.getPath().getName() for st in fs.listStatus(path))


def write_scenarios(df: DataFrame, table_dir: str, scenarios: list[str | None] | None = None) -> None:
    """Replace the given scenarios' partitions of a table with the rows of ``df``.

    Partitions of other scenarios are untouched. A listed scenario without
    rows gets an empty partition, so replacing with nothing clears it. Which
    listed partitions the write replaced is read from their file names
    before and after it, so ``df`` is computed once.
    """
    spark = df.sparkSession
    before = {s: _partition_files(spark, partition_dir(table_dir, s)) for s in scenarios or []}
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SCENARIO)
        .parquet(table_dir)
    )
    if scenarios:
        empty_schema = StructType([f for f in df.schema.fields if f.name != SCENARIO])
        for s in scenarios:
            after = _partition_files(spark, partition_dir(table_dir, s))
            if after is None or after == before[s]:
                spark.createDataFrame([], empty_schema).write.mode("overwrite").parquet(partition_dir(table_dir, s))


def read_stored(spark: SparkSession, table_dir: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.option("basePath", table_dir)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_dir)
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def by_scenario(df: DataFrame) -> DataFrame:
    """The rows with those of a scenario together, so that storing them by scenario makes few files.

    Otherwise every task writes a file for every scenario. Spark splits a large scenario into several tasks.
    """
    return df.hint("rebalance", F.col(SCENARIO))


def materialize(df: DataFrame, table_dir: str) -> DataFrame:
    """Store a view partitioned by scenario and return the stored copy.

    The copy is read back with the view's own schema and column order (the
    partition column keeps its declared type instead of an inferred one), so
    later queries read the stored files instead of recomputing the plan, and
    a filter on ``scenario_id`` prunes to one folder.
    """
    write_scenarios(by_scenario(df), table_dir)
    return read_stored(df.sparkSession, table_dir, df.schema)


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of the files at these paths, which changes when they do."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    seen = []
    for path in map(hadoop.Path, paths):
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True)
        while files.hasNext():
            file = files.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:24]


def publish_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears whole, with one rename."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    place, part = hadoop.Path(path), hadoop.Path(f"{path}.{uuid.uuid4().hex[:12]}.part")
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(part)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(part, place):
        fs.delete(part, False)


def stored_once(df: DataFrame, name: str) -> DataFrame:
    """The stored copy of ``df``, written only where the file ``name`` doesn't point to one yet.

    That file appears after the copy is whole. Of two jobs that write a copy at once, both are whole.
    """
    spark = df.sparkSession
    if not path_exists(spark, name):
        copy = f"{name}-{uuid.uuid4().hex[:12]}"
        write_scenarios(df, copy)
        publish_file(spark, name, copy)
    return read_stored(spark, spark.read.text(name, wholetext=True).first()[0], df.schema)


def stage_rows(wh: Warehouse, folder: str) -> Warehouse:
    """Store the distinct rows of the nine tables once below ``folder`` and return them as a clean bundle.

    Jobs that build several views or reports from the same raw tables run on
    this copy, so the raw facts are deduplicated (a full shuffle each) once
    rather than once per view. The copy isn't divided by scenario, as every
    view reads it whole. A bundle that is already clean is returned
    as it is. The caller removes ``folder`` when done with it.
    """
    if wh.clean:
        return wh
    staged = {}
    for name in TABLES:
        wh.rows(name).write.parquet(f"{folder}/{name}")
        staged[name] = read_stored(wh.table(name).sparkSession, f"{folder}/{name}", wh.table(name).schema)
    return Warehouse(staged, clean=True)


def remove_staged(spark: SparkSession, folder: str) -> None:
    """Delete a staging folder this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if there is a file or folder at the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _mark(spark: SparkSession, warehouse: str, scenarios: list[str | None], finished: bool, mode: str = "append") -> None:
    """Note that the loads of these scenarios begin or are finished."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    marks = spark.createDataFrame([(s, now, finished) for s in scenarios], _LOADS_SCHEMA)
    marks.write.mode(mode).parquet(f"{warehouse}/{LOADS}")


def committed_scenarios(spark: SparkSession, warehouse: str) -> DataFrame:
    """Scenarios whose latest load finished (one row each, rows without a scenario under NULL)."""
    path = f"{warehouse}/{LOADS}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], _LOADS_SCHEMA).select(SCENARIO)
    marks = spark.read.schema(_LOADS_SCHEMA).parquet(path)
    latest = marks.groupBy(SCENARIO).agg(F.max_by("finished", "loaded_at").alias("_finished"))
    return latest.where("_finished").select(SCENARIO)


def read_loaded(spark: SparkSession, warehouse: str) -> Warehouse:
    """The warehouse's tables restricted to finished loads; already deduplicated."""
    done = committed_scenarios(spark, warehouse).withColumnRenamed(SCENARIO, "_done")
    tables = {}
    for name in TABLES:
        path = f"{warehouse}/{name}"
        if path_exists(spark, path):
            tables[name] = read_stored(spark, path, SCHEMAS[name]).join(
                done, F.col(SCENARIO).eqNullSafe(F.col("_done")), "left_semi"
            )
        else:
            tables[name] = spark.createDataFrame([], SCHEMAS[name])
    return Warehouse(tables, clean=True)


def table_counts(wh: Warehouse) -> DataFrame:
    """(table_name, scenario_id, row_count) over all nine tables."""
    frames = [
        wh.table(n).groupBy(SCENARIO).agg(F.count("*").alias("row_count")).select(
            F.lit(n).alias("table_name"), SCENARIO, "row_count"
        )
        for n in TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------- ingest


def not_superseded(orders: DataFrame) -> DataFrame:
    """Work order rows that no later delivery of the same key supersedes.

    A row is superseded by one with a later created_at (NULL oldest) or, at
    equal created_at, a later release time. Rows tied on both stay, so a key
    delivered twice at once still repeats and is quarantined rather than
    resolved by an arbitrary pick. ``rank() == 1`` keeps every tie and lets
    Spark cut each key's rows map-side.
    """
    w = Window.partitionBy(SCENARIO, "work_order_id").orderBy(
        F.col("created_at").desc_nulls_last(), F.col("work_order_start_time").desc_nulls_last()
    )
    return orders.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def tag_for_load(src: DataFrame, name: str, missing: DataFrame | None) -> DataFrame:
    """The rows of a table that are not dropped, with ``_rules``: why a row is quarantined, empty if it is loaded.

    ``missing`` holds the table's `missing_ids`. The rows are laid out by key once: copies, earlier deliveries
    and other rows of the same key are all told from that layout.
    """
    keys = list(dict.fromkeys([SCENARIO, KEY[name]]))
    rows = src.repartition(*keys).distinct()
    if name == "fact_work_order":
        rows = not_superseded(rows)
    rows = rows.withColumn("_copies", F.count("*").over(Window.partitionBy(*keys)))
    rows, flags = (rows, []) if missing is None else flag_missing(rows, name, missing)
    broken = {
        "required": any_null(name),
        "duplicate_key": reduce(and_, [F.col(key).isNotNull() for key in keys], F.col("_copies") > 1),
        "foreign_key": reduce(or_, [F.col(flag) for flag, _ in flags], F.lit(False)),
    }
    rules = F.array_compact(F.array(*[F.when(found, F.lit(rule)) for rule, found in broken.items()]))
    return rows.select(*src.columns, rules.alias("_rules"))


def ingest(raw: Warehouse, warehouse: str) -> DataFrame:
    """Deduplicate, validate and load the nine tables into a scenario-partitioned warehouse.

    Per table, in parent-first order: exact repeats are dropped, as are work
    orders superseded by a later delivery of the same key. A remaining row
    is quarantined when a required column is NULL, when its key still
    repeats, or when a parent id is missing among the parents already
    loaded; the rest is loaded. Quarantined rows go to ``_quarantine`` with
    their rules and the row as JSON. Every table is rewritten whole, so a
    re-run after a stop yields the same warehouse. Returns per (table,
    scenario) the rows read, loaded, quarantined and dropped.
    """
    spark = raw.table("dim_scenario").sparkSession
    _mark(spark, warehouse, [], False, "overwrite")  # nothing counts as loaded while tables are rewritten
    staging = f"{warehouse}/_staging-{uuid.uuid4().hex[:12]}"
    stats = []

    def loaded_ids(parent: str) -> DataFrame:
        stored = read_stored(spark, f"{warehouse}/{parent}", SCHEMAS[parent])
        return stored.select(*dict.fromkeys([SCENARIO, KEY[parent]]))

    for name in TABLES:
        src = raw.table(name)
        read = src.groupBy(SCENARIO).agg(F.count("*").alias("rows_read"))
        missing = None
        if name != "dim_scenario":
            missing_ids(src, name, loaded_ids).repartition("id").write.parquet(f"{staging}/missing-{name}")
            missing = spark.read.parquet(f"{staging}/missing-{name}")
        cols = SCHEMAS[name].fieldNames()
        staged_path = f"{staging}/{name}"
        tag_for_load(src, name, missing).write.mode("overwrite").parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        clean = staged.where(F.size("_rules") == 0).select(*cols)
        clean.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(SCENARIO).parquet(
            f"{warehouse}/{name}"
        )
        staged.where(F.size("_rules") > 0).select(
            F.lit(name).alias("table_name"),
            SCENARIO,
            F.col("_rules").alias("rules"),
            F.to_json(F.struct(*cols)).alias("row"),
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name").parquet(
            f"{warehouse}/{QUARANTINE}"
        )
        outcome = staged.groupBy(SCENARIO).agg(
            F.sum(F.when(F.size("_rules") == 0, 1).otherwise(0)).cast("bigint").alias("rows_loaded"),
            F.sum(F.when(F.size("_rules") > 0, 1).otherwise(0)).cast("bigint").alias("rows_quarantined"),
        )
        stats.append(
            read.join(outcome, [read[SCENARIO].eqNullSafe(outcome[SCENARIO])], "left")
            .select(
                F.lit(name).alias("table_name"),
                read[SCENARIO].alias(SCENARIO),
                "rows_read",
                F.coalesce("rows_loaded", F.lit(0).cast("bigint")).alias("rows_loaded"),
                F.coalesce("rows_quarantined", F.lit(0).cast("bigint")).alias("rows_quarantined"),
            )
            .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_loaded") - F.col("rows_quarantined"))
        )
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    out.write.mode("overwrite").parquet(f"{warehouse}/{COUNTS}")
    stored = read_stored(spark, f"{warehouse}/dim_scenario", SCHEMAS["dim_scenario"])
    _mark(spark, warehouse, [r[0] for r in stored.select(SCENARIO).distinct().collect()], True)
    remove_staged(spark, staging)
    return spark.read.parquet(f"{warehouse}/{COUNTS}")


# ------------------------------------------------------------------------ load


def load_run(run: Warehouse, warehouse: str, replace: bool = False) -> DataFrame:
    """Append one run's nine tables to the warehouse, parents first.

    A scenario whose earlier load finished is refused unless ``replace`` is
    set; then its partitions in all nine tables are replaced. A scenario is visible
    only while ``_loads`` says that its latest load finished, so a load or
    replacement stopped midway is not visible and is simply redone on restart.
    Rows are appended as given; those without a scenario are a load of their own. Returns (scenario_id, status) with status 'loaded',
    'replaced' or 'refused'.
    """
    spark = run.table("dim_scenario").sparkSession
    present = {r[0] for r in committed_scenarios(spark, warehouse).collect()}
    scenarios = run.scenarios()
    todo = [s for s in scenarios if replace or s not in present]
    status = [(s, "refused" if s not in todo else ("replaced" if s in present else "loaded")) for s in scenarios]
    if todo:
        _mark(spark, warehouse, todo, False)
        part = run.restrict(todo)
        for name in TABLES:
            # Also clears what an earlier load that was stopped midway left of these scenarios.
            write_scenarios(part.table(name), f"{warehouse}/{name}", todo)
        _mark(spark, warehouse, todo, True)
    return spark.createDataFrame(status, f"{SCENARIO} string, status string")


# ----------------------------------------------------------------------- merge


def merge_work_orders(spark: SparkSession, table_dir: str, delivery: DataFrame, staging_dir: str) -> DataFrame:
    """Merge a corrected delivery of work orders into a stored order table.

    Per (scenario, order) the latest delivery wins (created_at, NULL oldest;
    then later release; then larger end time, NULL smallest). The first delivery
    creates the table, so it never holds a key twice. Only scenarios named in the delivery are
    rewritten (rows without a scenario count as one): they are merged into ``staging_dir`` first and then replace
    their partitions, so the table is never read and written at once.
    Applying the same delivery again changes nothing. Returns the stored table.
    """
    schema = SCHEMAS["fact_work_order"]
    delivery = delivery.select(*schema.fieldNames())
    touched = delivery.select(F.col(SCENARIO).alias("_touched")).distinct()
    if path_exists(spark, table_dir):
        current = read_stored(spark, table_dir, schema).join(
            touched, F.col(SCENARIO).eqNullSafe(F.col("_touched")), "left_semi"
        )
        both = current.unionByName(delivery)
    else:
        both = delivery
    merged = latest_per_key(both, [SCENARIO, "work_order_id"], order_winner_columns())
    merged.write.mode("overwrite").partitionBy(SCENARIO).parquet(staging_dir)
    read_stored(spark, staging_dir, schema).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(SCENARIO).parquet(table_dir)
    return read_stored(spark, table_dir, schema)


# --------------------------------------------------------- materialized views


def refresh_views(wh: Warehouse, views_dir: str, scenarios: list[str | None] | None = None) -> DataFrame:
    """Recompute and store the base views and the scenario summary for the given scenarios.

    Each view is stored partitioned by scenario; only the refreshed
    scenarios' partitions are replaced, so other scenarios keep their rows and
    a refresh stopped midway is completed by running it again. ``scenarios``
    defaults to every scenario that any table has rows of. Returns (view_name,
    scenario_id, row_count) of the stored views.
    """
    from fabkpi.plans import summary, views

    spark = wh.table("dim_scenario").sparkSession
    if scenarios is None:
        scenarios = wh.scenarios()
    staged = f"{views_dir}/_rows-{uuid.uuid4().hex[:12]}"
    part = stage_rows(wh.restrict(scenarios), staged)
    built = {
        "work_order_lifecycle": views.work_order_lifecycle(part),
        "production_step_execution": views.production_step_execution(part),
        "machine_utilization_pct": views.machine_utilization_pct(part),
        "machine_yield_report": views.machine_yield_report(part),
        "time_calendar": views.time_calendar(part),
        "scenario_comparison": summary.scenario_comparison(part),
    }
    frames = []
    for name, df in built.items():
        path = f"{views_dir}/{name}"
        write_scenarios(by_scenario(df), path, scenarios)
        stored = read_stored(spark, path, df.schema)
        frames.append(
            stored.groupBy(SCENARIO).agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("view_name"), F.col(SCENARIO).cast("string").alias(SCENARIO), "row_count"
            )
        )
    remove_staged(spark, staged)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_view(spark: SparkSession, views_dir: str, name: str) -> DataFrame:
    return read_stored(spark, f"{views_dir}/{name}")
