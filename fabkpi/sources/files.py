"""CSV sinks: run exports with a manifest, and the report pack.

Spark writes a folder of part files per table; each part has a header line
and at most ``max_rows`` rows, so large facts are written by many tasks.
"""

from __future__ import annotations

import csv
import datetime as dt
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fabkpi.sources.tables import CSV_TEXT, SCENARIO, SCHEMAS, TABLES, Warehouse, partition_dir

PART_ROWS = 100_000
_PART = "_scenario_part"
MANIFEST = "scenario_id string, scenario_name string, tables map<string, struct<rows: bigint, file: string, sha256: string>>"


def safe_run_id(run_id: str) -> str:
    """Folder name for a run id: outer spaces trimmed, characters other than letters,
    digits, '-', '_' and '.' replaced by '-', trailing dots removed."""
    return re.sub(r"[^\w.\-]", "-", run_id.strip()).rstrip(".")


def csv_writer(df: DataFrame, compress: bool = False, max_rows: int = PART_ROWS, null_text: str | None = None):
    """A CSV writer with a header, text kept exactly (no trimming), gzip when asked."""
    w = (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", max_rows)
        .option("compression", "gzip" if compress else "none")
    )
    if null_text is not None:
        w = w.option("nullValue", null_text)
    return w


def export_table(df: DataFrame, path: str, compress: bool = False) -> None:
    """Write one table as header CSV part files of at most 100,000 rows each."""
    table_writer(df, compress).csv(path)


def table_writer(df: DataFrame, compress: bool = False):
    """A CSV writer whose files read back as the same rows with the options ``CSV_TEXT``."""
    # Written in quotes, empty text differs from a missing value.
    return csv_writer(df, compress).options(**CSV_TEXT).option("emptyValue", '""')


def run_manifest(wh: Warehouse, compress: bool = False) -> DataFrame:
    """Manifest rows of a run: (scenario_id, table_name, file_name, row_count).

    One row per scenario and table, a table without rows for a scenario
    listed with 0. The counts of all nine tables come from one Spark job;
    the result holds nine rows per scenario.
    """
    from fabkpi.sources.store import table_counts

    suffix = ".csv.gz" if compress else ".csv"
    counts = table_counts(wh).where(F.col(SCENARIO).isNotNull())
    grid = counts.select(SCENARIO).distinct().select(
        SCENARIO, F.explode(F.array(*[F.lit(n) for n in TABLES])).alias("table_name")
    )
    return grid.join(counts, [SCENARIO, "table_name"], "left").select(
        SCENARIO,
        "table_name",
        F.concat(F.col("table_name"), F.lit(suffix)).alias("file_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )


def manifest_text(
    rows: list,
    run_id: str,
    scenario_id: str,
    created: str,
    random_seed=None,
    run_specs: dict | None = None,
    scenario_name: str | None = None,
    digests: dict[str, str] | None = None,
) -> str:
    """The manifest JSON of one scenario run from its manifest rows and the digests of its files."""
    digests = digests or {}
    tables = {
        r["table_name"]: {"rows": int(r["row_count"]), "file": r["file_name"], "sha256": digests.get(r["file_name"])} for r in rows
    }
    return json.dumps(
        {
            "run_id": run_id,
            "scenario_id": scenario_id,
            "scenario_name": scenario_name,
            "created_at": created,
            "run_specs": run_specs or {},
            "random_seed": random_seed,
            "tables": {n: tables[n] for n in TABLES if n in tables},
        },
        indent=2,
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _describe_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and number of rows of each CSV part file."""
    csv.field_size_limit(2**31 - 1)
    for batch in batches:
        for path, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            text = gzip.decompress(content) if path.endswith(".gz") else content
            rows = sum(1 for _ in csv.reader(io.StringIO(text.decode(), newline=""))) - 1
            columns = [[path], [hashlib.sha256(content).hexdigest()], [max(rows, 0)]]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["path", "sha256", "rows"])


def described_files(spark: SparkSession, runs: str) -> DataFrame:
    """What the run folders ``runs`` (a glob is allowed) hold now: folder, file_name, found_rows and sha256.

    Executors read the files. A table's digest covers the names and the contents of its part files.
    """
    parts = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").load(runs)
    found = parts.select("path", "content").mapInArrow(_describe_parts, "path string, sha256 string, rows long")
    at = lambda group: F.regexp_extract("path", r"^(.*)/([^/]+)/([^/]+)$", group)
    named = F.concat(at(3), F.lit(" "), F.col("sha256"))
    return found.groupBy(at(1).alias("folder"), at(2).alias("file_name")).agg(
        F.sum("rows").alias("found_rows"), F.sha2(F.array_join(F.array_sort(F.collect_list(named)), "\n"), 256).alias("sha256")
    )


def audit_runs(spark: SparkSession, folder: str, run_id: str) -> DataFrame:
    """Compare the exported run ``run_id`` of every scenario with its manifest, one row per scenario and table.

    status is 'missing' where a table has no files, 'changed' where they aren't those that were exported, else
    'ok'. A missing table's file_name is 'file_not_found_' and its name. Manifests without digests
    only tell other numbers of rows.
    """
    runs = f"{folder}/*/{safe_run_id(run_id)}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "manifest.json").load(runs)
    manifest = F.from_json(F.col("content").cast("string"), MANIFEST)
    listed = files.select(F.regexp_extract("path", "^(.*)/", 1).alias("folder"), manifest.alias("m")).select(
        "folder", F.col(f"m.{SCENARIO}").alias(SCENARIO), F.explode("m.tables").alias("table_name", "listed")
    )
    found = described_files(spark, runs).withColumnRenamed("file_name", "file")
    both = listed.withColumn("file", F.col("listed.file")).join(found, ["folder", "file"], "left")
    same = (F.col("found_rows") == F.col("listed.rows")) & (F.col("sha256") == F.coalesce("listed.sha256", "sha256"))
    missing = F.col("found_rows").isNull()
    return both.select(
        SCENARIO,
        "table_name",
        F.when(missing, "missing").when(same, "ok").otherwise("changed").alias("status"),
        F.when(missing, F.concat(F.lit("file_not_found_"), "table_name")).otherwise(F.col("file")).alias("file_name"),
        F.col("listed.rows").alias("manifest_rows"),
        "found_rows",
    )


def export_run(
    wh: Warehouse,
    folder: str,
    run_id: str,
    compress: bool = False,
    random_seed: int | str | None = None,
    run_specs: dict | None = None,
) -> DataFrame:
    """Write each scenario's nine tables under ``folder/<scenario>/<run>/<table>.csv[.gz]``.

    Each table is written by one job, partitioned by scenario into a staging
    folder below ``folder``, so a table is scanned once however many
    scenarios it holds. Each scenario's run folder is then assembled in the
    staging folder (its tables, header-only files for tables without rows,
    and ``manifest.json`` with the run id, the scenario's id and name, the UTC time, run specs, the seed
    under the key ``random_seed`` and, per table, its file name, row count
    and a digest of its files) and moved into place with one rename, so a run folder is either
    absent or complete. A run folder that already exists is left as it is,
    which makes re-running after a stop finish only the missing scenarios.
    Returns the manifest rows (see ``run_manifest``).
    """
    spark = wh.table("dim_scenario").sparkSession
    run = safe_run_id(run_id)
    suffix = ".csv.gz" if compress else ".csv"
    rows = run_manifest(wh, compress).collect()
    scenarios = sorted({r[SCENARIO] for r in rows})
    names = dict(wh.dim("dim_scenario").select(SCENARIO, "scenario_name").collect())
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:12]}"
    for name in TABLES:
        (
            table_writer(wh.table(name).where(F.col(SCENARIO).isNotNull()).withColumn(_PART, F.col(SCENARIO)), compress)
            .partitionBy(_PART)
            .csv(f"{staging}/_tables/{name}")
        )
    created = dt.datetime.now(dt.timezone.utc).isoformat().replace("+00:00", "Z")
    for i, s in enumerate(scenarios):
        run_dir = f"{staging}/runs/{i}"
        for name in TABLES:
            src_fs, src = _fs(spark, partition_dir(f"{staging}/_tables/{name}", s, _PART))
            if src_fs.exists(src):
                _move(spark, partition_dir(f"{staging}/_tables/{name}", s, _PART), f"{run_dir}/{name}{suffix}")
            else:
                export_table(spark.createDataFrame([], SCHEMAS[name]), f"{run_dir}/{name}{suffix}", compress)
    digests: dict[str, dict[str, str]] = {}
    for r in described_files(spark, f"{staging}/runs").collect() if scenarios else []:
        digests.setdefault(r["folder"].rpartition("/")[2], {})[r["file_name"]] = r["sha256"]
    for i, s in enumerate(scenarios):
        run_dir = f"{staging}/runs/{i}"
        listed = [r for r in rows if r[SCENARIO] == s]
        text = manifest_text(listed, run_id, s, created, random_seed, run_specs, names.get(s), digests.get(str(i)))
        fs, p = _fs(spark, f"{run_dir}/manifest.json")
        out = fs.create(p, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        dst_fs, dst = _fs(spark, f"{folder}/{s}/{run}")
        if not dst_fs.exists(dst):
            _move(spark, run_dir, f"{folder}/{s}/{run}")
    fs, p = _fs(spark, staging)
    fs.delete(p, True)
    return spark.createDataFrame(
        [(r[SCENARIO], r["table_name"], r["file_name"], r["row_count"]) for r in rows],
        "scenario_id string, table_name string, file_name string, row_count bigint",
    )


def _move(spark: SparkSession, src_path: str, dst_path: str) -> None:
    """Rename a folder, creating the destination's parent first."""
    src_fs, src = _fs(spark, src_path)
    dst_fs, dst = _fs(spark, dst_path)
    dst_fs.mkdirs(dst.getParent())
    if not src_fs.rename(src, dst):
        raise OSError(f"could not move {src_path} to {dst_path}")


def export_report(df: DataFrame, path: str, order: list | None = None, by_scenario: bool = True) -> None:
    """Write one report as ordered header CSV with NULL written as the text NULL.

    With ``by_scenario`` the rows are globally sorted by scenario and then by
    the report's order, and written one folder per scenario; part files
    inside a folder follow that order by part number.
    """
    if by_scenario:
        sorted_df = df.orderBy(F.col(SCENARIO).asc_nulls_last(), *(order or []))
        csv_writer(sorted_df, null_text="NULL").partitionBy(SCENARIO).csv(path)
    else:
        sorted_df = df.orderBy(*(order or [])) if order else df
        csv_writer(sorted_df.coalesce(1), null_text="NULL").csv(path)


def read_back_counts(spark: SparkSession, path: str, report: str, by_scenario: bool, columns: list[str]) -> DataFrame:
    """(report_name, scenario_id, row_count) of the data rows written for a report."""
    text = StructType([StructField(c, StringType()) for c in columns if not (by_scenario and c == SCENARIO)])
    if by_scenario:
        text = text.add(StructField(SCENARIO, StringType()))
    rows = spark.read.schema(text).option("header", True).option("nullValue", "NULL").csv(path)
    if by_scenario:
        return rows.groupBy(F.col(SCENARIO).cast("string").alias(SCENARIO)).agg(F.count("*").alias("row_count")).select(
            F.lit(report).alias("report_name"), SCENARIO, "row_count"
        )
    return rows.agg(F.count("*").alias("row_count")).select(
        F.lit(report).alias("report_name"), F.lit(None).cast("string").alias(SCENARIO), "row_count"
    )


def desc_nl(c: str):
    return F.col(c).desc_nulls_last()


def asc_nl(c: str):
    return F.col(c).asc_nulls_last()


def report_pack(wh: Warehouse, folder: str) -> DataFrame:
    """Compute the twenty scenario reports for every scenario and write one ordered CSV each.

    The distinct rows of the nine tables are stored once below ``folder``
    and every report reads that copy, so the raw facts are deduplicated once
    rather than once per report. So is the order view, from which all reports
    on orders are made. The staged copies are removed when the pack is written. Returns (report_name,
    scenario_id, row_count) of the rows written; pooled reports (arrival,
    completion, order starts) have scenario_id NULL.
    """
    from fabkpi.plans import reports as R
    from fabkpi.plans import summary as S
    from fabkpi.plans import views as V
    from fabkpi.sources.store import remove_staged, stage_rows

    spark = wh.table("dim_scenario").sparkSession
    staged = f"{folder}/_rows-{uuid.uuid4().hex[:12]}"
    wh = stage_rows(wh, staged)
    V.work_order_lifecycle(wh).write.parquet(f"{staged}/_orders")
    life = spark.read.parquet(f"{staged}/_orders")
    lead = V.kpi_work_order_lead_time(life)
    # The summary feeds three reports: compute it once and read the stored copy.
    S.scenario_comparison(wh).write.mode("overwrite").parquet(f"{staged}/_summary")
    comparison = spark.read.parquet(f"{staged}/_summary")
    reports = {
        "scenario_kpis": (comparison, [], True),
        "scenario_comparison": (comparison, [], True),
        "scenario_summary_lookup": (comparison.select(*S.LOOKUP_COLUMNS), [], True),
        "arrival_rate": (R.arrival_rate(life), [], False),
        "completion_rate": (R.completion_rate(life), [], False),
        "order_starts_by_day": (R.order_starts_by_day(life), [asc_nl("start_date")], False),
        "machine_cycle_time": (R.machine_cycle_time(V.kpi_cycle_time_from_events(wh)), [asc_nl("machine_id")], True),
        "family_on_time_rate": (
            R.family_on_time_rate(V.kpi_work_order_ontime_delivery(life)),
            [asc_nl("on_time_delivery_rate")],
            True,
        ),
        "daily_throughput": (R.daily_throughput(V.kpi_throughput_daily(life)), [asc_nl("completion_date")], True),
        "family_throughput": (
            R.family_throughput(V.kpi_throughput_product(life)),
            [asc_nl("effective_yield_rate")],
            True,
        ),
        "machine_throughput": (R.machine_throughput(wh), [F.col("total_units_produced").desc_nulls_first()], True),
        "longest_work_orders": (R.longest_work_orders(lead), [asc_nl("rank_in_scenario")], True),
        "lead_time_by_family_priority": (
            R.lead_time_by_family_priority(lead),
            [F.col("avg_lead_time_days").desc_nulls_first()],
            True,
        ),
        "lead_time_by_completion_date": (R.lead_time_by_completion_date(lead), [asc_nl("completion_date")], True),
        "mean_time_between_failures": (R.mean_time_between_failures(wh), [asc_nl("machine_id")], True),
        "machine_downtime_ratio": (R.machine_downtime_ratio(wh), [desc_nl("downtime_ratio")], True),
        "flow_efficiency": (R.flow_efficiency(life), [asc_nl("flow_efficiency")], True),
        "machine_capacity_efficiency": (R.machine_capacity_efficiency(wh), [desc_nl("utilization_pct")], True),
        "machine_type_capacity_efficiency": (
            R.machine_type_capacity_efficiency(V.machine_utilization_pct(wh)),
            [F.col("avg").desc_nulls_first()],
            True,
        ),
        "bottleneck_machines": (R.bottleneck_machines(wh), [desc_nl("utilization_pct")], True),
    }
    frames = []
    for name, (df, order, by_scenario) in reports.items():
        path = f"{folder}/{name}"
        export_report(df, path, order, by_scenario)
        frames.append(read_back_counts(spark, path, name, by_scenario, df.columns))
    remove_staged(spark, staged)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_exported_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read back a table written by ``export_run`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).options(**CSV_TEXT).csv(path)
