"""Catalog tables: the nine run tables as named tables of one namespace.

``create_warehouse`` declares the namespace and its nine empty tables,
partitioned by scenario; ``load_table`` appends, replaces or refuses one
table's rows; ``load_tables`` loads a whole run parents first. Rows are
written by Spark's table writer, so a load is as parallel as the frame it
writes. The path-based warehouse in ``store`` adds quarantine, refusal per
scenario and restart-safe commits on top of the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabkpi.sources.tables import SCENARIO, SCHEMAS, TABLES, Warehouse

# Load modes and the Spark save mode each one uses.
MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}


def _ident(part: str) -> str:
    return "`" + part.replace("`", "``") + "`"


def table_name(namespace: str, name: str) -> str:
    return f"{_ident(namespace)}.{_ident(name)}"


def _columns_ddl(name: str) -> str:
    return ", ".join(f"{_ident(f.name)} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)


def create_warehouse(
    spark: SparkSession, namespace: str, location: str | None = None, drop_existing: bool = False
) -> list[str]:
    """Create the namespace and the nine empty tables, each partitioned by scenario.

    Existing tables are kept unless ``drop_existing`` is set. ``location``
    places the namespace's files; by default the catalog's warehouse folder is
    used. Returns the qualified table names in load order.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(namespace)}{where}")
    names = []
    for name in TABLES:
        qualified = table_name(namespace, name)
        if drop_existing:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified} ({_columns_ddl(name)}) USING parquet PARTITIONED BY ({SCENARIO})"
        )
        names.append(qualified)
    return names


def conform(df: DataFrame, name: str) -> DataFrame:
    """The declared columns of table ``name`` in declared order and types.

    A frame without ``created_at`` gets the load time, as a column default
    would give it; delivered values are kept.
    """
    if "created_at" not in df.columns:
        df = df.withColumn("created_at", F.localtimestamp())
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def load_table(df: DataFrame, name: str, namespace: str, mode: str = "append") -> None:
    """Load one table's rows into ``namespace.name``.

    ``append`` adds the rows, ``replace`` recreates the table with only these
    rows, and ``fail`` refuses when the table exists. Columns are matched by
    name and cast to the declared types.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    (
        conform(df, name)
        .write.mode(MODES[mode])
        .format("parquet")
        .partitionBy(SCENARIO)
        .saveAsTable(table_name(namespace, name))
    )


def load_tables(wh: Warehouse, namespace: str, mode: str = "append") -> None:
    """Load the nine tables of a run, parents before children."""
    for name in TABLES:
        load_table(wh.table(name), name, namespace, mode)


def read_catalog_warehouse(spark: SparkSession, namespace: str) -> Warehouse:
    """The nine catalog tables as a bundle, columns in declared order."""
    return Warehouse(
        {name: spark.table(table_name(namespace, name)).select(*SCHEMAS[name].fieldNames()) for name in TABLES}
    )


def load_table_jdbc(
    df: DataFrame, name: str, url: str, properties: dict, mode: str = "append", batch_size: int = 1000
) -> None:
    """Load one table into a database over JDBC, ``batch_size`` rows per insert batch.

    The target must already hold the declared tables when it enforces keys;
    parents are loaded before children by ``load_tables``-style ordering at
    the caller.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    conform(df, name).write.jdbc(url, name, mode=MODES[mode], properties={**properties, "batchsize": str(batch_size)})
