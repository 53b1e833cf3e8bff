"""The nine run tables: declared schemas, keys, parent links and the bundle.

Every table carries ``scenario_id``; ids restart per scenario, so every key,
join and group below includes it.
"""

from __future__ import annotations

import re

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SCENARIO = "scenario_id"

# Tables in load order: parents before children.
TABLES = (
    "dim_scenario",
    "dim_machine",
    "dim_product",
    "dim_process",
    "dim_process_route",
    "fact_work_order",
    "fact_production_event",
    "fact_downtime_event",
    "fact_quality_event",
)
DIMENSIONS = TABLES[:5]
FACTS = TABLES[5:]
ORDER_KEY = ["scenario_id", "work_order_id"]

_DDL = {
    "dim_scenario": "scenario_id string, scenario_name string, interarrival_mean_sec double, "
    "wip_limit int, wip_poll_interval int, sim_horizon_days int, created_at timestamp_ntz",
    "dim_machine": "machine_id bigint, machine_type string, ideal_cycle_time int, install_date date, "
    "scenario_id string, created_at timestamp_ntz",
    "dim_product": "product_id bigint, product_name string, product_family string, "
    "target_yield_rate decimal(5,4), sample_per_yield decimal(4,2), scenario_id string, "
    "created_at timestamp_ntz",
    "dim_process": "process_id bigint, process_name string, product_id bigint, scenario_id string, "
    "created_at timestamp_ntz",
    "dim_process_route": "process_route_id bigint, process_id bigint, step_number int, "
    "machine_type string, step_cycle_time int, scenario_id string, created_at timestamp_ntz",
    "fact_work_order": "work_order_id string, product_id bigint, planned_quantity int, "
    "target_yield_rate decimal(5,4), batch_size int, start_date date, due_date date, priority int, "
    "work_order_start_time double, work_order_end_time double, scenario_id string, "
    "created_at timestamp_ntz",
    "fact_production_event": "event_id bigint, work_order_id string, machine_id bigint, "
    "process_id bigint, process_route_id bigint, step_number int, batch_id bigint, "
    "process_start double, process_end double, ideal_cycle_time int, actual_cycle_time double, "
    "event_status string, scenario_id string, created_at timestamp_ntz",
    "fact_downtime_event": "downtime_id bigint, work_order_id string, process_id bigint, "
    "process_route_id bigint, machine_id bigint, failure_type string, usage_duration double, "
    "failure_start double, failure_end double, scenario_id string, created_at timestamp_ntz",
    "fact_quality_event": "quality_id bigint, work_order_id string, machine_id bigint, "
    "process_id bigint, process_route_id bigint, step_number int, batch_id bigint, "
    "initial_quantity bigint, units_approved bigint, units_scrapped bigint, event_time double, "
    "scenario_id string, created_at timestamp_ntz",
}

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "decimal(5,4)": DecimalType(5, 4),
    "decimal(4,2)": DecimalType(4, 2),
}


def _schema(ddl: str) -> StructType:
    fields = re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", ddl)
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {name: _schema(ddl) for name, ddl in _DDL.items()}

# The key column besides scenario_id: each table's first column.
KEY = {name: SCHEMAS[name].fieldNames()[0] for name in TABLES}

# Columns allowed to be NULL; every other column is required.
OPTIONAL = {
    name: {"created_at"}
    | ({"target_yield_rate"} if name == "fact_work_order" else set())
    | ({"sim_horizon_days"} if name == "dim_scenario" else set())
    for name in TABLES
}


def required_columns(name: str) -> list[str]:
    return [c for c in SCHEMAS[name].fieldNames() if c not in OPTIONAL[name]]


# Parent links (child table, child column, parent table); the parent column is
# the parent's key, and both sides also match on scenario_id.
LINKS: tuple[tuple[str, str, str], ...] = (
    tuple((t, SCENARIO, "dim_scenario") for t in TABLES[1:])
    + (
        ("dim_process", "product_id", "dim_product"),
        ("dim_process_route", "process_id", "dim_process"),
        ("fact_work_order", "product_id", "dim_product"),
    )
    + tuple(
        (t, col, parent)
        for t in ("fact_production_event", "fact_downtime_event", "fact_quality_event")
        for col, parent in (
            ("work_order_id", "fact_work_order"),
            ("machine_id", "dim_machine"),
            ("process_id", "dim_process"),
            ("process_route_id", "dim_process_route"),
        )
    )
)


# Characters Spark escapes in partition directory names.
_PATH_ESCAPES = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(0x20)} | {"\x7f"}


# How exported tables are written and read as CSV, so that every value comes back as it was:
# times to the microsecond, NULL apart from empty text, and line breaks, quotes and spaces kept.
# Only a text that is itself the NULL marker reads back as NULL.
CSV_TEXT = {
    "header": "true",
    "nullValue": "\\N",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def partition_dir(table_dir: str, value: str | None, column: str = SCENARIO) -> str:
    """Directory of one partition value, escaped the way Spark names it."""
    if value is None:
        return f"{table_dir.rstrip('/')}/{column}=__HIVE_DEFAULT_PARTITION__"
    escaped = "".join(f"%{ord(ch):02X}" if ch in _PATH_ESCAPES else ch for ch in value)
    return f"{table_dir.rstrip('/')}/{column}={escaped}"


def table_path(root: str, name: str, layout: str = "files", fmt: str = "parquet") -> str:
    """Where a table lives: ``root/name.<fmt>`` as delivered or exported, ``root/name`` in a warehouse."""
    return f"{root.rstrip('/')}/{name}.{fmt}" if layout == "files" else f"{root.rstrip('/')}/{name}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    scenario_id: str | None = None,
    layout: str = "files",
    fmt: str = "parquet",
) -> DataFrame:
    """Typed scan of one table; a scenario filter reaches the scan (or prunes partitions)."""
    reader = spark.read.schema(SCHEMAS[name]).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_TEXT)
    df = reader.load(table_path(root, name, layout, fmt))
    df = df.select(*SCHEMAS[name].fieldNames())
    if scenario_id is not None:
        df = df.where(F.col(SCENARIO) == F.lit(scenario_id))
    return df


def order_winner_columns() -> list[Column]:
    """Sort order that puts the winning delivery of a work order first.

    Latest created_at wins (NULL oldest); ties go to the later release, then to
    the larger end time and then the larger other values, in the order below
    (NULL smallest), so that rows left tied are equal.
    """
    return [
        F.col("created_at").desc_nulls_last(),
        F.col("work_order_start_time").desc_nulls_last(),
        F.col("work_order_end_time").desc_nulls_last(),
        F.col("product_id").desc_nulls_last(),
        F.col("planned_quantity").desc_nulls_last(),
        F.col("target_yield_rate").desc_nulls_last(),
        F.col("batch_size").desc_nulls_last(),
        F.col("start_date").desc_nulls_last(),
        F.col("due_date").desc_nulls_last(),
        F.col("priority").desc_nulls_last(),
    ]


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    ``row_number() == 1`` lets Spark insert a per-partition group limit before
    the shuffle, so repeated keys are collapsed map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _dimension_order(name: str) -> list[Column]:
    rest = [c for c in SCHEMAS[name].fieldNames() if c not in (SCENARIO, KEY[name], "created_at")]
    return [F.col("created_at").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


@dataclass
class Warehouse:
    """The nine tables of one or more runs.

    ``raw`` holds the tables as read. ``clean`` marks tables already
    deduplicated on ingest, so ``rows`` can skip the distinct.
    """

    raw: dict[str, DataFrame]
    clean: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        return self.raw[name]

    def rows(self, name: str) -> DataFrame:
        """Distinct rows: rows identical in every column count once."""
        if self.clean:
            return self.raw[name]
        if ("rows", name) not in self._cache:
            self._cache[("rows", name)] = self.raw[name].distinct()
        return self._cache[("rows", name)]

    def dim(self, name: str) -> DataFrame:
        """A dimension with one row per key (latest created_at), for lookups that must not fan out."""
        if ("dim", name) not in self._cache:
            keys = [SCENARIO] if name == "dim_scenario" else [SCENARIO, KEY[name]]
            self._cache[("dim", name)] = latest_per_key(self.raw[name], keys, _dimension_order(name))
        return self._cache[("dim", name)]

    def orders(self) -> DataFrame:
        """Work orders, one per (scenario_id, work_order_id): the winning delivery."""
        if "orders" not in self._cache:
            self._cache["orders"] = latest_per_key(
                self.raw["fact_work_order"], [SCENARIO, "work_order_id"], order_winner_columns()
            )
        return self._cache["orders"]

    def scenarios(self) -> list[str | None]:
        """Every scenario that any of the tables has rows of, None (rows without one) first."""
        ids = self.raw[TABLES[0]].select(SCENARIO).distinct()
        for name in TABLES[1:]:
            ids = ids.unionByName(self.raw[name].select(SCENARIO).distinct())
        return sorted((r[0] for r in ids.distinct().collect()), key=lambda s: (s is not None, s or ""))

    def only(self, scenario_id: str) -> "Warehouse":
        """The same bundle restricted to one scenario."""
        return Warehouse(
            {n: df.where(F.col(SCENARIO) == F.lit(scenario_id)) for n, df in self.raw.items()},
            clean=self.clean,
        )

    def restrict(self, scenarios: list[str | None]) -> "Warehouse":
        """The same bundle restricted to a list of scenarios; None stands for rows without one."""
        named = F.col(SCENARIO).isin([s for s in scenarios if s is not None])
        wanted = named | F.col(SCENARIO).isNull() if None in scenarios else named
        return Warehouse(
            {n: df.where(wanted) for n, df in self.raw.items()},
            clean=self.clean,
        )


def read_warehouse(
    spark: SparkSession,
    root: str,
    scenario_id: str | None = None,
    layout: str = "files",
    fmt: str = "parquet",
    clean: bool = False,
) -> Warehouse:
    """Read all nine tables of a run folder (``files``) or a warehouse (``warehouse``)."""
    return Warehouse(
        {n: read_table(spark, root, n, scenario_id, layout, fmt) for n in TABLES},
        clean=clean,
    )
