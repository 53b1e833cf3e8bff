"""Synthetic order books for dispatch and release studies.

Every random draw is a hash of (seed, scenario, order number, field), so the
rows do not depend on partitioning or on the number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.sources.tables import SCENARIO

ID_PREFIX = "WO-25"
FIRST_START = "2025-01-01"
START_SPAN_DAYS = 335  # start dates 2025-01-01 .. 2025-12-01
CHUNK = 100_000


def _draw(seed: int, field: str, modulus: Column | int) -> Column:
    h = F.xxhash64(F.lit(seed), F.col(SCENARIO), F.col("_i"), F.lit(field))
    return F.pmod(h, modulus if isinstance(modulus, Column) else F.lit(modulus))


def generate_work_orders(products: DataFrame, existing: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """n new orders per scenario of ``products``, with ids unused by ``existing`` orders.

    Ids are 'WO-25' followed by a number above the scenario's largest
    existing number (nine digits, zero padded, or more when needed). Each
    order draws a product uniformly, a start date in 2025-01-01..2025-12-01,
    a due date 3 to 20 days later, a quantity of 100..1,999, a batch size from
    10 up to but excluding max(11, quantity div 2) and a priority of 0..3.
    Rows are produced in chunks of 100,000 per task.
    """
    prods = products.select(SCENARIO, "product_id", "target_yield_rate").distinct()
    w = Window.partitionBy(SCENARIO).orderBy("product_id")
    catalog = prods.withColumn("_pick", F.row_number().over(w) - 1)
    sizes = prods.groupBy(SCENARIO).agg(F.count("*").alias("_m"))
    suffix = F.regexp_extract(F.col("work_order_id"), r"^WO-25(\d+)$", 1)
    offsets = (
        existing.select(SCENARIO, F.when(suffix != "", suffix.try_cast("bigint")).alias("_num"))
        .groupBy(SCENARIO)
        .agg(F.max("_num").alias("_max"))
    )
    chunks = (n + CHUNK - 1) // CHUNK
    base = (
        sizes.join(offsets, SCENARIO, "left")
        .withColumn("_offset", F.coalesce("_max", F.lit(0)))
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(max(chunks - 1, 0)))))
        .repartition(SCENARIO, "_chunk")
        .withColumn(
            "_i",
            F.explode(
                F.sequence(
                    F.col("_chunk") * CHUNK + 1,
                    F.least(F.lit(n), (F.col("_chunk") + 1) * CHUNK),
                )
            ),
        )
        .where(F.lit(n) > 0)
    )
    qty = (F.lit(100) + _draw(seed, "quantity", 1900)).cast("int")
    number = (F.col("_offset") + F.col("_i")).cast("string")
    rows = base.select(
        SCENARIO,
        "_i",
        F.concat(F.lit(ID_PREFIX), F.when(F.length(number) < 9, F.lpad(number, 9, "0")).otherwise(number)).alias(
            "work_order_id"
        ),
        _draw(seed, "product", F.col("_m")).alias("_pick"),
        qty.alias("planned_quantity"),
        F.date_add(F.lit(FIRST_START).cast("date"), _draw(seed, "start", START_SPAN_DAYS).cast("int")).alias(
            "start_date"
        ),
        (F.lit(3) + _draw(seed, "due", 18)).cast("int").alias("_due_after"),
        _draw(seed, "priority", 4).cast("int").alias("priority"),
    )
    rows = rows.withColumn(
        "batch_size",
        (
            F.lit(10)
            + F.pmod(
                F.xxhash64(F.lit(seed), F.col(SCENARIO), F.col("_i"), F.lit("batch")),
                F.greatest(F.lit(11), F.floor(F.col("planned_quantity") / 2)) - 10,
            )
        ).cast("int"),
    )
    return rows.join(catalog, [SCENARIO, "_pick"]).select(
        SCENARIO,
        "work_order_id",
        "product_id",
        "planned_quantity",
        "target_yield_rate",
        "batch_size",
        "start_date",
        F.date_add("start_date", F.col("_due_after")).alias("due_date"),
        "priority",
    )
