"""Row numbers inside very large groups, computed on many tasks.

``row_number().over(Window.partitionBy(scenario))`` sorts a whole scenario in
one task. ``numbered`` range-partitions the rows on (group, order) instead,
so one large group spreads over many partitions; it saves that sorted layout
with ``checkpoint()`` (a reliable copy in the shared checkpoint folder, so
partition ids and in-partition positions stay fixed when tasks are retried),
counts rows per (partition, group), turns the counts into offsets over the
small count table, and adds each row's position inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.functions.columns import join_null_safe


def numbered(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group in ``order_cols`` order.

    The order must be total within a group for the numbering to be
    reproducible. NULL group values form a group of their own.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc() for c in group_cols] + list(order_cols)
    laid_out = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols).checkpoint()
    indexed = laid_out.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    counts = indexed.groupBy("_part", *group_cols).agg(
        F.count("*").alias("_cnt"), F.min("_pos").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group_cols, "_first", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_offset")
    )
    return (
        join_null_safe(indexed, offsets, ["_part", *group_cols])
        .withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + 1)
        .drop("_part", "_pos", "_first", "_offset")
    )
