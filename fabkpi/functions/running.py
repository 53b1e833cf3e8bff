"""Running aggregates over very large ordered groups.

A window partitioned only by scenario (or by machine) runs as one task per
group. These helpers split each group into buckets that are monotone in the
sort order (for example the simulation day), total each bucket, carry the
totals forward over the small per-bucket table, and finish with a window
inside each bucket. The work is spread over (group, bucket) tasks, and the
result equals the single-window result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabkpi.functions.columns import join_null_safe

_BEFORE = Window.unboundedPreceding


def running_sum(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    value: str,
    name: str,
    bucket: Column,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows up to and including this one.

    ``bucket`` must not decrease along ``order_cols`` within a group. NULL
    group values form a group of their own.
    """
    d = df.withColumn("_bucket", bucket)
    totals = d.groupBy(*group_cols, "_bucket").agg(F.sum(value).alias("_total"))
    wb = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(_BEFORE, -1)
    carry = totals.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_total").over(wb), F.lit(0)).alias("_carry")
    )
    wi = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(_BEFORE, 0)
    return (
        join_null_safe(d, carry, [*group_cols, "_bucket"])
        .withColumn(name, F.col("_carry") + F.sum(value).over(wi))
        .drop("_bucket", "_carry")
    )


def max_before(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    value: str,
    name: str,
    bucket: Column,
) -> DataFrame:
    """Add ``name`` = largest ``value`` among rows strictly before this one (NULL for the first)."""
    d = df.withColumn("_bucket", bucket)
    maxima = d.groupBy(*group_cols, "_bucket").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(_BEFORE, -1)
    carry = maxima.select(*group_cols, "_bucket", F.max("_bmax").over(wb).alias("_carry"))
    wi = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols).rowsBetween(_BEFORE, -1)
    return (
        join_null_safe(d, carry, [*group_cols, "_bucket"])
        .withColumn(name, F.greatest(F.col("_carry"), F.max(value).over(wi)))
        .drop("_bucket", "_carry")
    )
