"""Scalar column helpers: the simulation clock, ratios and text normalization."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The simulation clock counts seconds from this date (midnight, no zone).
EPOCH = "2025-01-01"
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sim_day_index(t: str | Column) -> Column:
    """Zero-based simulation day of a clock value: floor(t / 86400); second 86,400 is day 1."""
    return F.floor(col_(t) / SECONDS_PER_DAY)


def sim_date(t: str | Column) -> Column:
    """Calendar date of a clock value: the epoch plus floor(t / 86400) days; NULL stays NULL."""
    return F.date_add(F.lit(EPOCH).cast("date"), sim_day_index(t).cast("int"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def positive_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den only when den > 0, else NULL."""
    return F.when(col_(den) > 0, ratio(num, den))


def normalized_text(c: str | Column) -> Column:
    """Trim, lower-case, and read any run of Unicode white space as one space."""
    return F.lower(F.trim(F.regexp_replace(col_(c), r"(?U)\s+", " ")))


def duration(end: str | Column, start: str | Column) -> Column:
    return col_(end) - col_(start)


def sum_or_null(c: Column) -> Column:
    """Sum that skips NULLs (Spark's sum already does; named for intent)."""
    return F.sum(c)


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on columns of the same names, in which NULL equals NULL."""
    right = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    equal = [left[key].eqNullSafe(right[f"_right_{key}"]) for key in keys]
    return left.join(right, reduce(and_, equal)).drop(*[f"_right_{key}" for key in keys])


def row_prints(columns: list[str]) -> list[Column]:
    """Two columns of 64-bit hashes, _print1 and _print2, that tell rows apart by the named columns.

    128 bits take far less memory than the values. Which values are NULL is hashed too, as a hash
    passes over a NULL.
    """
    values = [F.col(c) for c in columns]
    nulls = [value.isNull() for value in values]
    return [F.xxhash64(F.lit(seed), *nulls, *values).alias(f"_print{seed}") for seed in (1, 2)]
