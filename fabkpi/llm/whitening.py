"""Whitening of vectors with an exact covariance.

Entries become whole numbers, so that sums of squares from any number of tasks add up exactly. The
squares of each dimension and of each sum of two dimensions then give the covariance of the two, as
2ab = (a + b)^2 - a^2 - b^2.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabkpi.llm.vectors import finite_vectors, matrix, usual_length
from fabkpi.session import scratch_path

#: Steps of one unit, the whole number that zero becomes, and the largest distance from it in steps.
STEPS, ZERO, MOST = 64, 1_000_000, 1 << 40
SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _exact(x: np.ndarray, most: int) -> np.ndarray:
    """`x` in a type that holds the sum of its squares: Python's own numbers where 64 bits don't."""
    return x if most * most * max(1, x.size) < 1 << 63 else x.astype(object)


def _column_sums(whole: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The sums over all rows of `whole` of what `measure` returns for a block of them, already summed over the block."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(matrix(batch.column(0)))
        if not isinstance(total, int):
            exact = pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0)) if kind != "double" else pa.array(total)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), exact], names=["at", "total"])

    sums = whole.mapInArrow(add, f"at int, total {kind}").groupBy("at").agg(F.sum("total").alias("total"))
    return [row["total"] for row in sums.orderBy("at").collect()]


def _squares(middle: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Squares of the centred values of each dimension, then of the sums of each dimension and a later one."""

    def measure(x: np.ndarray) -> np.ndarray:
        centred = x - middle
        centred = _exact(centred, 2 * int(np.abs(centred).max()))
        sums = [(centred**2).sum(axis=0)]
        for i in range(centred.shape[1] - 1):
            sums.append(((centred[:, i + 1 :] + centred[:, i : i + 1]) ** 2).sum(axis=0))
        return np.concatenate(sums).astype(object)

    return measure


def covariance(squares: list[int], rest: list[int], n: int) -> np.ndarray:
    """The covariance with divisor `n`, each entry rounded once.

    `squares` are those of `_squares`, and `rest` is what the centred values of each dimension sum up to.
    """
    d = len(rest)
    alone = [n * squares[i] - rest[i] ** 2 for i in range(d)]
    found, at = np.diag([x / n**2 for x in alone]), d
    for i in range(d):
        for j in range(i + 1, d):
            both = n * squares[at] - (rest[i] + rest[j]) ** 2
            found[i, j] = found[j, i] = (both - alone[i] - alone[j]) / (2 * n**2)
            at += 1
    return found


def whiten(table: DataFrame, components: int = 16, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per row and component: its whitened value, beside figures about the row and the fit.

    An entry c counts as floor(64 c) + 1,000,000. The fit takes every distinct vector of these once: `n` of them.
    `deviation` sums the squares of n times the entry less the dimension's sum, null where 64 bits can't hold it.
    `explained` is the component's share of the variance, and `identity_error` how far the covariance of all
    whitened vectors of the fit is from the identity. A component without variance has null `whitened`.
    Rows repeat as they do in `table`, null ids stay, and other columns are left out. Rows are dropped whose vector
    is null, of another length than most, or holds null or non-finite entries. Entries beyond 2^40 steps count as that.
    """
    spark = table.sparkSession
    steps = lambda c: F.floor(F.greatest(F.least(c * STEPS, F.lit(float(MOST))), F.lit(-float(MOST)))) + ZERO
    rows = finite_vectors(table, id_column, vector_column).select("id", F.transform("vector", steps).alias("whole"))
    path = scratch_path(spark, "whole-vectors")
    rows.select("whole").distinct().write.parquet(path)
    length, _ = usual_length(spark.read.parquet(path), "whole")
    usual = F.size("whole") == length
    distinct = spark.read.parquet(path).where(usual)
    kind = rows.schema["id"].dataType.simpleString()
    if not length:
        return spark.createDataFrame([], f"{id_column} {kind}, {SCHEMA}")

    n, *sums = map(int, _column_sums(distinct, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "decimal(38,0)"))
    middle = [round(s / n) for s in sums]
    rest = [s - n * m for s, m in zip(sums, middle, strict=True)]
    middle = np.array(middle)
    matter = covariance([int(x) for x in _column_sums(distinct, _squares(middle), "decimal(38,0)")], rest, n)
    values, axes = np.linalg.eigh(matter)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = values > length * np.finfo(float).eps * max(values[0], 0)
    project = np.where(varied, axes / np.sqrt(np.where(varied, values, 1)), np.nan)
    offset = np.array([r / n for r in rest])
    transform = lambda x: ((x - middle) - offset) @ project

    def products(x: np.ndarray) -> np.ndarray:
        white = transform(x)[:, varied]
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    error = None
    if varied.any():
        k, found = int(varied.sum()), np.array(_column_sums(distinct, products, "double")) / n
        error = float(np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max())
    explained = values / np.trace(matter) if varied.any() else np.full(len(values), np.nan)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, k = matrix(batch.column("whole")), len(values)
            far = x - middle
            far = _exact(far, n * (int(np.abs(far).max()) + 1)) * n - np.array(rest)
            deviation = pa.array([d if d < 1 << 63 else None for d in (far**2).sum(axis=1).tolist()], pa.int64())
            each, size = pa.array(np.repeat(np.arange(len(x)), k)), len(x) * k
            columns = [
                batch.column("id").take(each),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(size, n)),
                deviation.take(each),
                pa.array(transform(x).ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x)), from_pandas=True),
                pa.array([error] * size, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *(part.split()[0] for part in SCHEMA.split(", "))])

    return rows.where(usual).mapInArrow(emit, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_column)
