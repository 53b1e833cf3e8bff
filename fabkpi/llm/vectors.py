"""Vector columns that several operations share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(table: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """`id`, `vector` (doubles) and `others` of the rows whose vector is neither null nor holds null or non-finite entries."""
    rows = table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), *others)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where(F.col("vector").isNotNull() & finite)


def matrix(column: pa.ListArray) -> np.ndarray:
    """One row per vector; all have the same length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usual_length(vectors: DataFrame, column: str) -> tuple[int, int]:
    """The length that most vectors of `column` have, the greater one on ties, and how many have it; zeros without rows."""
    lengths = vectors.groupBy(F.size(column).cast("long").alias("length")).count()
    found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return (found["length"], found["count"]) if found else (0, 0)
