"""Helpers to compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from fabkpi.sources.tables import TABLES


def data_dir(name: str) -> str:
    """One of the folders of test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def same_rows(spark_rows, duck_rows, rel=1e-6):
    """Compare two row multisets, tolerating float noise. Returns a message or ''."""
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        if len(ra) != len(rb):
            return f"width {len(ra)} != {len(rb)}"
        for va, vb in zip(ra, rb):
            if va is None or vb is None:
                if va is not vb and not (va is None and vb is None):
                    return f"null mismatch {ra} vs {rb}"
            elif isinstance(va, float) or isinstance(vb, float):
                if not math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=1e-6):
                    return f"value {va} != {vb} in {ra} vs {rb}"
            elif va != vb:
                return f"value {va!r} != {vb!r} in {ra} vs {rb}"
    return ""
