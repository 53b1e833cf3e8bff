"""Catalog tables: creation, append, replace and refusal on built rows."""

from __future__ import annotations

import os

import pytest
from plant_example import warehouse
from pyspark.errors import AnalysisException

from fabkpi.sources import catalog
from fabkpi.sources.tables import SCHEMAS, TABLES


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_create_append_replace_fail(spark, scratch):
    ns = "plant_" + os.path.basename(scratch).replace("-", "_")
    names = catalog.create_warehouse(spark, ns, location=os.path.join(scratch, "db"))
    assert len(names) == len(TABLES)
    for name in TABLES:
        assert spark.table(catalog.table_name(ns, name)).count() == 0
        cols = spark.table(catalog.table_name(ns, name)).columns
        assert sorted(cols) == sorted(SCHEMAS[name].fieldNames())

    wh = warehouse(spark)
    catalog.load_tables(wh, ns)
    back = catalog.read_catalog_warehouse(spark, ns)
    for name in TABLES:
        assert back.table(name).schema == SCHEMAS[name]
        assert same(back.table(name), wh.table(name)), name

    orders = wh.table("fact_work_order")
    catalog.load_table(orders, "fact_work_order", ns, "append")
    assert spark.table(catalog.table_name(ns, "fact_work_order")).count() == 2 * orders.count()

    catalog.load_table(orders, "fact_work_order", ns, "replace")
    assert same(catalog.read_catalog_warehouse(spark, ns).table("fact_work_order"), orders)

    with pytest.raises(AnalysisException):
        catalog.load_table(orders, "fact_work_order", ns, "fail")
    with pytest.raises(ValueError):
        catalog.load_table(orders, "fact_work_order", ns, "upsert")


def test_missing_created_at_gets_load_time(spark, scratch):
    ns = "plant_" + os.path.basename(scratch).replace("-", "_")
    catalog.create_warehouse(spark, ns, location=os.path.join(scratch, "db"))
    rows = warehouse(spark).table("dim_machine").drop("created_at")
    catalog.load_table(rows, "dim_machine", ns)
    got = spark.table(catalog.table_name(ns, "dim_machine"))
    assert got.count() == rows.count() and got.where("created_at IS NULL").count() == 0
