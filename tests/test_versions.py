"""Published versions of the fact tables, against a plain replay of the deliveries."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from compare import data_dir
from plant_example import LOADED, warehouse
from pyspark.sql import functions as F

from fabkpi import queries as Q
from fabkpi.sources import versions
from fabkpi.sources.tables import FACTS, SCHEMAS, read_warehouse

def arrived():
    return F.to_date("created_at")



def _facts(wh):
    return {name: wh.table(name) for name in FACTS}


def _order(row):
    """Sorts an order's deliveries, the winning one last. Null comes first everywhere."""
    named = row.asDict()
    columns = ["created_at", "work_order_start_time", "work_order_end_time", "product_id", "planned_quantity", "target_yield_rate", "batch_size", "start_date", "due_date", "priority"]
    return [(named[c] is not None, named[c]) if named[c] is not None else (False,) for c in columns]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_a_plain_replay(spark, folder):
    root, held, arriving = data_dir(folder), defaultdict(set), defaultdict(list)
    wh = read_warehouse(spark, root)
    for name in FACTS:
        for row in set(wh.table(name).collect()):
            arriving[row.created_at and row.created_at.date()].append((name, row))
    arriving[min(d for d in arriving if d)] += arriving.pop(None, [])
    expected = set()
    for date in sorted(arriving):
        before = {key: set(rows) for key, rows in held.items()}
        for name, row in arriving[date]:
            held[name, row.scenario_id].add(row)
        for (name, scenario), rows in held.items():
            if name == "fact_work_order":
                best = {}
                for row in sorted(rows, key=_order):
                    best[row.work_order_id] = row
                rows.intersection_update(best.values())
            old = before.get((name, scenario), set())
            expected.add((date, name, scenario, len(rows), len(rows - old), len(old - rows)))
    assert {tuple(row) for row in Q.publish_deliveries(spark, root).collect()} == expected


def _redelivered(row, date, **changes):
    values = dict(zip(SCHEMAS["fact_work_order"].fieldNames(), row, strict=True))
    return tuple((values | changes | {"created_at": date}).values())


def test_readers_see_whole_versions(spark, scratch, monkeypatch):
    wh = warehouse(spark)
    first = LOADED.date()
    assert versions.publish(spark, scratch, _facts(wh), arrived()) == [first]
    assert versions.publish(spark, scratch, _facts(wh), arrived()) == []

    orders = wh.table("fact_work_order").where("scenario_id = 'S1' and work_order_id = 'W1'").first()
    days = [LOADED + dt.timedelta(days=n) for n in (1, 2, 3)]
    later = spark.createDataFrame([_redelivered(orders, day, priority=n) for n, day in enumerate(days, 1)], SCHEMAS["fact_work_order"])
    delivery = {"fact_work_order": later, "fact_quality_event": wh.table("fact_quality_event")}
    write, written = versions.publish_file, []

    def stops_after_one(spark, path, text):
        if written:
            raise InterruptedError
        written.append(path)
        write(spark, path, text)

    def priorities(version=None):
        rows = versions.read_version(spark, scratch, "fact_work_order", version)
        return Counter(row.priority for row in rows.where("scenario_id = 'S1' and work_order_id = 'W1'").collect())

    monkeypatch.setattr(versions, "publish_file", stops_after_one)
    with pytest.raises(InterruptedError):
        versions.publish(spark, scratch, delivery, arrived())
    assert list(versions.versions(spark, scratch)) == [first, days[0].date()] and priorities() == {1: 1}
    monkeypatch.setattr(versions, "publish_file", write)
    assert versions.publish(spark, scratch, delivery, arrived()) == [day.date() for day in days[1:]]
    assert [priorities(day.date()) for day in days] == [{1: 1}, {2: 1}, {3: 1}] and priorities(first) == {orders.priority: 1}
    assert versions.read_version(spark, scratch, "fact_quality_event").count() == wh.table("fact_quality_event").count()

    history = versions.version_history(spark, scratch).collect()
    versions.compact(spark, scratch)
    assert all(len(batches) == 1 for batches in versions.versions(spark, scratch).values())
    assert [priorities(day.date()) for day in days] == [{1: 1}, {2: 1}, {3: 1}] and priorities(first) == {orders.priority: 1}
    assert set(versions.version_history(spark, scratch).collect()) == set(history)

    with pytest.raises(ValueError, match="after version"):
        versions.publish(spark, scratch, {"fact_work_order": spark.createDataFrame([_redelivered(orders, days[0], priority=9)], later.schema)}, arrived())
    assert priorities() == {3: 1}
