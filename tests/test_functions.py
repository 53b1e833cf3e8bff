"""Distributed helpers against brute-force answers on small built rows, odd rows included."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fabkpi.functions.columns import normalized_text, sim_date
from fabkpi.functions.quantiles import approx_nearest_rank, exact_percentiles
from fabkpi.functions.ranking import numbered
from fabkpi.functions.running import max_before, running_sum


def _values(seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 7), ("d", 400), (None, 30)):
        for _ in range(n):
            rows.append((g, float(rnd.choice([rnd.randint(0, 20), rnd.random() * 100]))))
    rows += [("b", None), ("e", None)]
    return rows


@pytest.mark.parametrize("accuracy", [10_000, 100, 20])
def test_exact_percentiles_match_numpy(spark, accuracy):
    rows = _values()
    df = spark.createDataFrame(rows, "g string, x double")
    probs = {"p0": 0.0, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "x", probs, "n", accuracy=accuracy).collect()}
    for g in ("a", "b", "c", "d", None):
        xs = np.array([x for k, x in rows if k == g and x is not None])
        assert got[g]["n"] == len(xs)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.percentile(xs, p * 100)), rel=1e-12, abs=1e-12), (g, name)
    assert "e" not in got


def test_approx_nearest_rank_is_observed_and_close(spark):
    rows = [("s", float(v)) for v in range(1, 1001)]
    df = spark.createDataFrame(rows, "scenario_id string, x double")
    r = approx_nearest_rank(df, ["scenario_id"], "x", {"q90": 0.9}).first()
    assert r["num_orders"] == 1000 and abs(r["q90"] - 900) <= 10 and r["q90"] == int(r["q90"])


def test_numbered_equals_window_row_number(spark):
    rnd = random.Random(5)
    rows = [("big" if rnd.random() < 0.7 else f"s{rnd.randint(0, 3)}", rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, k int, id int")
    order = [F.col("k").asc(), F.col("id").asc()]
    got = {r["id"]: r["rn"] for r in numbered(df, ["grp"], order, "rn", partitions=7).collect()}
    w = Window.partitionBy("grp").orderBy("k", "id")
    want = {r["id"]: r["rn"] for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_running_sum_and_max_before(spark):
    rnd = random.Random(7)
    rows = [("m", float(t), rnd.choice([-1, 1, 2]), float(t + rnd.randint(0, 200000))) for t in
            sorted(rnd.sample(range(0, 2_000_000), 500))]
    df = spark.createDataFrame(rows, "grp string, t double, d int, e double")
    day = F.floor(F.col("t") / 86400)
    got = {r["t"]: (r["run"], r["prev"]) for r in
           max_before(running_sum(df, ["grp"], ["t"], "d", "run", day), ["grp"], ["t"], "e", "prev", day).collect()}
    run, prev = 0, None
    for _, t, d, e in rows:
        run += d
        assert got[t][0] == run
        assert got[t][1] == prev
        prev = e if prev is None else max(prev, e)


def test_text_and_clock(spark):
    # made-up failure labels with odd spacing for the test
    df = spark.createDataFrame([("  Vacuum Seal  LEAK ",), ("vacuum seal leak",), (None,)], "t string")
    assert [r[0] for r in df.select(normalized_text("t")).collect()] == ["vacuum seal leak", "vacuum seal leak", None]
    t = spark.createDataFrame([(0.0,), (86399.9,), (86400.0,), (None,)], "t double")
    assert [str(r[0]) for r in t.select(sim_date("t")).collect()] == ["2025-01-01", "2025-01-01", "2025-01-02", "None"]


def test_rows_without_a_group_value_are_kept(spark):
    rows = [("a", 1, 5), ("a", 2, 6), (None, 1, 7), (None, 90000, 8)]
    df = spark.createDataFrame(rows, "scenario_id string, t long, n long")
    day = F.floor(F.col("t") / 86400)
    summed = running_sum(df, ["scenario_id"], ["t"], "n", "total", day)
    assert {(r.scenario_id, r.t): r.total for r in summed.collect()} == {("a", 1): 5, ("a", 2): 11, (None, 1): 7, (None, 90000): 15}
    counted = numbered(df, ["scenario_id"], [F.col("t").asc()])
    assert {(r.scenario_id, r.t): r.row_number for r in counted.collect()} == {("a", 1): 1, ("a", 2): 2, (None, 1): 1, (None, 90000): 2}
