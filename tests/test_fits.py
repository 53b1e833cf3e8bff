"""Fits and generated order books against brute-force answers on built rows."""

from __future__ import annotations

import math
import random

import numpy as np

from fabkpi.operators.fits import weibull_mle
from fabkpi.operators.generate import generate_work_orders


def _weibull_shape(xs):
    lx = np.log(xs)

    def g(k):
        w = xs ** k
        return (w * lx).sum() / w.sum() - 1 / k - lx.mean()

    lo, hi = 1e-3, 1e3
    for _ in range(200):
        mid = math.sqrt(lo * hi)
        lo, hi = (mid, hi) if g(mid) < 0 else (lo, mid)
    k = math.sqrt(lo * hi)
    return k, float((xs ** k).mean() ** (1 / k))


def test_weibull_matches_bisection(spark):
    rnd = random.Random(11)
    rows = [("a", rnd.weibullvariate(900.0, 1.7)) for _ in range(300)]
    rows += [("b", rnd.weibullvariate(50.0, 0.6)) for _ in range(40)]
    rows += [("c", 5.0), ("c", 5.0), ("d", 3.0), ("e", -1.0), ("e", 4.0), ("e", 9.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in weibull_mle(df, ["g"], "x").collect()}
    for g in ("a", "b"):
        xs = np.array([x for k, x in rows if k == g])
        k, s = _weibull_shape(xs)
        assert math.isclose(got[g]["shape"], k, rel_tol=1e-4) and math.isclose(got[g]["scale"], s, rel_tol=1e-4)
    assert got["c"]["shape"] is None and got["d"]["shape"] is None and got["d"]["n"] == 1
    assert got["e"]["n"] == 2 and got["e"]["shape"] is not None


def test_weibull_fits_nearly_equal_and_far_spread_values(spark):
    rows = {"near": [100.0, 100.01, 100.02], "far": [1e-30, 1.0, 1e30, 1e280], "pair": [1.0, 1.0 + 1e-12]}
    df = spark.createDataFrame([(g, x) for g, xs in rows.items() for x in xs], "g string, x double")
    got = {r["g"]: r for r in weibull_mle(df, ["g"], "x").collect()}
    for g, xs in rows.items():
        y = np.array([math.log1p((x - max(xs)) / max(xs)) if x > max(xs) / 2 else math.log(x) - math.log(max(xs)) for x in xs])

        def rise(k, y=y):
            w = np.exp(k * y)
            return (w * y).sum() / w.sum() - y.mean() - 1 / k

        assert rise(got[g]["shape"] * 0.999) < 0 < rise(got[g]["shape"] * 1.001), g
        assert got[g]["scale"] > 0


def test_generated_orders_are_valid_and_repeatable(spark):
    products = spark.createDataFrame(
        [("S", 1, 0.8), ("S", 2, 0.9), ("T", 7, 0.5)], "scenario_id string, product_id bigint, target_yield_rate double"
    )
    existing = spark.createDataFrame(
        [("S", "WO-25000000041"), ("S", "odd-id"), ("T", "WO-2599")], "scenario_id string, work_order_id string"
    )
    a = generate_work_orders(products, existing, n=500, seed=3)
    b = generate_work_orders(products.repartition(3), existing.repartition(2), n=500, seed=3)
    rows = sorted(tuple(r) for r in a.collect())
    assert rows == sorted(tuple(r) for r in b.collect())
    assert len(rows) == 1000
    ids = {(r[0], r[1]) for r in rows}
    assert len(ids) == 1000 and ("S", "WO-25000000041") not in ids
    for r in a.collect():
        assert r["work_order_id"].startswith("WO-25") and r["work_order_id"][5:].isdigit()
        assert 100 <= r["planned_quantity"] <= 1999 and 0 <= r["priority"] <= 3
        assert 10 <= r["batch_size"] < max(11, r["planned_quantity"] // 2)
        assert 3 <= (r["due_date"] - r["start_date"]).days <= 20
        assert str(r["start_date"]) >= "2025-01-01" and str(r["start_date"]) <= "2025-12-01"
