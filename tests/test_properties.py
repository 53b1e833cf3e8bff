"""Properties on generated rows: results match brute force, whatever the data,
the number of shuffle partitions or the other scenarios present."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import data_dir
from fabkpi.functions.quantiles import exact_percentiles
from fabkpi.functions.running import running_sum
from fabkpi.operators import flow
from fabkpi.plans import summary
from fabkpi.sources.tables import read_warehouse

FEW = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FEW
@given(st.lists(st.one_of(st.none(), st.integers(-3, 60)), min_size=1, max_size=25), st.integers(1, 6))
def test_split_batches_add_up(spark, quantities, max_batches):
    rows = [("s", f"o{i}", q) for i, q in enumerate(quantities)]
    orders = spark.createDataFrame(rows, "scenario_id string, work_order_id string, planned_quantity int")
    got: dict[str, list[tuple[int, int]]] = {}
    for r in flow.split_batches(orders, max_batches).collect():
        got.setdefault(r["work_order_id"], []).append((r["batch_number"], r["batch_quantity"]))
    for _, oid, q in rows:
        if q is None or q <= 0:
            assert oid not in got
            continue
        n = min(max_batches, q)
        batches = sorted(got[oid])
        assert [b for b, _ in batches] == list(range(1, n + 1))
        sizes = [s for _, s in batches]
        assert sum(sizes) == q and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


@FEW
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 12).map(float))),
        min_size=1,
        max_size=300,
    )
)
def test_windowed_percentiles_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double")
    probs = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    got = {r["g"]: r for r in exact_percentiles(df, ["g"], "x", probs, "n", accuracy=100).collect()}
    for g in {k for k, _ in rows}:
        xs = np.array([x for k, x in rows if k == g and x is not None])
        if len(xs) == 0:
            assert g not in got
            continue
        assert got[g]["n"] == len(xs)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.percentile(xs, p * 100)), abs=1e-9), (g, name)


@FEW
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 5 * 86400), st.integers(-2, 3)), max_size=80))
def test_running_sum_matches_cumulative_sum(spark, rows):
    rows = [(g, float(t), d, i) for i, (g, t, d) in enumerate(rows)]
    df = spark.createDataFrame(rows, "g string, t double, d int, i int")
    day = F.floor(F.col("t") / 86400)
    got = {r["i"]: r["run"] for r in running_sum(df, ["g"], ["t", "i"], "d", "run", day).collect()}
    for g in ("x", "y"):
        run = 0
        for _, _, d, i in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[3])):
            run += d
            assert got[i] == run


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["wip_timeline", "release_groups", "step_queue_wait"])
def test_shuffle_partitions_change_nothing(spark, name):
    wh = read_warehouse(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(getattr(flow, name)(wh)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_other_scenarios_change_no_summary_row(spark):
    wh = read_warehouse(spark, data_dir("sf0.001"))
    whole = {r["scenario_id"]: r for r in summary.scenario_comparison(wh).collect()}
    assert whole
    for s, row in whole.items():
        alone = summary.scenario_comparison(wh.only(s)).collect()
        assert len(alone) == 1
        for col, v in row.asDict().items():
            w = alone[0][col]
            if isinstance(v, float) and w is not None:
                assert v == pytest.approx(w, rel=1e-9), (s, col)
            else:
                assert v == w, (s, col)


def test_wip_bucket_width_changes_nothing(spark):
    wh = read_warehouse(spark, data_dir("sf0.001"))
    assert _rows(flow.wip_timeline(wh, 60)) == _rows(flow.wip_timeline(wh, 86400)) == _rows(flow.wip_timeline(wh, 7))
