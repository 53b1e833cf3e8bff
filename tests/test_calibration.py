"""Yields by machine and settings learnt from recorded runs, against plain versions over whole tables."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from compare import data_dir

from fabkpi import queries as Q
from fabkpi.operators.fits import gamma_shape
from fabkpi.sources.tables import SCENARIO, read_warehouse


def _near(value):
    return value if value is None else pytest.approx(value, rel=1e-6)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_yield_commonality_matches_plain_groups(spark, folder):
    root = data_dir(folder)
    yields = {
        (r[SCENARIO], r.work_order_id): r.effective_yield_rate
        for r in Q.work_order_lifecycle(spark, root).collect()
        if r.work_order_end_time is not None and r.effective_yield_rate is not None
    }
    passed = defaultdict(set)
    for r in read_warehouse(spark, root).table("fact_production_event").collect():
        if (r[SCENARIO], r.work_order_id) in yields and r.machine_id is not None:
            passed[r[SCENARIO], r.process_route_id].add((r.machine_id, r.work_order_id))
    got = {(r[SCENARIO], r.process_route_id, r.machine_id): r for r in Q.yield_commonality(spark, root).collect()}
    assert set(got) == {(*step, machine) for step, pairs in passed.items() for machine, _ in pairs}
    for (scenario, route, machine), r in got.items():
        pairs = passed[scenario, route]
        here = {order for m, order in pairs if m == machine}
        groups = [[yields[scenario, order] for order in orders] for orders in (here, {order for _, order in pairs} - here)]
        means = [statistics.fmean(g) if g else None for g in groups]
        assert (r.orders, r.other_orders) == tuple(map(len, groups))
        assert (r.mean_yield, r.other_mean_yield) == tuple(map(_near, means))
        score = None
        if min(map(len, groups)) > 1 and any(len(set(g)) > 1 for g in groups):
            score = (means[0] - means[1]) / math.sqrt(sum(statistics.variance(g) / len(g) for g in groups))
        assert r.score == (score if score is None else pytest.approx(score, rel=1e-6, abs=1e-9))


def test_gamma_shape_is_the_most_likely_one():
    for shape in (0.02, 0.7, 1.0, 35.0, 2e5):
        step = 1e-4 * shape
        slope = (math.lgamma(shape + step) - math.lgamma(shape - step)) / (2 * step)
        assert gamma_shape(np.array([math.log(shape) - slope]))[0] == pytest.approx(shape, rel=1e-2 if shape > 1e4 else 1e-5)


def test_run_settings_match_the_recorded_data(spark):
    root = data_dir("odd")
    wh = read_warehouse(spark, root)
    got = {r[SCENARIO]: r for r in Q.calibrate_run_config(spark, root).collect()}
    assert set(got) == {r[0] for r in wh.table("dim_scenario").select(SCENARIO).collect()}
    orders, noise, repairs = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in wh.orders().collect():
        orders[r[SCENARIO]].append(r.work_order_start_time)
    for r in set(wh.table("fact_production_event").collect()):
        if (r.actual_cycle_time or 0) > 0 and (r.ideal_cycle_time or 0) > 0:
            noise[r[SCENARIO]].append(r.actual_cycle_time / r.ideal_cycle_time)
    for r in set(wh.table("fact_downtime_event").collect()):
        if r.failure_start is not None and r.failure_end is not None and r.failure_end > r.failure_start:
            repairs[r[SCENARIO]].append(math.log((r.failure_end - r.failure_start) / 60))
    for scenario, r in got.items():
        times = sorted(set(orders[scenario]))
        gaps = np.diff(times)
        assert r.mean_group_size == pytest.approx(len(orders[scenario]) / len(times))
        assert r.arrival_shape * r.arrival_scale == pytest.approx(gaps.mean())

        def likelihood(shape):
            scale = gaps.mean() / shape
            return ((shape - 1) * np.log(gaps) - gaps / scale).sum() - len(gaps) * (math.lgamma(shape) + shape * math.log(scale))

        assert likelihood(r.arrival_shape) > max(likelihood(0.99 * r.arrival_shape), likelihood(1.01 * r.arrival_shape))
        some = noise[scenario]
        assert (r.noise_mean, r.noise_sd) == (_near(statistics.fmean(some)), _near(statistics.stdev(some)))
        assert (r.noise_min, r.noise_max) == (min(some), max(some))
        assert (r.repair_minutes, r.repair_sigma) == (_near(math.exp(statistics.fmean(repairs[scenario]))), _near(statistics.stdev(repairs[scenario])))
        assert 3 <= r.min_steps <= r.max_steps <= 9
