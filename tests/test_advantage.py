"""The margins of chance around the star layout's advantage."""

from __future__ import annotations

import numpy as np
import pytest
from compare import rows_of

from martlet import jobs
from martlet.model import QUERY_TIMINGS
from martlet.operators import advantage


def log_of(runs: int, seed: int = 1):
    """Made-up times of three reports; a slow run slows all of its measurements."""
    random = np.random.default_rng(seed)
    rows = []
    for run in range(runs):
        slow = random.lognormal(0, 0.4)
        for report, base in (("a", 10.0), ("b", 30.0), ("c", 90.0)):
            for variant, factor in (("star", 1.0), ("snowflake", 1.3)):
                rows.append((len(rows), run, report, variant, float(base * factor * slow * random.lognormal(0, 0.5)), 1, None))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, QUERY_TIMINGS)


def test_improvement_matches_reference_sql(spark, folder, duck):
    got = {r[0]: r for r in rows_of(jobs.layout_advantage_interval(spark, folder))}
    want = {r[0]: r for r in duck.execute(advantage.ADVANTAGE_SQL).fetchall()}
    assert got.keys() == want.keys() == {"mean", "median"}
    for name, row in want.items():
        assert got[name][1] == row[1] and got[name][2] == pytest.approx(row[2], rel=1e-9)
        assert got[name][3] < got[name][2] < got[name][4]


def test_limits_agree_with_a_plain_bootstrap_and_do_not_depend_on_order(spark):
    rows = log_of(150)
    times = np.array([r[4] for r in rows]).reshape(150, 3, 2)
    random = np.random.default_rng(5)
    means = np.array([times[random.integers(0, 150, 150)].mean(0) for _ in range(20_000)])
    got = {r[0]: r for r in rows_of(advantage.advantage_interval(frame(spark, rows)))}
    for name, statistic in (("mean", np.mean), ("median", np.median)):
        per_layout = statistic(means, axis=1)
        low, high = np.percentile((per_layout[:, 1] / per_layout[:, 0] - 1) * 100, [2.5, 97.5])
        assert got[name][3:] == pytest.approx((low, high), abs=0.1 * (high - low))
    again = advantage.advantage_interval(frame(spark, rows[::-1] + rows[:50]).repartition(7))
    assert {r[0]: r for r in rows_of(again)} == got


def test_only_reports_timed_on_both_layouts_count(spark):
    nan = float("nan")
    rows = [
        (1, 1, "a", "star", 10.0, 1, None), (2, 1, "a", "snowflake", 15.0, 1, None), (2, 1, "a", "snowflake", 15.0, 1, None),
        (3, 2, "a", "star", nan, 1, None), (4, 2, "a", "star", -1.0, 1, None), (5, 2, "a", "star", float("inf"), 1, None),
        (6, 3, "A", "star", 99.0, 1, None), (7, 3, "a", "other", 99.0, 1, None), (8, 3, "a", "star", None, 1, None),
    ]
    got = rows_of(advantage.advantage_interval(frame(spark, rows), 10))
    assert sorted(got) == [("mean", 1, pytest.approx(50.0), None, None), ("median", 1, pytest.approx(50.0), None, None)]
    assert sorted(rows_of(advantage.advantage_interval(frame(spark, []), 10))) == [("mean", 0, None, None, None), ("median", 0, None, None, None)]
