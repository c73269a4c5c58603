"""Pace ratings against a direct least-squares solution."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.operators.ratings import _met, pace_ratings
from pitwall.operators.telemetry import fastest_laps
from pitwall.sources.tables import Catalog


def solve(times: list[tuple[int, int, float]]) -> dict[int, tuple[int, float]]:
    """Sessions and typical lap per driver, from one matrix of all sessions and drivers."""
    sessions, drivers = sorted({s for s, _, _ in times}), sorted({d for _, d, _ in times})
    rows = np.zeros((len(times) + len(drivers), len(sessions) + len(drivers)))
    target = np.zeros(len(rows))
    for i, (s, d, t) in enumerate(times):
        rows[i, sessions.index(s)] = rows[i, len(sessions) + drivers.index(d)] = 1
        target[i] = t
    rows[len(times):, len(sessions):] = np.eye(len(drivers))
    found = np.linalg.lstsq(rows, target, rcond=None)[0]
    base, offsets = found[: len(sessions)].mean(), found[len(sessions):]
    assert abs(offsets.sum()) < 1e-6
    return {d: (sum(t[1] == d for t in times), base + o) for d, o in zip(drivers, offsets)}


def _compare(best, times):
    got = {r.driver_id: (r.sessions, r.typical_lap) for r in pace_ratings(best).collect()}
    want = solve(times)
    assert got.keys() == want.keys()
    for driver, (sessions, lap) in want.items():
        assert got[driver][0] == sessions and got[driver][1] == pytest.approx(lap, abs=1e-5)


# Made-up times: a chain of sessions with one common driver each, drivers who never met, and one alone.
CHAINS = {
    "chain": [(s, d, 80.0 + 3 * s + d / 7) for s in range(12) for d in (s, s + 1)],
    "apart": [(1, 1, 80.0), (1, 2, 81.0), (2, 3, 95.0), (2, 4, 94.0), (3, 4, 60.5)],
    "alone": [(5, 9, 77.125)],
}


@pytest.mark.parametrize("name", CHAINS)
def test_made_up_times(spark, name):
    _compare(spark.createDataFrame(CHAINS[name], "session_id bigint, driver_id bigint, best_lap double"), CHAINS[name])


def test_no_times(spark):
    assert pace_ratings(spark.createDataFrame([], "session_id bigint, driver_id bigint, best_lap double")).count() == 0


def test_rounds_collect_no_table_on_the_driver(spark, capsys):
    times = spark.createDataFrame(CHAINS["chain"], "session_id bigint, driver_id bigint, time double")
    met = _met(times, times.selectExpr("driver_id", "time as value").limit(3))
    met.collect()
    met.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_given_laps(spark, data_root, name):
    best = fastest_laps(Catalog(spark, f"{data_root}/{name}")["lap_times"])
    _compare(best, [(r.session_id, r.driver_id, float(r.best_lap)) for r in best.collect()])
