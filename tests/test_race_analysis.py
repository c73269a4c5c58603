"""Stints, running order, championship and typed setups, worked out by hand.

All laps, results and setups here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pitwall.operators import results, telemetry
from pitwall.sources.tables import conform

START = dt.datetime(2026, 5, 1, 14, 0)

LAPS = ("id bigint, session_id bigint, driver_id bigint, lap_number int, sector_1 string, sector_2 string, sector_3 string, "
        "tyre_compound string, recorded_at timestamp")


def _laps(spark, rows):
    return conform(spark.createDataFrame(rows, LAPS), "lap_times")


def test_stints_with_gaps_and_nulls(spark):
    def lap(i, number, tyre, third="30.5", driver=7):
        return (i, 1, driver, number, "30.0", "30.0", third, tyre, START)

    rows = [
        lap(1, 1, "SOFT"), lap(2, 2, " soft "), lap(3, 4, "Soft", "31.0"),  # lap 3 never came
        lap(4, 5, None),  # no tyre known: does not end the stint
        lap(5, 6, "SOFT", None),  # incomplete: counts as a lap, not for the median
        lap(6, 7, "Medium"), lap(7, 8, "SOFT", None), lap(8, 1, "größe", driver=8),
    ]
    got = [tuple(r) for r in telemetry.tyre_stints(_laps(spark, rows)).orderBy("driver_id", "stint").collect()]
    columns = telemetry.tyre_stints(_laps(spark, rows)).columns
    assert columns == ["session_id", "driver_id", "stint", "tyre", "first_lap", "last_lap", "laps", "median_lap"]
    assert got == [
        (1, 7, 1, "SOFT", 1, 6, 4, 90.5), (1, 7, 2, "MEDIUM", 7, 7, 1, 90.5), (1, 7, 3, "SOFT", 8, 8, 1, None),
        (1, 8, 1, "GRÖSSE", 1, 1, 1, 90.5),
    ]


def test_running_order_with_missing_laps(spark):
    def lap(i, driver, number, seconds):
        return (i, 1, driver, number, None, None, None, None, START + dt.timedelta(seconds=seconds))

    rows = [
        lap(1, 5, 1, 90.0), lap(2, 6, 1, 90.25), lap(3, 7, 1, 90.25),
        lap(4, 6, 2, 180.0), lap(5, 7, 2, 181.000001),  # driver 5 has no lap 2
        lap(6, 5, 3, 260.0), lap(7, 7, 3, 261.0), lap(8, 6, 3, 270.0),
        lap(9, 6, 3, 200.0),  # delivered again with another time: the lower id counts
    ]
    got = {(r.driver_id, r.lap_number): (r.position, r.gap, r.gained) for r in telemetry.race_trace(_laps(spark, rows)).collect()}
    zero = Decimal(0)
    assert got == {
        (5, 1): (1, zero, None), (6, 1): (2, Decimal("0.25"), None), (7, 1): (3, Decimal("0.25"), None),
        (6, 2): (1, zero, 1), (7, 2): (2, Decimal("1.000001"), 1),
        (5, 3): (1, zero, 0), (7, 3): (2, Decimal(1), 0), (6, 3): (3, Decimal(10), -2),
    }


def test_a_driver_who_missed_the_session_can_lead(spark):
    sessions = conform(spark.createDataFrame(
        [(1, 10, START), (2, 10, START - dt.timedelta(days=7)), (3, 10, None), (4, 11, START)],
        "id bigint, grand_prix_id bigint, session_datetime timestamp"), "race_sessions")
    prix = conform(spark.createDataFrame([(10, 100), (11, None)], "id bigint, season_id bigint"), "grand_prix")
    subs = spark.createDataFrame(
        [(1, 2, 9, 1, 1), (2, 2, 10, 1, 2), (3, 1, 10, 1, 5), (4, 3, 10, 1, 1), (5, 3, 9, 1, 4), (6, 4, 9, 1, 1), (7, 3, 10, 1, 8)],
        "seq bigint, session_id bigint, driver_id bigint, constructor_id bigint, position int")
    got = results.championship_progress(results.upsert_results(subs), sessions, prix)
    rows = {(r.session_id, r.driver_id): (r.season_id, r.points, r.wins, r.leader_id, r.leader_points) for r in got.collect()}
    assert rows == {
        (2, 9): (100, 25, 1, 9, 25), (2, 10): (100, 18, 0, 9, 25),
        (1, 10): (100, 28, 0, 10, 28),
        # The session without a time comes last; driver 9 catches up and passes.
        (3, 10): (100, 32, 0, 9, 37), (3, 9): (100, 37, 1, 9, 37),
    }


def test_the_last_rows_equal_the_rebuilt_standings(spark, sf0001):
    from pitwall.plans import jobs

    rows = jobs.championship_progress(spark, sf0001).groupBy("season_id", "driver_id").agg(
        F.max("points").alias("points"), F.max("wins").alias("wins"))
    assert rows.exceptAll(jobs.rebuild_standings(spark, sf0001)).isEmpty() and not rows.isEmpty()
    led = {r.season_id: tuple(r.l) for r in jobs.championship_progress(spark, sf0001).groupBy("season_id").agg(
        F.max(F.struct("leader_points", F.col("leader_id").cast("string"))).alias("l")).collect()}
    first = {r.season_id: (r.points, str(r.driver_id)) for r in jobs.season_top3(spark, sf0001).where("position = 1").collect()}
    assert led == first


def test_only_fitting_types_are_read_from_setups(spark):
    setups = [
        '{"wing": 3, "engine": "qualy", "brake_bias": 54.25, "ballast_kg": 1e3, "tyre_pressure": {"fl": 21.5, "fr": 21}, "notes": " é "}',
        '{"wing": "3", "engine": 7, "brake_bias": true, "ballast_kg": [1], "tyre_pressure": 21.5, "notes": {"a": "b"}}',
        '{"Wing": 3, "engine": null, "wing": 123456789012345678901234567890, "tyre_pressure": {"fl": "21"}, "other": 1}',
        '[1, 2]', '"text"', None,
    ]
    docs = spark.createDataFrame([(i, 1, i, s) for i, s in enumerate(setups)], "seq bigint, session_id bigint, driver_id bigint, s string")
    got = {r.seq: tuple(r)[3:] for r in telemetry.setup_values(docs.select("*", F.parse_json("s").alias("car_setup"))).collect()}
    nothing = (None,) * 7
    assert got[0] == (3.0, "qualy", 54.25, 1000.0, 21.5, 21.0, " é ")
    assert got[1] == got[3] == got[4] == got[5] == nothing
    assert got[2] == (123456789012345678901234567890.0, *nothing[1:])
