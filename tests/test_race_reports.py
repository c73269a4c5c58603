"""Reports of a driver's session and the pace of car setups, worked out by hand.

All laps, results and setups here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pitwall.operators.race_reports import race_reports, setup_pace
from pitwall.plans import jobs
from pitwall.sources.documents import load_documents
from pitwall.sources.tables import conform

START = dt.datetime(2026, 5, 1, 14, 0)


@pytest.fixture(scope="module")
def laps(spark):
    def lap(i, session, driver, number, third, tyre="SOFT"):
        return (i, session, driver, number, "30.0", "30.0", third, tyre, START)

    rows = [
        lap(1, 1, 7, 1, "31.5"), lap(2, 1, 7, 2, "30.5", "HARD"), lap(3, 1, 7, 2, "30.5", "HARD"),  # lap 2 came twice
        lap(4, 1, 8, 1, "30.25"), lap(5, 2, 7, 1, "35.0"), lap(6, 2, 9, 1, None, None), lap(7, 1, 6, 1, "30.0"),
    ]
    columns = ("id bigint, session_id bigint, driver_id bigint, lap_number int, sector_1 string, sector_2 string, sector_3 string, "
               "tyre_compound string, recorded_at timestamp")
    return conform(spark.createDataFrame(rows, columns), "lap_times")


@pytest.fixture(scope="module")
def docs(spark):
    bodies = [
        (2, '{"session_id":1,"driver_id":7,"car_setup":{"engine":"late","wing":1}}'),
        (1, '{"session_id":1,"driver_id":7,"car_setup":{"engine":"Push","wing":4}}'),
        (3, '{"session_id":1,"driver_id":8,"car_setup":{"engine":"push","wing":"4"}}'),  # the wing is text, not a number
        (4, '{"session_id":2,"driver_id":7,"car_setup":{"engine":"PUSH","wing":4.0}}'),
        (5, '{"session_id":3,"driver_id":5}'),
        (6, '{"session_id":1,"driver_id":6,"laps":7,"car_setup":{"wing":2}}'),  # not accepted
    ]
    rows = [(seq, START, body) for seq, body in bodies]
    return load_documents(spark.createDataFrame(rows, "seq bigint, received_at timestamp, body string"))[0]


def test_every_source_alone_gives_a_report(spark, laps, docs):
    results = spark.createDataFrame([(1, 7, 3, 1, 25), (4, 7, None, None, 0)],
                                    "session_id bigint, driver_id bigint, constructor_id bigint, position int, points int")
    sessions = spark.createDataFrame([(1, "RACE", START, "Home", "Ring", "X")],
                                     "id bigint, session_type string, session_datetime timestamp, grand_prix string, track string, country string")
    got = race_reports(results, laps, docs, sessions)
    named, unknown = ("Home", "Ring", "RACE", START), (None,) * 4
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got.collect()} == {
        (1, 7): (*named, 3, 1, 25, 2, Decimal("90.500"), 3, 2, "Push", 4.0),
        (1, 8): (*named, None, None, None, 1, Decimal("90.250"), 2, 1, "push", None),
        (1, 6): (*named, None, None, None, 1, Decimal("90.000"), 1, 1, None, None),
        (2, 7): (*unknown, None, None, None, 1, Decimal("95.000"), 1, 1, "PUSH", 4.0),
        (2, 9): (*unknown, None, None, None, 1, None, None, 0, None, None),
        (3, 5): (*unknown, None, None, None, 0, None, None, 0, None, None),
        (4, 7): (*unknown, None, None, 0, 0, None, None, 0, None, None),
    }
    assert got.count() == 7


def test_gap_to_the_fastest_of_all_cars(laps, docs):
    # Driver 6 has the fastest lap of session 1 but no accepted document.
    assert {tuple(r)[:2]: tuple(r)[2:] for r in setup_pace(laps, docs).collect()} == {
        ("push", 4.0): (2, 0.25, Decimal("0.000")), ("push", None): (1, 0.25, Decimal("0.250"))}


def test_one_report_per_key(spark, data_root):
    got = jobs.race_reports(spark, f"{data_root}/odd")
    assert got.count() == got.select("session_id", "driver_id").distinct().count() > 0
