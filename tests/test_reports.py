"""The sales and session reports on small made-up tables with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pitwall.operators import reports

AT = dt.datetime(2026, 5, 3, 14)


@pytest.fixture(scope="module")
def tables(spark):
    frame = spark.createDataFrame
    return {
        "gp": frame([(1, 1, 1, "A"), (2, 1, 2, "B"), (3, 9, 1, "no season"), (4, 1, None, "no track")], "id long, season_id long, track_id long, name string"),
        "seasons": frame([(1, 2026)], "id long, year int"),
        "tracks": frame([(1, "North", "X"), (2, "South", None)], "id long, name string, country string"),
        "sessions": frame(
            [(10, 1, "RACE", AT, "Completed"), (11, 1, "SPRINT", AT, "Completed"), (12, 2, "RACE", None, None), (13, None, "RACE", AT, "Completed"), (14, 4, "RACE", AT, "Completed")],
            "id long, grand_prix_id long, session_type string, session_datetime timestamp, status string",
        ),
        "tickets": frame([(1, 10, True), (2, 10, False), (3, 11, True), (4, 11, None), (5, None, True), (6, 13, True)], "id long, session_id long, is_sold boolean"),
        "items": frame([(1, 1, Decimal("10.50")), (2, 3, Decimal("4.00")), (3, 99, Decimal("7.00"))], "id long, ticket_id long, price decimal(18,2)"),
    }


def test_dashboard_merges_sessions_of_one_instant(tables):
    t = tables
    rows = reports.dashboard_summary(t["gp"], t["seasons"], t["tracks"], t["sessions"], t["tickets"], t["items"]).collect()
    got = [(r.grand_prix_id, r.track_name, r.status, r.total_tickets, r.sold_tickets, r.available_tickets, r.total_revenue) for r in rows]
    assert got == [(1, "North", "Completed", 4, 2, 1, Decimal("14.50")), (2, "South", None, 0, 0, 0, Decimal("0.00"))]


def test_ticket_sales_need_a_known_track(tables):
    t = tables
    rows = reports.ticket_sales(t["tickets"], t["sessions"], t["gp"], t["tracks"]).collect()
    assert sorted(map(tuple, rows)) == [("RACE", "North", 1, 2), ("SPRINT", "North", 1, 2)]


def test_sessions_extended_need_a_known_track(tables):
    t = tables
    rows = reports.sessions_extended(t["sessions"], t["gp"], t["tracks"]).collect()
    assert sorted((r.id, r.grand_prix, r.track, r.country) for r in rows) == [(10, "A", "North", "X"), (11, "A", "North", "X"), (12, "B", "South", None)]
