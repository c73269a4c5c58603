"""Sales by day and buyers turned away, against a serial replay of the call log."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from pitwall.operators.demand import tracks_bought_together
from pitwall.plans import jobs
from pitwall.sources.tables import Catalog

from .test_request_log import serial_replay


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def log(request, spark, data_root):
    """Tables, calls by seq, outcomes by seq, and the applied calls in the order they ran."""
    c = Catalog(spark, f"{data_root}/{request.param}")
    outcomes, calls = serial_replay(c), {r.seq: r for r in c["app_requests"].collect()}
    unit = {seq: ("unit", calls[seq].unit_id) if calls[seq].unit_id is not None else ("call", seq) for seq in outcomes}
    starts: dict[tuple, int] = {}
    for seq in sorted(outcomes):
        starts.setdefault(unit[seq], seq)
    ran = [seq for seq in sorted(outcomes, key=lambda s: (starts[unit[s]], s)) if outcomes[seq][1]]
    return f"{data_root}/{request.param}", c, calls, outcomes, ran


def _prices(c: Catalog) -> dict[int, Decimal | None]:
    tiers = {r.id: r.base_price for r in c["price_tiers"].collect()}
    return {r.id: tiers.get(r.price_tier_id) for r in c["tickets"].collect()}


def test_sales_and_refunds_by_day(spark, log):
    base, c, calls, outcomes, ran = log
    prices = _prices(c)
    open_orders = {r.id: r.total or Decimal(0) for r in c["ticket_orders"].collect() if r.status != "REFUNDED"}
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for seq in ran:
        call = calls[seq]
        day = call.requested_at.astimezone(dt.timezone.utc).date()
        if call.kind == "sell_ticket":
            open_orders[outcomes[seq][3]] = prices[call.ticket_id]
            want[day][0] += 1
            want[day][2] += prices[call.ticket_id]
        elif call.kind == "cancel_order" and call.order_id in open_orders:
            want[day][1] += 1
            want[day][3] += open_orders.pop(call.order_id)
    got = {r.day: [r.sales, r.refunds, r.revenue, r.refunded, r.net] for r in jobs.daily_sales(spark, base).collect()}
    assert got == {day: [*v, v[2] - v[3]] for day, v in want.items()}
    assert sum(v[1] for v in got.values()) > 0


def test_buyers_served_and_turned_away(spark, log):
    base, c, calls, outcomes, ran = log
    session = {r.id: r.session_id for r in c["tickets"].collect()}
    users = {r.id for r in c["users"].collect()}
    asked, served, number = defaultdict(set), defaultdict(set), defaultdict(int)
    for call in calls.values():
        if call.kind == "sell_ticket" and call.ticket_id in session and call.user_id in users:
            place = session[call.ticket_id]
            number[place] += 1
            asked[place].add(call.user_id)
            if outcomes[call.seq][1]:
                served[place].add(call.user_id)
    # A ticket that was ever sold keeps its order item, so a cancellation does not put it back on sale.
    sold = {r.ticket_id for r in c["order_items"].collect()} | {calls[s].ticket_id for s in ran if calls[s].kind == "sell_ticket"}
    free = {r.id: r.is_sold is False for r in c["tickets"].collect()}
    left = defaultdict(int)
    for ticket, price in _prices(c).items():
        left[session[ticket]] += free[ticket] and ticket not in sold and price is not None
    want = {s: (n, len(asked[s]), len(served[s]), len(asked[s]) - len(served[s]), left[s]) for s, n in number.items()}
    assert {r.session_id: tuple(r)[1:] for r in jobs.unmet_demand(spark, base).collect()} == want


def test_users_with_the_same_tracks_count_each(spark):
    rows = [(u, t) for u in range(1, 6) for t in (1, 2)] + [(6, 1), (7, 3), (8, 1), (8, 2), (8, 3)]
    got = {(r.track_a, r.track_b): tuple(r)[2:] for r in tracks_bought_together(spark.createDataFrame(rows, "user_id bigint, track_id bigint")).collect()}
    assert got == {(1, 2): (7, 6, 6, 6 * 8 / 42), (1, 3): (7, 2, 1, 8 / 14), (2, 3): (6, 2, 1, 8 / 12)}
