"""The call log applied in units, checked against a plain serial replay.

The replay below walks the calls one unit at a time exactly as the application
would, with Python sets for the state. It runs on small data sets only and is the
yardstick for the distributed version, on the odd data set (NULLs, repeats,
repeated keys) and on the smallest sized one.
"""

from __future__ import annotations

from collections import defaultdict

import pytest

from pitwall.plans import jobs
from pitwall.sources.tables import Catalog

KINDS = ("record_result", "sell_ticket", "cancel_order")


def serial_replay(c: Catalog, reset: bool = False):
    """Outcome per call: seq -> (kind, applied, reason, order_id).

    With ``reset`` every ticket starts unsold and no item exists, as after a sales
    reset; new order ids still continue from the largest id before it.
    """
    sessions = {r.id for r in c["race_sessions"].select("id").collect()}
    users = {r.id for r in c["users"].select("id").collect()}
    tiers = {r.id: r.base_price for r in c["price_tiers"].select("id", "base_price").collect()}
    tickets = {r.id: (r.is_sold, r.price_tier_id) for r in c["tickets"].select("id", "is_sold", "price_tier_id").collect()}
    with_item = {r.ticket_id for r in c["order_items"].select("ticket_id").collect() if r.ticket_id is not None}
    if reset:
        tickets = {t: (False, tier) for t, (_, tier) in tickets.items()}
        with_item = set()
    max_order = max((r.id for r in c["ticket_orders"].select("id").collect()), default=0)
    calls = sorted(
        (r for r in c["app_requests"].select("seq", "unit_id", "kind", "session_id", "driver_id", "ticket_id", "user_id").collect()
         if r.kind in KINDS),
        key=lambda r: r.seq,
    )
    units = defaultdict(list)
    for r in calls:
        units[("unit", r.unit_id) if r.unit_id is not None else ("call", r.seq)].append(r)
    out = {}
    for unit in sorted(units.values(), key=lambda rows: rows[0].seq):
        taken = set()
        reasons = {}
        for r in unit:
            reason = None
            if r.kind == "record_result":
                if r.session_id is None or r.driver_id is None or r.session_id not in sessions:
                    reason = "invalid_result"
            elif r.kind == "sell_ticket":
                t = tickets.get(r.ticket_id) if r.ticket_id is not None else None
                if t is None:
                    reason = "unknown_ticket"
                elif r.user_id is None or r.user_id not in users:
                    reason = "unknown_user"
                elif t[0] is not False or r.ticket_id in with_item or r.ticket_id in taken:
                    reason = "already_sold"
                elif t[1] is None or tiers.get(t[1]) is None:
                    reason = "no_price"
                else:
                    taken.add(r.ticket_id)
            reasons[r.seq] = reason
        applied = all(v is None for v in reasons.values())
        if applied:
            with_item |= taken
        for r in unit:
            out[r.seq] = [r.kind, applied, None if applied else (reasons[r.seq] or "unit_failed"), None]
    sales = sorted(seq for seq, o in out.items() if o[0] == "sell_ticket" and o[1])
    for k, seq in enumerate(sales, start=1):
        out[seq][3] = max_order + k
    return out


def _spark_outcomes(spark, base):
    rows = jobs.apply_request_log(spark, base).collect()
    return {r.seq: [r.kind, r.applied, r.reason, r.order_id] for r in rows}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def dataset(request, data_root):
    return f"{data_root}/{request.param}"


def test_apply_request_log_matches_serial_replay(spark, dataset):
    want = serial_replay(Catalog(spark, dataset))
    got = _spark_outcomes(spark, dataset)
    assert got.keys() == want.keys()
    wrong = {s: (got[s], want[s]) for s in want if got[s] != want[s]}
    assert not wrong, list(wrong.items())[:10]


def test_unit_outcomes_are_all_or_nothing(spark, dataset):
    c = Catalog(spark, dataset)
    want = serial_replay(c)
    unit_of = {r.seq: r.unit_id for r in c["app_requests"].select("seq", "unit_id").collect()}
    units = defaultdict(list)
    for seq, o in want.items():
        if unit_of[seq] is not None:
            units[unit_of[seq]].append((seq, o))
    expected = {}
    for unit_id, rows in units.items():
        rows.sort()
        applied = rows[0][1][1]
        first = next((o[2] for _, o in rows if o[2] not in (None, "unit_failed")), None)
        expected[unit_id] = (len(rows), rows[0][0], applied, first)
    got = {r.unit_id: (r.calls, r.first_seq, r.applied, r.first_reason) for r in jobs.unit_outcomes(spark, dataset).collect()}
    assert got == expected


def test_refunds_of_orders_made_in_the_same_log(spark, dataset):
    c = Catalog(spark, dataset)
    outcomes, calls = serial_replay(c), {r.seq: r for r in c["app_requests"].collect()}
    starts: dict[tuple, int] = {}
    unit = {seq: ("unit", calls[seq].unit_id) if calls[seq].unit_id is not None else ("call", seq) for seq in outcomes}
    for seq in sorted(outcomes):
        starts.setdefault(unit[seq], seq)
    made, want = {}, {}
    for seq in sorted(outcomes, key=lambda s: (starts[unit[s]], s)):
        kind, applied, _, order_id = outcomes[seq]
        if applied and kind == "sell_ticket":
            made[order_id] = [seq, True]
        elif applied and kind == "cancel_order" and calls[seq].order_id in made:
            sale, free = made[calls[seq].order_id]
            want[seq] = (calls[seq].order_id, sale, calls[sale].ticket_id, free)
            made[calls[seq].order_id][1] = False
    got = {r.seq: tuple(r)[1:] for r in jobs.cancel_after_sales(spark, dataset).collect()}
    assert got == want


def test_fresh_sales_run_matches_serial_replay_after_reset(spark, dataset):
    want = serial_replay(Catalog(spark, dataset), reset=True)
    got = {r.seq: [r.kind, r.applied, r.reason, r.order_id] for r in jobs.fresh_sales_run(spark, dataset).collect()}
    assert got.keys() == want.keys()
    wrong = {s: (got[s], want[s]) for s in want if got[s] != want[s]}
    assert not wrong, list(wrong.items())[:10]


def test_standings_after_requests_count_applied_results_only(spark, dataset):
    c = Catalog(spark, dataset)
    want = serial_replay(c)
    applied = {seq for seq, o in want.items() if o[0] == "record_result" and o[1]}
    season_of_gp = {r.id: r.season_id for r in c["grand_prix"].select("id", "season_id").collect()}
    gp_of_session = {r.id: r.grand_prix_id for r in c["race_sessions"].select("id", "grand_prix_id").collect()}
    points = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
    totals = defaultdict(lambda: [0, 0])
    for r in c["app_requests"].where("kind = 'record_result'").collect():
        if r.seq not in applied:
            continue
        season = season_of_gp.get(gp_of_session.get(r.session_id))
        if season is None:
            continue
        pos = r.position
        totals[(season, r.driver_id)][0] += points[pos - 1] if pos is not None and 1 <= pos <= 10 else 0
        totals[(season, r.driver_id)][1] += 1 if pos == 1 else 0
    got = {(r.season_id, r.driver_id): [r.points, r.wins] for r in jobs.standings_after_requests(spark, dataset).collect()}
    assert got == dict(totals)


def test_conflict_chain_resolves_like_a_serial_pass(spark):
    from pitwall.operators.requests import _resolve_contested

    # Units (by lowest seq) and the contested tickets each sells:
    # 1:{1,2} 2:{2,3} 3:{3} 4:{3,4} 5:{4} 6:{5,6} 7:{6} 8:{5}
    pairs = [(1, 1), (1, 2), (2, 2), (2, 3), (3, 3), (4, 3), (4, 4), (5, 4), (6, 5), (6, 6), (7, 6), (8, 5)]
    df = spark.createDataFrame(pairs, "_start bigint, ticket_id bigint")
    taken, accepted = set(), set()
    units = defaultdict(set)
    for start, ticket in pairs:
        units[start].add(ticket)
    for start in sorted(units):
        if not units[start] & taken:
            accepted.add(start)
            taken |= units[start]
    got = {r._start for r in _resolve_contested(df).collect()}
    assert got == accepted == {1, 3, 5, 6}
