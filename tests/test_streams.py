"""Streams fed in several files and stopped between them end where one batch pass ends.

Each test writes made-up calls or laps as separate files, runs the stream on the
first files, stops, adds the rest and runs again on the same state folder. Every
micro-batch holds one file, so state carries across batches and across the restart.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.operators import leaderboard, results, sales, telemetry
from pitwall.schemas import STANDINGS_DRIVERS
from pitwall.sources.committed import CommittedTables, Table
from pitwall.sources.tables import Catalog, conform, read_stream
from pitwall.streaming.laps import DOCUMENTS, run_ingest_laps
from pitwall.streaming.leaderboards import run_live_leaderboard
from pitwall.streaming.sales import run_live_ticket_sales
from pitwall.streaming.standings import RESULT_KEY, RESULTS, run_live_standings

from .frames import diff, rows_of_spark

T0 = dt.datetime(2026, 3, 1, 12, 0)


def _requests(spark, rows):
    cols = ["seq", "kind", "session_id", "driver_id", "constructor_id", "position", "ticket_id", "user_id",
            "board", "member", "score", "actor_id"]
    full = [dict(zip(cols, r)) for r in rows]
    df = spark.createDataFrame(
        [tuple(r.get(c) for c in cols) for r in full],
        "seq bigint, kind string, session_id bigint, driver_id bigint, constructor_id bigint, position int, "
        "ticket_id bigint, user_id bigint, board string, member string, score double, actor_id bigint",
    ).withColumn("requested_at", F.lit(T0).cast("timestamp"))
    return conform(df, "app_requests")


def _land(df, folder, chunks):
    """Write ``df`` as one file per chunk of seq (or id) values, in order."""
    key = "seq" if "seq" in df.columns else "id"
    for i, (lo, hi) in enumerate(chunks):
        df.where((F.col(key) >= lo) & (F.col(key) < hi)).coalesce(1).write.parquet(f"{folder}/part{i:03d}")


def _stream(spark, folder, table):
    return read_stream(spark, folder, table, max_files_per_trigger=1)


def _move(spark, src_parts, folder):
    """Files become visible to the stream by being copied into its folder."""
    for part in src_parts:
        spark.read.parquet(part).coalesce(1).write.mode("append").parquet(folder)


def _staged(spark, df, chunks):
    stage = tempfile.mkdtemp(prefix="stage-")
    _land(df, stage, chunks)
    return [f"{stage}/part{i:03d}" for i in range(len(chunks))]


def _run_twice(spark, df, chunks, table, run):
    parts = _staged(spark, df, chunks)
    inbox = tempfile.mkdtemp(prefix="inbox-") + "/in"
    root = tempfile.mkdtemp(prefix="state-")
    half = len(parts) // 2
    _move(spark, parts[:half], inbox)
    run(_stream(spark, inbox, table), root)
    _move(spark, parts[half:], inbox)
    return run(_stream(spark, inbox, table), root)


def test_live_standings_across_restart(spark):
    sessions = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None)], "id bigint, grand_prix_id bigint")
    sessions = conform(sessions, "race_sessions")
    gps = conform(spark.createDataFrame([(10, 100), (11, None)], "id bigint, season_id bigint"), "grand_prix")
    rows = [
        (1, "record_result", 1, 7, 3, 1), (2, "record_result", 1, 8, 4, 2),
        (3, "record_result", 1, 7, 5, 3),   # resubmitted: counts again
        (4, "record_result", 2, 7, 3, None), (5, "record_result", 3, 7, 3, 1),  # no season
        (6, "record_result", 9, 7, 3, 1),   # unknown session
        (7, "record_result", 2, None, 3, 1), (8, "set_score"), (9, "record_result", 2, 8, 4, 1),
        (10, "record_result", 2, 8, 4, 0), (11, "record_result", 4, 8, 4, 1),
    ]
    req = _requests(spark, rows)

    def run(stream, root):
        return run_live_standings(spark, stream, sessions, gps, root)

    standings, session_results = _run_twice(spark, req, [(0, 3), (3, 6), (6, 9), (9, 12)], "app_requests", run)
    subs = results.submissions(req, sessions)
    want = results.accumulated_standings(subs, sessions, gps)
    assert rows_of_spark(standings) == rows_of_spark(want, standings.columns)
    assert rows_of_spark(standings) == rows_of_spark(
        spark.createDataFrame([(100, 7, 40, 1), (100, 8, 43, 1)], "s bigint, d bigint, p int, w int")
    )
    want_results = results.upsert_results(subs)
    assert rows_of_spark(session_results) == rows_of_spark(want_results, session_results.columns)


def test_live_leaderboard_across_restart(spark):
    rows = [
        (1, "set_score", None, None, None, None, None, None, "b", "x", 5.0),
        (2, "add_score", None, None, None, None, None, None, "b", "y", 2.0),
        (3, "add_score", None, None, None, None, None, None, "b", "x", 1.5),
        (4, "set_score", None, None, None, None, None, None, "c", "z", 9.0),
        (5, "drop_board", None, None, None, None, None, None, "b", None, None),
        (6, "add_score", None, None, None, None, None, None, "b", "y", 3.0),
        (7, "add_score", None, None, None, None, None, None, "b", None, 3.0),  # no member: ignored
        (8, "set_score", None, None, None, None, None, None, "c", "Z", 9.0),
        (9, "set_score", None, None, None, None, None, None, "c", "z ", 9.0),
        (10, "add_score", None, None, None, None, None, None, "c", "z", -1.0),
        (11, "set_score", None, None, None, None, None, None, "b", "w", 3.0),
    ]
    req = _requests(spark, rows)

    def run(stream, root):
        return run_live_leaderboard(spark, stream, root, top=2)

    boards, top = _run_twice(spark, req, [(0, 4), (4, 6), (6, 9), (9, 12)], "app_requests", run)
    want = leaderboard.replay(req)
    assert rows_of_spark(boards) == rows_of_spark(want, boards.columns)
    expected = [("b", 1, "y", 3.0), ("b", 2, "w", 3.0), ("c", 1, "z ", 9.0), ("c", 2, "Z", 9.0)]
    assert rows_of_spark(top) == rows_of_spark(spark.createDataFrame(expected, top.schema))


def test_live_ticket_sales_across_restart(spark):
    tiers = conform(spark.createDataFrame([(1, 50.0), (2, None)], "id bigint, base_price double"), "price_tiers")
    tickets = conform(spark.createDataFrame(
        [(1, 1, False), (2, 1, False), (3, 2, False), (4, 1, None), (5, 1, True), (6, 1, False)],
        "id bigint, price_tier_id bigint, is_sold boolean"), "tickets")
    users = conform(spark.createDataFrame([(1, "a@x"), (2, "b@x")], "id bigint, email string"), "users")
    orders = conform(spark.createDataFrame([(40, 1, "PAID", 10.0)], "id bigint, user_id bigint, status string, total double"),
                     "ticket_orders")
    items = conform(spark.createDataFrame([(7, 40, 6, 10.0)], "id bigint, order_id bigint, ticket_id bigint, price double"),
                    "order_items")
    sale = "sell_ticket"
    rows = [
        (1, sale, None, None, None, None, 1, 1), (2, sale, None, None, None, None, 1, 2),
        (3, sale, None, None, None, None, 9, 1), (4, sale, None, None, None, None, 2, 9),
        (5, sale, None, None, None, None, 2, 2), (6, sale, None, None, None, None, 3, 1),
        (7, sale, None, None, None, None, 4, 1), (8, sale, None, None, None, None, 5, 1),
        (9, sale, None, None, None, None, 6, 1), (10, sale, None, None, None, None, 1, 1),
        (11, sale, None, None, None, None, None, 1), (12, sale, None, None, None, None, 2, None),
    ]
    req = _requests(spark, rows)

    def run(stream, root):
        return run_live_ticket_sales(spark, stream, tickets, tiers, users, orders, items, root)

    got = _run_twice(spark, req, [(0, 2), (2, 5), (5, 9), (9, 13)], "app_requests", run)
    want = sales.sell_tickets(sales.sale_calls(req), tickets, tiers, users, orders, items).outcomes
    left, right = rows_of_spark(got), rows_of_spark(want, got.columns)
    assert left == right, diff(left, right)
    sold = {r.seq: r.order_id for r in got.where("sold").collect()}
    assert sold == {1: 41, 5: 42}


def test_ingest_laps_across_restart(spark):
    at = dt.datetime(2026, 5, 1, 14, 0)
    laps = [
        (1, 1, 5, 1, "30.100", "31.000", "29.500", "SOFT", at),
        (2, 1, 5, 2, "30.200", "31.000", "29.500", "SOFT", at + dt.timedelta(minutes=2)),
        (3, 1, 6, 1, "32.000", None, "29.000", None, at),
        (4, 1, 5, 1, "30.100", "31.000", "29.500", "SOFT", at),  # redelivered copy of id 1
        (5, 1, 5, 4, "30.000", "30.000", "60.000", "MEDIUM", at + dt.timedelta(minutes=6)),
        (6, 1, 5, 3, "999.999", "31.000", "29.500", "SOFT", at + dt.timedelta(minutes=4)),  # arrives late
        (7, 2, 5, 1, "30.100", "31.000", "29.500", "SOFT", at),
        (8, 1, 5, 2, "30.200", "31.000", "29.500", "SOFT", at + dt.timedelta(minutes=2)),  # copy of id 2
    ]
    df = conform(spark.createDataFrame(
        laps, "id bigint, session_id bigint, driver_id bigint, lap_number int, sector_1 string, sector_2 string, "
              "sector_3 string, tyre_compound string, recorded_at timestamp"), "lap_times")
    setups = spark.createDataFrame([(1, 5, '{"wing": 3}')], "session_id bigint, driver_id bigint, s string").select(
        "session_id", "driver_id", F.parse_json("s").alias("car_setup"))

    def run(stream, root):
        return run_ingest_laps(spark, stream, setups, root)

    got = _run_twice(spark, df, [(1, 3), (3, 5), (5, 7), (7, 9)], "lap_times", run)
    want = telemetry.nest_laps(telemetry.dedupe_laps(df), setups)
    as_json = ["session_id", "driver_id", F.to_json("car_setup").alias("car_setup"), "laps"]
    left, right = rows_of_spark(got.select(*as_json)), rows_of_spark(want.select(*as_json))
    assert left == right, diff(left, right)
    doc = got.where("session_id = 1 and driver_id = 5").first()
    assert [lap.lap_number for lap in doc.laps] == [1, 2, 3, 4]


def _setups_json(df):
    return df.select("session_id", "driver_id", F.to_json("car_setup").alias("car_setup"), "laps")


def test_registered_streams_end_as_their_batch_jobs(spark, data_root):
    from pitwall.plans import jobs
    from pitwall.sources.tables import Catalog

    for name in ("odd", "sf0.001"):
        base = f"{data_root}/{name}"
        c = Catalog(spark, base)
        assert rows_of_spark(jobs.live_standings(spark, base)) == rows_of_spark(jobs.record_results(spark, base))
        top = leaderboard.top_range(jobs.replay_leaderboard(spark, base), 0, 9)
        live_top = jobs.live_leaderboard(spark, base)
        assert rows_of_spark(live_top) == rows_of_spark(top, live_top.columns)
        assert rows_of_spark(jobs.live_ticket_sales(spark, base)) == rows_of_spark(jobs.sell_tickets(spark, base))
        nested = telemetry.nest_laps(telemetry.dedupe_laps(c["lap_times"]), telemetry.first_setups(jobs._docs(c)))
        assert rows_of_spark(_setups_json(jobs.ingest_laps_stream(spark, base))) == rows_of_spark(_setups_json(nested))


class Cut(Exception):
    """Stands for a lost driver."""


@pytest.mark.parametrize("name", ["standings", "leaderboard", "sales", "laps"])
def test_a_stream_stopped_between_writing_and_committing_continues(spark, sf0001, monkeypatch, name):
    """The second micro-batch writes its tables but not its marker; the next run repeats it."""
    c = Catalog(spark, sf0001)
    key, table = ("id", "lap_times") if name == "laps" else ("seq", "app_requests")
    cut = c[table].agg(F.median(key)).first()[0]
    inbox, root = tempfile.mkdtemp(prefix="inbox-") + "/in", tempfile.mkdtemp(prefix="state-")

    def run():
        stream = _stream(spark, inbox, table)
        if name == "standings":
            return run_live_standings(spark, stream, c["race_sessions"], c["grand_prix"], root)
        if name == "leaderboard":
            return run_live_leaderboard(spark, stream, root)
        if name == "sales":
            return (run_live_ticket_sales(spark, stream, *(c[t] for t in ("tickets", "price_tiers", "users", "ticket_orders", "order_items")), root),)
        setups = spark.createDataFrame([], "session_id bigint, driver_id bigint, s string").select(
            "session_id", "driver_id", F.parse_json("s").alias("car_setup"))
        return (run_ingest_laps(spark, stream, setups, root).drop("car_setup"),)

    c[table].where(F.col(key) <= cut).coalesce(1).write.parquet(inbox)
    run()
    c[table].where(F.col(key) > cut).coalesce(1).write.mode("append").parquet(inbox)
    with monkeypatch.context() as m:
        m.setattr(CommittedTables, "_marker", lambda self, commit: (_ for _ in ()).throw(Cut()))
        with pytest.raises(Exception, match="Cut"):
            run()
    got = run()
    if name == "standings":
        subs = results.submissions(c["app_requests"], c["race_sessions"])
        want = results.accumulated_standings(subs, c["race_sessions"], c["grand_prix"]), results.upsert_results(subs)
    elif name == "leaderboard":
        boards = leaderboard.replay(c["app_requests"])
        want = boards, leaderboard.top_range(boards, 0, 9)
    elif name == "sales":
        want = (sales.sell_tickets(sales.sale_calls(c["app_requests"]), *(c[t] for t in ("tickets", "price_tiers", "users", "ticket_orders", "order_items"))).outcomes,)
    else:
        want = (telemetry.nest_laps(telemetry.dedupe_laps(c["lap_times"])).drop("car_setup"),)
    for left, right in zip(got, want, strict=True):
        left, right = rows_of_spark(left), rows_of_spark(right, left.columns)
        assert left and left == right, diff(left, right)


def test_results_and_standings_change_together(spark, sf0001):
    """After every micro-batch, both tables count the same submissions."""
    c = Catalog(spark, sf0001)
    inbox, root = tempfile.mkdtemp(prefix="inbox-") + "/in", tempfile.mkdtemp(prefix="state-")
    calls = results.result_calls(c["app_requests"]).withColumn("_part", F.pmod("session_id", F.lit(3)))
    for part in range(3):
        calls.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(inbox)
    run_live_standings(spark, _stream(spark, inbox, "app_requests"), c["race_sessions"], c["grand_prix"], root)
    tables = CommittedTables(spark, f"{root}/tables", {
        "standings": Table(STANDINGS_DRIVERS, ("season_id", "driver_id")), "session_results": Table(RESULTS, RESULT_KEY)})
    counts = []
    for number in (1, 2, 3):
        done = tables.read("session_results", number).select("session_id").distinct()
        subs = results.submissions(c["app_requests"], c["race_sessions"]).join(done, "session_id", "left_semi")
        want = results.accumulated_standings(subs, c["race_sessions"], c["grand_prix"])
        assert rows_of_spark(tables.read("standings", number)) == rows_of_spark(want, STANDINGS_DRIVERS.fieldNames())
        counts.append(done.count())
    assert counts == sorted(set(counts))


def test_a_small_batch_writes_only_its_keys(spark, tmp_path):
    laps = [(i, s, d, i, "30.1", "31.0", "29.5", None, T0) for i, (s, d) in enumerate((s, d) for s in range(5) for d in range(4))]
    schema = ("id bigint, session_id bigint, driver_id bigint, lap_number int, sector_1 string, sector_2 string, "
              "sector_3 string, tyre_compound string, recorded_at timestamp")
    inbox, root = str(tmp_path / "in"), str(tmp_path / "state")
    setups = spark.createDataFrame([], "session_id bigint, driver_id bigint, s string").select(
        "session_id", "driver_id", F.parse_json("s").alias("car_setup"))
    for rows in (laps, [(99, 3, 2, 7, "30.2", "31.0", "29.5", None, T0)]):
        conform(spark.createDataFrame(rows, schema), "lap_times").coalesce(1).write.mode("append").parquet(inbox)
        run_ingest_laps(spark, _stream(spark, inbox, "lap_times"), setups, root)
    state = CommittedTables(spark, f"{root}/tables", {"documents": Table(DOCUMENTS, telemetry.KEY)})
    assert [(d.session_id, d.driver_id, len(d.laps)) for d in state.added("documents", 1).collect()] == [(3, 2, 2)]
    assert state.read("documents").count() == 20
