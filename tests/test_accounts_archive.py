"""Merged accounts and archived seasons: worked by hand, and nothing lost or moved twice."""

from __future__ import annotations

import datetime as dt

import pytest

from pitwall.operators import archive
from pitwall.operators.accounts import merge_duplicate_users
from pitwall.operators.integrity import duplicate_emails
from pitwall.plans import jobs, runs
from pitwall.plans.outputs import write_outputs
from pitwall.sources.documents import with_session
from pitwall.sources.tables import Catalog, conform

from .frames import rows_of_spark

GONE, AT = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1)


def test_merge_keeps_the_lowest_live_account(spark):
    # Made-up accounts: 1 is deleted, so 2 stays; of 5 and 6 none is live; the space makes 7 another address.
    users = conform(spark.createDataFrame([
        (1, "Ana@x.test", GONE), (2, "ana@X.test", None), (3, "ANA@x.test", None), (5, "Ö@x.test", GONE), (6, "ö@x.test", GONE),
        (7, "ana@x.test ", None), (8, None, None), (9, None, None),
    ], "id bigint, email string, deleted_at timestamp"), "users")
    orders = conform(spark.createDataFrame([(1, 1), (2, 3), (3, 2), (4, None), (5, 99), (6, 6)], "id bigint, user_id bigint"), "ticket_orders")
    run = merge_duplicate_users(users, orders, AT)
    assert {r.id: r.kept_id for r in run.merged.collect()} == {1: 2, 3: 2, 6: 5}
    assert sorted(r.id for r in run.users.collect()) == [2, 5, 7, 8, 9]
    assert {r.id: (r.user_id, r.updated_by) for r in run.orders.collect()} == {
        1: (2, 1), 2: (2, 1), 3: (2, None), 4: (None, None), 5: (99, None), 6: (5, 1)}
    assert sorted((r.table_name, r.row_id, r.action, r.changed_by) for r in run.audit.collect()) == [
        ("orders", "1", "UPDATE", 1), ("orders", "2", "UPDATE", 1), ("orders", "6", "UPDATE", 1),
        ("users", "1", "DELETE", 1), ("users", "3", "DELETE", 1), ("users", "6", "DELETE", 1)]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_a_second_merge_changes_nothing(spark, data_root, name):
    c = Catalog(spark, f"{data_root}/{name}")
    run = merge_duplicate_users(c["users"], c["ticket_orders"], AT)
    assert duplicate_emails(run.users).isEmpty() and run.orders.count() == c["ticket_orders"].count()
    again = merge_duplicate_users(run.users, run.orders, AT)
    assert again.merged.isEmpty() and again.audit.isEmpty()
    assert rows_of_spark(again.orders) == rows_of_spark(run.orders)


def test_merged_tables_give_the_same_summary(spark, sf0001):
    assert rows_of_spark(runs.merge_duplicate_users(spark, sf0001)) == rows_of_spark(jobs.merge_duplicate_users(spark, sf0001))


def test_sessions_of_past_seasons(spark):
    seasons = spark.createDataFrame([(1, 2024, False), (2, 2025, None), (3, 2026, True)], "id bigint, year int, is_active boolean")
    races = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, None), (5, 9)], "id bigint, season_id bigint")
    sessions = spark.createDataFrame([(i * 10, i) for i in range(1, 6)] + [(60, None), (70, 77)], "id bigint, grand_prix_id bigint")
    past = archive.past_sessions(sessions, races, seasons)
    assert {r.session_id: r.season_id for r in past.collect()} == {10: 1, 20: 2}
    laps = spark.createDataFrame([(1, 10), (2, 10), (3, 30), (4, 60), (5, None)], "id bigint, session_id bigint")
    none = spark.createDataFrame([], "seq bigint, season_id bigint")
    counts = archive.archive_counts(archive.with_archive(laps, past), none, seasons)
    assert sorted(map(tuple, counts.collect()), key=str) == [(1, 2024, 2, 0), (None, None, 3, 0)]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_every_row_is_archived_or_live_once(spark, data_root, tmp_path, name):
    base, out = f"{data_root}/{name}", str(tmp_path / "out")
    write_outputs(spark, "archive_telemetry", base, out)
    c = Catalog(spark, base)
    past = archive.past_sessions(c["race_sessions"], c["grand_prix"], c["seasons"])
    for table, archived in (("lap_times", "archived_laps"), ("telemetry_docs", "archived_documents")):
        live = spark.read.parquet(f"{out}/{table}")
        # The smallest data set has nothing to archive, and then no file tells the columns.
        moved = spark.read.schema(f"{live._jdf.schema().toDDL()}, season_id bigint").parquet(f"{out}/{archived}")
        assert name != "odd" or moved.count() > 0
        assert rows_of_spark(live.unionByName(moved.drop("season_id"))) == rows_of_spark(c[table].select(*live.columns))
        again = with_session(live) if table == "telemetry_docs" else live
        assert archive.with_archive(again, past).where("season_id is not null").isEmpty()
    assert rows_of_spark(runs.archive_telemetry(spark, base)) == rows_of_spark(jobs.archive_telemetry(spark, base))
