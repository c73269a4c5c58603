"""Loading under the tables' rules, and jobs that add to stored tables without changing them."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitwall.operators.acceptance import LOAD_ORDER, accept_tables
from pitwall.operators.integrity import integrity_report
from pitwall.operators.telemetry import dedupe_laps
from pitwall.plans import jobs, runs
from pitwall.plans.outputs import write_outputs
from pitwall.sources.audit_log import AuditLog
from pitwall.sources.tables import Catalog, conform

from .frames import rows_of_spark


def _files(folder) -> dict[str, tuple[int, int]]:
    """Data and marker files under a folder, with size and time of change."""
    found = (p for p in Path(folder).rglob("*") if p.is_file() and not p.name.startswith((".", "_SUCCESS")))
    return {str(p): (p.stat().st_size, p.stat().st_mtime_ns) for p in found}


def test_a_rejected_row_does_not_block_a_later_duplicate(spark):
    rows = {
        "seasons": ("id bigint, year int", [(1, 2026), (2, 2026), (3, 2025)]),
        "tracks": ("id bigint", [(1,)]),
        "price_tiers": ("id bigint, track_id bigint", [(1, 1), (2, 9), (3, None)]),
        "grand_prix": ("id bigint, season_id bigint, track_id bigint", [(1, 1, 1), (2, 2, 9), (3, None, 9), (4, 3, None)]),
        "race_sessions": ("id bigint, grand_prix_id bigint", [(1, 1), (2, 2), (3, 4)]),
        # The second address is the first in other case; spaces count. 3 is as late as it is equal.
        "users": ("id bigint, email string", [(5, "ANA@x.test"), (4, "ana@x.test"), (6, "ana@x.test "), (7, "Ö@x.test"), (8, "ö@x.test")]),
        "tickets": ("id bigint, session_id bigint, price_tier_id bigint", [(1, 1, 1), (2, 2, 1), (3, 3, 2), (4, None, None)]),
        "ticket_orders": ("id bigint, user_id bigint", [(1, 4), (2, 5), (3, None)]),
        # Item 10 falls with its order, so item 11 may have the ticket; 12 and 13 may not.
        "order_items": ("id bigint, order_id bigint, ticket_id bigint", [(10, 2, 1), (11, 1, 1), (12, 3, 1), (13, 2, 1), (14, 1, 2), (15, 1, None)]),
    }
    tables = {name: conform(spark.createDataFrame(data, schema), name) for name, (schema, data) in rows.items()}
    accepted, rejected = accept_tables(tables)
    assert {(r.table_name, r.row_id): r.reason for r in rejected.collect()} == {
        ("seasons", 2): "duplicate:year", ("price_tiers", 2): "missing_parent:track_id",
        ("grand_prix", 2): "missing_parent:season_id", ("grand_prix", 3): "missing_parent:track_id",
        ("race_sessions", 2): "missing_parent:grand_prix_id", ("users", 5): "duplicate:email", ("users", 8): "duplicate:email",
        ("tickets", 2): "missing_parent:session_id", ("tickets", 3): "missing_parent:price_tier_id",
        ("ticket_orders", 2): "missing_parent:user_id", ("order_items", 10): "missing_parent:order_id",
        ("order_items", 12): "duplicate:ticket_id", ("order_items", 13): "duplicate:ticket_id", ("order_items", 14): "missing_parent:ticket_id",
    }
    assert sorted(r.id for r in accepted["order_items"].collect()) == [11, 15]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_accepted_rows_break_no_rule_and_none_is_lost(spark, data_root, tmp_path, name):
    base, out = f"{data_root}/{name}", str(tmp_path / "load")
    write_outputs(spark, "load_valid_rows", base, out)
    written = {t: spark.read.parquet(f"{out}/{t}") for t in LOAD_ORDER}
    assert integrity_report(written).isEmpty()
    rejected = {r[0]: r[1] for r in spark.read.parquet(f"{out}/rejected_rows").groupBy("table_name").count().collect()}
    assert rejected
    for table, rows in written.items():
        assert rows.count() + rejected.get(table, 0) == Catalog(spark, base)[table].count()


def test_jobs_append_to_one_audit_log(spark, sf0001, tmp_path):
    path = str(tmp_path / "log")
    write_outputs(spark, "fresh_sales_run", sf0001, str(tmp_path / "sales"), audit_log=path)
    first, files = AuditLog(spark, path).read().collect(), _files(path)
    write_outputs(spark, "soft_delete_users", sf0001, str(tmp_path / "users"), audit_log=path)
    after = _files(path)
    assert {p: after[p] for p in files} == files and len(after) > len(files)
    log = sorted(AuditLog(spark, path).read().collect(), key=lambda r: r.id)
    assert log[: len(first)] == sorted(first, key=lambda r: r.id)
    assert [r.id for r in log] == list(range(1, len(log) + 1))

    # What the log must hold, from the tables and the outcomes of the calls.
    c = Catalog(spark, sf0001)
    orders = sorted(r.id for r in c["ticket_orders"].collect())
    outcomes = spark.read.parquet(f"{tmp_path}/sales/outcomes").where("applied").join(
        c["app_requests"].select("seq", "actor_id", F.col("order_id").alias("named"), F.coalesce("unit_id", "seq").alias("unit")), "seq")
    want, made = [("orders", str(i), "DELETE", 1) for i in orders], {}
    calls = sorted(outcomes.collect(), key=lambda r: r.seq)
    made = {r.order_id: r.seq for r in calls if r.kind == "sell_ticket"}
    for r in calls:
        if r.kind == "sell_ticket":
            want.append(("orders", str(r.order_id), "INSERT", r.actor_id or 1))
        elif r.kind == "cancel_order" and made.get(r.named, r.seq) < r.seq:
            want.append(("orders", str(r.named), "UPDATE", r.actor_id or 1))
    gone = sorted(r.id for r in c["users"].where("not is_active and deleted_at is null").collect())
    want += [("users", str(i), "DELETE", 1) for i in gone]
    assert gone and [(r.table_name, r.row_id, r.action, r.changed_by) for r in log] == want


def test_an_empty_job_leaves_the_log_as_it_is(spark, tmp_path):
    log = AuditLog(spark, str(tmp_path))
    row = spark.createDataFrame([("users", "7", "DELETE", dt.datetime(2027, 1, 1), 1)],
                                "table_name string, row_id string, action string, changed_at timestamp, changed_by bigint")
    for entries in (row.limit(0), row, row.limit(0), row.union(row.withColumn("row_id", F.lit("10"))).union(row.withColumn("row_id", F.lit("9")))):
        log.append(entries)
    assert [(r.id, r.row_id) for r in log.read().orderBy("id").collect()] == [(1, "7"), (2, "7"), (3, "9"), (4, "10")]


def test_the_same_delivery_again_adds_nothing(spark, sf0001, tmp_path):
    laps, path = Catalog(spark, sf0001)["lap_times"], str(tmp_path / "laps")
    middle = laps.agg(F.median(F.unix_micros("recorded_at"))).first()[0]
    at = F.unix_micros("recorded_at")
    laps.where(at < middle).write.parquet(path)
    old = _files(path)
    delivery = laps.where(at > middle - 86_400_000_000 * 90)
    runs.append_laps(spark, path, delivery)
    once = _files(path)
    assert {p: once[p] for p in old} == old and len(once) > len(old)
    rows = rows_of_spark(spark.read.parquet(path))
    runs.append_laps(spark, path, delivery)
    runs.append_laps(spark, path, delivery.limit(0))
    assert rows_of_spark(spark.read.parquet(path)) == rows
    assert dedupe_laps(spark.read.parquet(path)).count() == dedupe_laps(laps).count()


def test_backfilled_laps_are_appended(spark, sf0001, tmp_path):
    laps, path = Catalog(spark, sf0001)["lap_times"], str(tmp_path / "laps")
    laps.write.parquet(path)
    old = _files(path)
    added = runs.backfill_laps_from_documents(spark, sf0001, path)
    new = _files(path)
    assert {p: new[p] for p in old} == old and not added.isEmpty()
    assert rows_of_spark(spark.read.parquet(path)) == rows_of_spark(laps.unionByName(added))
    assert rows_of_spark(added) == rows_of_spark(jobs.backfill_laps_from_documents(spark, sf0001))
