"""Jobs that write their tables return the same rows as the plain query."""

from __future__ import annotations

import pytest

from pitwall.plans import jobs, runs

from .frames import rows_of_spark

SAME = [
    "sell_tickets", "cancel_orders", "reset_sales", "apply_request_log", "fresh_sales_run", "record_results", "upsert_results",
    "accumulate_standings", "team_standings", "replay_leaderboard", "purge_sessions", "backfill_laps_from_documents",
    "invalid_requests", "integrity_report", "soft_delete_users", "load_tables",
]


@pytest.mark.parametrize("name", SAME)
def test_written_result_equals_the_query(spark, sf0001, name):
    got, want = getattr(runs, name)(spark, sf0001), getattr(jobs, name)(spark, sf0001)
    assert got.columns == want.columns
    assert rows_of_spark(got) == rows_of_spark(want)


def test_loaded_documents_are_all_written(spark, sf0001):
    loaded = runs.load_telemetry_documents(spark, sf0001)
    assert loaded.select("seq").exceptAll(jobs.load_telemetry_documents(spark, sf0001).select("seq")).count() == 0
    assert loaded.count() == jobs.load_telemetry_documents(spark, sf0001).count()
