"""The tables each job writes, and writing them.

A query returns one DataFrame, but most jobs change several tables: a sale run
sets sold flags, adds orders, items and audit rows; the call log also writes
results and standings; the document load keeps a quarantine. ``job_outputs``
names every table a job produces, and ``write_outputs`` writes them as Parquet,
one folder per table, under an output folder that must not exist yet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import materialize, scratch_path
from pitwall.operators import integrity, results, telemetry
from pitwall.plans import jobs
from pitwall.sources.audit_log import AuditLog
from pitwall.sources.documents import load_documents
from pitwall.sources.tables import TABLE_NAMES


def _sale(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    c = jobs._cat(spark, base)
    run = jobs.sell_tickets_run(spark, base)
    return {
        "outcomes": run.outcomes,
        "tickets": run.tickets,
        "ticket_orders": run.orders(c["ticket_orders"]),
        "order_items": run.items(c["order_items"]),
        "audit_log": run.audit,
    }


def _cancel(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    run = jobs.cancel_orders_run(spark, base)
    return {"summary": run.summary, "ticket_orders": run.orders, "tickets": run.tickets, "audit_log": run.audit}


def _reset(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    run = jobs.reset_sales_run(spark, base)
    return {"tickets": run.tickets, "ticket_orders": run.orders, "order_items": run.order_items, "audit_log": run.audit}


def _log_tables(run) -> dict[str, DataFrame]:
    return {
        "outcomes": run.outcomes,
        "session_results": run.session_results,
        "standings_drivers": run.standings_drivers,
        "tickets": run.tickets,
        "ticket_orders": run.orders,
        "order_items": run.order_items,
        "audit_log": run.audit,
    }


def _apply_log(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return _log_tables(jobs.apply_request_log_run(spark, base))


def _fresh_run(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    reset, run = jobs.fresh_sales_run_run(spark, base)
    out = _log_tables(run)
    out["audit_log"] = reset.audit.unionByName(run.audit, allowMissingColumns=True)
    out["sessions_extended"] = jobs.sessions_extended(spark, base)
    return out


def _record(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    c = jobs._cat(spark, base)
    subs = jobs._subs(c)
    session_results, standings = results.record_results(subs, c["race_sessions"], c["grand_prix"])
    return {"session_results": session_results, "standings_drivers": standings}


def _documents(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    accepted, rejected = load_documents(jobs._cat(spark, base)["telemetry_docs"])
    return {"telemetry_documents": accepted, "quarantine": rejected}


def _purge(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    laps, docs = jobs.purge_sessions_run(spark, base)
    return {"lap_times": laps, "telemetry_documents": docs}


def _soft_delete(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    users, audit = jobs.soft_delete_users_run(spark, base)
    return {"users": users, "audit_log": audit}


def _merge(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    run = jobs.merge_duplicate_users_run(spark, base)
    return {"users": run.users, "merged_users": run.merged, "ticket_orders": run.orders, "audit_log": run.audit}


def _archive(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    laps, docs = jobs.archive_telemetry_run(spark, base)
    # Two tables are written from the documents; parse them once.
    docs = materialize(docs)
    live = F.col("season_id").isNull()
    return {
        "archived_laps": laps.where(~live), "lap_times": laps.where(live).drop("season_id"),
        "archived_documents": docs.where(~live), "telemetry_docs": docs.where(live).drop("season_id"),
    }


def _valid_rows(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    accepted, rejected = jobs.load_valid_rows_run(spark, base)
    return {"rejected_rows": rejected, **accepted}


def _dedupe(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {"lap_times": telemetry.dedupe_laps(jobs._cat(spark, base)["lap_times"])}


def _load(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    c = jobs._cat(spark, base)
    tables = {name: c[name] for name in TABLE_NAMES}
    return {"table_counts": jobs.load_tables(spark, base), **tables}


def _requests(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Invalid calls with their reasons, and the valid calls apart from them."""
    return {
        "quarantine": jobs.invalid_requests(spark, base),
        "valid_requests": integrity.valid_requests(jobs._cat(spark, base)["app_requests"]),
    }


OUTPUTS: dict[str, Callable[[SparkSession, str], dict[str, DataFrame]]] = {
    "load_tables": _load,
    "sell_tickets": _sale,
    "cancel_orders": _cancel,
    "reset_sales": _reset,
    "apply_request_log": _apply_log,
    "fresh_sales_run": _fresh_run,
    "record_results": _record,
    "load_telemetry_documents": _documents,
    "purge_sessions": _purge,
    "soft_delete_users": _soft_delete,
    "load_valid_rows": _valid_rows,
    "merge_duplicate_users": _merge,
    "archive_telemetry": _archive,
    "backfill_laps_from_documents": lambda spark, base: {"added_laps": jobs.backfill_laps_from_documents(spark, base)},
    "dedupe_laps": _dedupe,
    "invalid_requests": _requests,
    "upsert_results": lambda spark, base: {"session_results": jobs.upsert_results(spark, base)},
    "accumulate_standings": lambda spark, base: {"standings_drivers": jobs.accumulate_standings(spark, base)},
    "team_standings": lambda spark, base: {"standings_teams": jobs.team_standings(spark, base)},
    "replay_leaderboard": lambda spark, base: {"leaderboards": jobs.replay_leaderboard(spark, base)},
}

# Tables written as one folder per value of a column.
FOLDERS_BY = {"archived_laps": "season_id", "archived_documents": "season_id"}


def job_outputs(spark: SparkSession, job: str, base: str) -> dict[str, DataFrame]:
    """Every table ``job`` produces over the data set at ``base``; a job that only
    reports gives its one result under its own name."""
    if job in OUTPUTS:
        return OUTPUTS[job](spark, base)
    return {job: getattr(jobs, job)(spark, base)}


def write_outputs(spark: SparkSession, job: str, base: str, out: str, audit_log: str | None = None) -> list[str]:
    """Write the tables of ``job`` under ``out/<table>``; returns the table names.

    With ``audit_log``, the job's changes are appended to the lasting log stored there, and
    not written apart.
    """
    tables = job_outputs(spark, job, base)
    changes = tables.pop("audit_log", None) if audit_log else None
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if name in FOLDERS_BY:
            writer = writer.partitionBy(FOLDERS_BY[name])
        writer.parquet(f"{out.rstrip('/')}/{name}")
    if changes is not None:
        AuditLog(spark, audit_log).append(changes)
    return list(tables)


def written(spark: SparkSession, job: str, base: str, table: str) -> DataFrame:
    """Write every table of ``job`` to a new folder under the checkpoint folder, then
    return ``table`` as it was written."""
    out = scratch_path(spark, job)
    write_outputs(spark, job, base, out)
    return spark.read.parquet(f"{out}/{table}")
