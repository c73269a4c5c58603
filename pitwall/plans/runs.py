"""Jobs that change tables, run to the end: every table is written, then the result is
returned as it was written. Each run writes to a new folder under the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import scratch_path
from pitwall.functions import at_instant
from pitwall.operators.accounts import merge_summary
from pitwall.operators.archive import archive_counts
from pitwall.operators.telemetry import new_laps
from pitwall.plans import jobs
from pitwall.plans.outputs import write_outputs, written
from pitwall.schemas import SCHEMAS
from pitwall.sources.audit_log import AuditLog
from pitwall.sources.tables import Catalog, append_rows, read_table, table_counts


def sell_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Sell tickets: orders, items, sold flags and audit rows; returns the outcome of every call."""
    return written(spark, "sell_tickets", base, "outcomes")


def cancel_orders(spark: SparkSession, base: str) -> DataFrame:
    """Cancel orders and free their tickets; returns the cancelled orders."""
    return written(spark, "cancel_orders", base, "summary")


def apply_request_log(spark: SparkSession, base: str) -> DataFrame:
    """Apply the call log in units to all its tables; returns the outcome of every call."""
    return written(spark, "apply_request_log", base, "outcomes")


def fresh_sales_run(spark: SparkSession, base: str) -> DataFrame:
    """Reset all sales, then apply the call log; returns the outcome of every call."""
    return written(spark, "fresh_sales_run", base, "outcomes")


def record_results(spark: SparkSession, base: str) -> DataFrame:
    """Record every submitted result; returns the driver standings."""
    return written(spark, "record_results", base, "standings_drivers")


def upsert_results(spark: SparkSession, base: str) -> DataFrame:
    """Keep the last result of every session and driver; returns the results."""
    return written(spark, "upsert_results", base, "session_results")


def accumulate_standings(spark: SparkSession, base: str) -> DataFrame:
    """Add up standings over all submissions; returns them."""
    return written(spark, "accumulate_standings", base, "standings_drivers")


def team_standings(spark: SparkSession, base: str) -> DataFrame:
    """Standings by constructor; returns them."""
    return written(spark, "team_standings", base, "standings_teams")


def replay_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Replay all leaderboard calls; returns the boards."""
    return written(spark, "replay_leaderboard", base, "leaderboards")


def load_telemetry_documents(spark: SparkSession, base: str) -> DataFrame:
    """Load lap documents and quarantine unfit ones; returns those loaded."""
    return written(spark, "load_telemetry_documents", base, "telemetry_documents")


def purge_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Purge sessions from laps and documents; returns the laps that stay."""
    return written(spark, "purge_sessions", base, "lap_times")


def _stored_laps(spark: SparkSession, laps: DataFrame) -> str:
    """A stored table of ``laps`` that jobs can append to."""
    path = scratch_path(spark, "stored-laps")
    laps.write.parquet(path)
    return path


def backfill_laps_from_documents(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Append the laps that only documents hold to the stored laps at ``path`` (by default a
    new copy of the table); returns the added laps."""
    added = written(spark, "backfill_laps_from_documents", base, "added_laps")
    append_rows(added, path or _stored_laps(spark, Catalog(spark, base)["lap_times"]), "lap_times")
    return added


def append_lap_delivery(spark: SparkSession, base: str) -> DataFrame:
    """Append a delivery of the timing feed to stored laps, without those already stored;
    returns all stored laps."""
    laps, at = Catalog(spark, base)["lap_times"], F.col("recorded_at")
    path = _stored_laps(spark, laps.where(at < at_instant(jobs.LAPS_STORED_UNTIL)))
    append_laps(spark, path, laps.where(at >= at_instant(jobs.LAPS_DELIVERED_FROM)))
    return read_table(spark, path, "lap_times")


def append_laps(spark: SparkSession, path: str, delivery: DataFrame) -> None:
    """Append the laps of ``delivery`` that the stored table at ``path`` lacks, as new files.
    The same delivery again adds nothing, so a run that was cut off can be repeated."""
    append_rows(new_laps(read_table(spark, path, "lap_times"), delivery), path, "lap_times")


def keep_audit_log(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Run two jobs, a fresh sales run and the soft deletion of users, that append their
    changes to one audit log; returns the log."""
    path = path or scratch_path(spark, "audit-log")
    for job in ("fresh_sales_run", "soft_delete_users"):
        write_outputs(spark, job, base, scratch_path(spark, job), audit_log=path)
    return AuditLog(spark, path).read()


def load_valid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Load every table under its unique columns and references: accepted rows are written
    by table, rejected ones apart; returns the rejected rows with their reasons."""
    return written(spark, "load_valid_rows", base, "rejected_rows")


def merge_duplicate_users(spark: SparkSession, base: str) -> DataFrame:
    """Merge accounts with the same address and move their orders; returns the account that
    each was merged into, with the orders it holds now."""
    out = scratch_path(spark, "merge_duplicate_users")
    write_outputs(spark, "merge_duplicate_users", base, out)
    return merge_summary(*(spark.read.parquet(f"{out}/{t}") for t in ("users", "merged_users", "ticket_orders")))


def archive_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Move the telemetry of past seasons into one archive per season; returns how many laps
    and documents each archive and the live tables hold."""
    out = scratch_path(spark, "archive_telemetry")
    write_outputs(spark, "archive_telemetry", base, out)

    def seasons_of(archived: str, live: str, key: str) -> DataFrame:
        season = F.lit(None).cast("bigint").alias("season_id")
        schema = f"{key} bigint, season_id bigint"
        return spark.read.schema(schema).parquet(f"{out}/{archived}").select("season_id").unionByName(
            spark.read.parquet(f"{out}/{live}").select(season))

    return archive_counts(seasons_of("archived_laps", "lap_times", "id"), seasons_of("archived_documents", "telemetry_docs", "seq"),
                          Catalog(spark, base)["seasons"])


def race_reports(spark: SparkSession, base: str) -> DataFrame:
    """Store the full picture of every driver's session; returns the stored reports."""
    return written(spark, "race_reports", base, "race_reports")


def invalid_requests(spark: SparkSession, base: str) -> DataFrame:
    """Split the call log into valid and invalid calls; returns the invalid ones."""
    return written(spark, "invalid_requests", base, "quarantine")


def integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Check all tables; returns the report."""
    return written(spark, "integrity_report", base, "integrity_report")


def reset_sales(spark: SparkSession, base: str) -> DataFrame:
    """Clear all orders and items and mark every ticket unsold; returns the tickets."""
    tickets = written(spark, "reset_sales", base, "tickets")
    return tickets.select("id", "session_id", "price_tier_id", "is_sold", "updated_at", "updated_by")


def soft_delete_users(spark: SparkSession, base: str) -> DataFrame:
    """Soft-delete inactive users with audit rows; returns whether each user is live."""
    users = written(spark, "soft_delete_users", base, "users")
    return users.select("id", "deleted_at", "deleted_by", F.col("deleted_at").isNull().alias("live"))


def load_tables(spark: SparkSession, base: str) -> DataFrame:
    """Write every table with its declared types, so that a value of another type fails
    the load; returns the row and column counts of what was written."""
    out = scratch_path(spark, "load_tables")
    write_outputs(spark, "load_tables", base, out)
    return table_counts({name: read_table(spark, f"{out}/{name}", name) for name in SCHEMAS})
