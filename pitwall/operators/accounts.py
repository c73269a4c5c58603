"""Merging the accounts of one person."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import at_instant
from pitwall.operators.changes import audit_rows
from pitwall.operators.integrity import email_key
from pitwall.operators.joins import lookup_join


@dataclass
class MergeRun:
    """The tables after a merge; ``merged`` holds the accounts that left, with ``kept_id``."""

    users: DataFrame
    merged: DataFrame
    orders: DataFrame
    audit: DataFrame


def merged_into(users: DataFrame) -> DataFrame:
    """``id, kept_id`` of every account that gives way to another with the same address.

    Addresses are compared ignoring case. The lowest id that is not soft-deleted stays, or the
    lowest of all if every one is. Accounts without an address stay.
    """
    keyed = users.where(F.col("email").isNotNull()).select("id", "deleted_at", email_key().alias("_email"))
    kept = keyed.groupBy("_email").agg(
        F.min(F.struct(F.col("deleted_at").isNotNull(), F.col("id").alias("kept_id"))).alias("_best"), F.count(F.lit(1)).alias("_n"))
    kept = kept.where("_n > 1").select("_email", "_best.kept_id")
    return keyed.join(kept, "_email").where("id <> kept_id").select("id", "kept_id")


def merge_duplicate_users(users: DataFrame, orders: DataFrame, at: datetime | None = None, actor: int = 1) -> MergeRun:
    """Merge accounts that share an address and move their orders to the account that stays.

    Moved orders are stamped with ``at`` and ``actor``; each gives an audit ``UPDATE`` row and
    each merged account a ``DELETE`` row. A second merge changes nothing.
    """
    gone = merged_into(users)
    by = F.lit(actor).cast("bigint")
    moves = lookup_join(orders, gone.select(F.col("id").alias("user_id"), "kept_id"), "user_id", spread_by="id")
    moved = F.col("kept_id").isNotNull()
    new = {"user_id": F.col("kept_id"), "updated_at": at_instant(at), "updated_by": by}
    audit = audit_rows(moves.where(moved).select("id", by.alias("actor_id")), "orders", "UPDATE", at).unionByName(
        audit_rows(gone.select("id", by.alias("actor_id")), "users", "DELETE", at))
    return MergeRun(
        users.join(gone, "id", "left_anti").select(*users.columns),
        users.join(gone, "id").select(*users.columns, "kept_id"),
        moves.select(*[F.when(moved, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in orders.columns]),
        audit,
    )


def merge_summary(users: DataFrame, merged: DataFrame, orders: DataFrame) -> DataFrame:
    """Per account before the merge: ``id, kept_id`` (its own id if it stays) and the number of
    ``orders`` it has now. Takes the tables of a :class:`MergeRun`."""
    held = orders.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("orders"))
    every = users.select("id", F.col("id").alias("kept_id")).unionByName(merged.select("id", "kept_id"))
    return every.join(held, "id", "left").select("id", "kept_id", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
