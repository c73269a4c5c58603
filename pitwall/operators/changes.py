"""Change tracking: who changed what and when, soft deletes and snapshot diffs.

Every change is stamped with an instant and an actor. Operators return the new
state of a table as a DataFrame (Parquet tables are not updated in place) and the
audit rows the change produces.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions import actor_or_default, at_instant

AUDIT_COLUMNS = ("table_name", "row_id", "action", "changed_at", "changed_by")


def with_actor(requests: DataFrame, default: int = 1) -> DataFrame:
    """``seq, actor``: the call's actor, or ``default`` when it names none."""
    return requests.select("seq", actor_or_default("actor_id", default).alias("actor"))


def update_rows(
    target: DataFrame,
    updates: DataFrame,
    values: Mapping[str, Column],
    key: str = "id",
    update_key: str = "id",
    at: datetime | None = None,
) -> DataFrame:
    """Apply updates to ``target`` and stamp every matched row.

    ``updates`` holds ``update_key``, ``seq`` and ``actor_id``; a row matched by
    several updates takes the highest-seq one, whose actor (default 1) goes into
    ``updated_by``. ``values`` are column expressions over the update row. Matched
    rows are stamped even when no value changes; unmatched rows are unchanged.
    """
    stamp = at_instant(at)
    latest = updates.groupBy(F.col(update_key).alias(key)).agg(
        F.max_by(F.struct(actor_or_default("actor_id").alias("_by"), *[v.alias(f"_v_{c}") for c, v in values.items()]), F.col("seq")).alias("_u")
    )
    joined = target.join(latest, key, "left")
    hit = F.col("_u").isNotNull()
    cols = []
    for c in target.columns:
        if c in values:
            cols.append(F.when(hit, F.col("_u")[f"_v_{c}"]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, stamp).otherwise(F.col(c)).alias(c))
        elif c == "updated_by":
            cols.append(F.when(hit, F.col("_u")["_by"]).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def soft_delete(target: DataFrame, to_delete: Column, at: datetime | None = None, actor: int = 1,
                table_name: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Soft-delete the rows where ``to_delete`` holds: keep them, stamp
    ``deleted_at`` and ``deleted_by``. Rows already deleted keep their stamps.

    Returns the new table and one audit ``DELETE`` row per newly deleted row.
    """
    stamp = at_instant(at)
    fresh = F.coalesce(to_delete, F.lit(False)) & F.col("deleted_at").isNull()
    marked = target.withColumn("_fresh", fresh)
    new = marked.withColumn("deleted_by", F.when(F.col("_fresh"), F.lit(actor).cast("bigint")).otherwise(F.col("deleted_by"))) \
        .withColumn("deleted_at", F.when(F.col("_fresh"), stamp).otherwise(F.col("deleted_at")))
    audit = new.where("_fresh").select(
        F.lit(table_name).cast("string").alias("table_name"), F.col("id").cast("string").alias("row_id"),
        F.lit("DELETE").alias("action"), stamp.alias("changed_at"), F.lit(actor).cast("bigint").alias("changed_by"),
    )
    return new.drop("_fresh"), audit


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted (``deleted_at`` is NULL), whatever ``deleted_by`` holds."""
    return df.where(F.col("deleted_at").isNull())


def live_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: ``table_name, live_rows, deleted_rows``."""
    parts = [
        df.agg(
            F.count_if(F.col("deleted_at").isNull()).alias("live_rows"),
            F.count_if(F.col("deleted_at").isNotNull()).alias("deleted_rows"),
        ).select(F.lit(name).alias("table_name"), "live_rows", "deleted_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diff_snapshots(before: DataFrame, after: DataFrame, key: str = "id", columns: Sequence[str] | None = None) -> DataFrame:
    """Change rows between two snapshots: ``id, action, changed_columns``.

    Rows match on ``key``; NULLs compare equal. ``INSERT`` for keys only in
    ``after``, ``DELETE`` for keys only in ``before``, ``UPDATE`` when any other
    column differs, with the differing column names sorted.
    """
    cols = [c for c in (columns or before.columns) if c != key]
    b = before.select(F.col(key).alias("_k"), F.lit(True).alias("_in_b"), *[F.col(c).alias(f"_b_{c}") for c in cols])
    a = after.select(F.col(key).alias("_k"), F.lit(True).alias("_in_a"), *[F.col(c).alias(f"_a_{c}") for c in cols])
    j = b.join(a, "_k", "full")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}")), F.lit(c)) for c in sorted(cols)]))
    action = (
        F.when(F.col("_in_b").isNull(), F.lit("INSERT"))
        .when(F.col("_in_a").isNull(), F.lit("DELETE"))
        .when(F.size(changed) > 0, F.lit("UPDATE"))
    )
    empty = F.array().cast("array<string>")
    return j.select(
        F.col("_k").alias(key), action.alias("action"),
        F.when(action == "UPDATE", changed).otherwise(empty).alias("changed_columns"),
    ).where(F.col("action").isNotNull())


def audit_rows(changes: DataFrame, table_name: str, action: str, at: datetime | None = None,
               row_id: str = "id", actor: str = "actor_id") -> DataFrame:
    """One audit row per change row: ``table_name, row_id`` (as text), ``action``,
    ``changed_at`` and ``changed_by`` (the actor, default 1). ``seq`` is kept."""
    keep = ["seq"] if "seq" in changes.columns else []
    return changes.select(
        *keep, F.lit(table_name).alias("table_name"), F.col(row_id).cast("string").alias("row_id"),
        F.lit(action).alias("action"), at_instant(at).alias("changed_at"), actor_or_default(actor).alias("changed_by"),
    )
