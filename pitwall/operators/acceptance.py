"""Which rows a database with unique columns and references would take in.

Tables load in dependency order and each table's rows by ascending id. A rejected row is as
good as absent: rows that refer to it are rejected too, and it never makes a later row a
duplicate.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.operators.integrity import REFERENCES, email_key, orphans

# Parents before children.
LOAD_ORDER = ("seasons", "tracks", "price_tiers", "grand_prix", "race_sessions", "users", "tickets", "ticket_orders", "order_items")


def _unique(table: str) -> tuple[str, Column] | None:
    """The column of a table that is unique, and the form in which its values compare."""
    return {
        "seasons": ("year", F.col("year")), "users": ("email", email_key()), "order_items": ("ticket_id", F.col("ticket_id")),
    }.get(table)


def rejected_rows(rows: DataFrame, parents: list[tuple[str, DataFrame]], unique: tuple[str, Column] | None = None) -> DataFrame:
    """``row_id, reason`` for every row of ``rows`` that breaks a rule; the first one counts.

    ``duplicate:<column>``: an accepted row with a lower id has the same value.
    ``missing_parent:<column>``: the value is not among the accepted ids of the parent table
    (``parents`` pairs the columns with them, in the order of the rules). NULL breaks no rule.
    """
    broken = [
        orphans(rows, column, accepted).select("id", F.struct(F.lit(i).alias("rule"), F.lit(f"missing_parent:{column}").alias("reason")).alias("_r"))
        for i, (column, accepted) in enumerate(parents, 1)
    ]
    if unique:
        column, value = unique
        keyed = rows.select("id", value.alias("_key")).where("_key is not null")
        # The lowest id with all parents present is accepted; every later row repeats it.
        able = reduce(lambda left, b: left.join(b.select("id"), "id", "left_anti"), broken, keyed)
        taken = able.groupBy("_key").agg(F.min("id").alias("_first"))
        again = keyed.join(taken, "_key").where("id > _first")
        broken.append(again.select("id", F.struct(F.lit(0).alias("rule"), F.lit(f"duplicate:{column}").alias("reason")).alias("_r")))
    if not broken:
        return rows.where("false").select(F.col("id").alias("row_id"), F.lit("").alias("reason"))
    found = reduce(DataFrame.unionByName, broken).groupBy(F.col("id").alias("row_id")).agg(F.min("_r").alias("_r"))
    return found.select("row_id", "_r.reason")


def accept_tables(tables: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """(accepted rows of each table, rejected rows of all: ``table_name, row_id, reason``).

    The rejected rows of a table are few; they are written once and looked up by its
    children. Accepted rows keep all their columns.
    """
    accepted: dict[str, DataFrame] = {}
    rejected = []
    for name in LOAD_ORDER:
        parents = [(column, accepted[parent].select("id")) for child, column, parent in REFERENCES if child == name]
        out = materialize(rejected_rows(tables[name], parents, _unique(name)))
        accepted[name] = tables[name].join(out.select(F.col("row_id").alias("id")), "id", "left_anti").select(*tables[name].columns)
        rejected.append(out.select(F.lit(name).alias("table_name"), "row_id", "reason"))
    return accepted, reduce(DataFrame.unionByName, rejected)
