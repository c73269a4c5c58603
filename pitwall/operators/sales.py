"""Ticket inventory, sales, cancellations and resets over tables of calls.

A sale call is checked in this order: ``unknown_ticket`` (NULL or no such ticket),
``unknown_user``, ``already_sold`` (the ticket is not unsold, has an order item, or
an earlier call sold it) and ``no_price`` (no tier or no base price). The first
valid call on a ticket wins. Serially that is a loop with row locks; here the
checks that do not depend on earlier calls are joins against per-ticket state,
and the winner of each ticket is ``min(seq)`` over its valid calls, a grouped
aggregation that partial aggregation keeps cheap even for a ticket that draws a
fifth of all calls. Winners are matched back on ``seq``, a unique key.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import actor_or_default, at_instant
from pitwall.operators.joins import lookup_join
from pitwall.operators.numbering import assign_ids, max_id
from pitwall.schemas import SCHEMAS


def available_tickets(tickets: DataFrame, sessions: DataFrame | None = None, status: str = "Scheduled") -> DataFrame:
    """Unsold tickets (``is_sold`` false; NULL is not available), optionally only of
    sessions with the given status. Soft-deleted tickets are kept."""
    out = tickets.where(F.col("is_sold") == F.lit(False))
    if sessions is not None:
        open_sessions = sessions.where(F.col("status") == status).select(F.col("id").alias("session_id"))
        out = out.join(open_sessions, "session_id", "left_semi")
    return out


def price_tickets(tickets: DataFrame, price_tiers: DataFrame) -> DataFrame:
    """Unsold tickets with their tier's base price; no or unknown tier drops out."""
    tiers = price_tiers.select(F.col("id").alias("price_tier_id"), "base_price")
    return available_tickets(tickets).select(F.col("id").alias("ticket_id"), "session_id", "price_tier_id").join(
        tiers, "price_tier_id"
    ).select("ticket_id", "session_id", "price_tier_id", "base_price")


def ticket_state(tickets: DataFrame, price_tiers: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per ticket: ``ticket_id, is_available, price`` for sale decisions.

    Available means unsold and not referenced by any order item; ``price`` is the
    tier's base price or NULL when the tier or its price is missing.
    """
    with_item = order_items.where(F.col("ticket_id").isNotNull()).select("ticket_id").distinct().withColumn("_has_item", F.lit(True))
    tiers = price_tiers.select(F.col("id").alias("price_tier_id"), F.col("base_price").alias("price"))
    return (
        tickets.select(F.col("id").alias("ticket_id"), "is_sold", "price_tier_id")
        .join(with_item, "ticket_id", "left")
        .join(tiers, "price_tier_id", "left")
        .select(
            "ticket_id",
            # A NULL sold flag is not "unsold": such a ticket is not for sale.
            (F.coalesce(F.col("is_sold") == F.lit(False), F.lit(False)) & F.col("_has_item").isNull()).alias("is_available"),
            "price",
        )
    )


def sale_checks(calls: DataFrame, state: DataFrame, users: DataFrame) -> DataFrame:
    """``calls`` with ``static_reason`` (the first failing check that does not depend
    on earlier calls) and ``price``."""
    known_users = users.select(F.col("id").alias("user_id")).distinct().withColumn("_user_known", F.lit(True))
    joined = lookup_join(lookup_join(calls, state.withColumn("_ticket_known", F.lit(True)), "ticket_id"), known_users, "user_id")
    reason = (
        F.when(F.col("ticket_id").isNull() | F.col("_ticket_known").isNull(), F.lit("unknown_ticket"))
        .when(F.col("user_id").isNull() | F.col("_user_known").isNull(), F.lit("unknown_user"))
        .when(~F.col("is_available"), F.lit("already_sold"))
        .when(F.col("price").isNull(), F.lit("no_price"))
    )
    return joined.withColumn("static_reason", reason).drop("_ticket_known", "_user_known", "is_available")


@dataclass
class SaleRun:
    """Outcomes of a batch of sale calls and the rows it changes or adds."""

    outcomes: DataFrame
    tickets: DataFrame
    new_orders: DataFrame
    new_items: DataFrame
    audit: DataFrame

    def orders(self, existing: DataFrame) -> DataFrame:
        return existing.unionByName(self.new_orders)

    def items(self, existing: DataFrame) -> DataFrame:
        return existing.unionByName(self.new_items)


def sale_calls(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == "sell_ticket").select("seq", "actor_id", "ticket_id", "user_id")


def sell_tickets(
    calls: DataFrame,
    tickets: DataFrame,
    price_tiers: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    at: datetime | None = None,
    state: DataFrame | None = None,
    order_base: int | None = None,
    item_base: int | None = None,
) -> SaleRun:
    """Process sale calls in seq order, each standing alone.

    The k-th sale by seq creates order ``max(order id) + k`` (status ``PAID``, total
    the price) and item ``max(item id) + k``; the ticket becomes sold, stamped with
    the time and the call's actor (default 1). Outcomes are one row per call:
    ``seq, ticket_id, user_id, sold, reason, price, order_id``.

    A caller that processes calls in batches can pass the ticket ``state`` (as
    :func:`ticket_state` gives it) and the id bases it already knows, so that they
    are not recomputed from the full tables for every batch.
    """
    if state is None:
        state = ticket_state(tickets, price_tiers, order_items)
    checked = sale_checks(calls, state, users)
    winners = checked.where(F.col("static_reason").isNull()).groupBy("ticket_id").agg(F.min("seq").alias("seq"))
    numbered = assign_ids(
        checked.join(winners.select("seq"), "seq", "left_semi").select("seq", "actor_id", "ticket_id", "user_id", "price"),
        ["seq"], above=0, out="_k",
    )
    order_base = max_id(orders) if order_base is None else order_base
    item_base = max_id(order_items) if item_base is None else item_base
    sold = numbered.select(
        "seq", "actor_id", "ticket_id", "user_id", "price",
        (F.col("_k") + order_base).alias("order_id"), (F.col("_k") + item_base).alias("item_id"),
    )
    outcomes = (
        checked.join(sold.select("seq", "order_id"), "seq", "left")
        .select(
            "seq", "ticket_id", "user_id",
            F.col("order_id").isNotNull().alias("sold"),
            F.when(F.col("order_id").isNull(), F.coalesce("static_reason", F.lit("already_sold"))).alias("reason"),
            F.when(F.col("order_id").isNotNull(), F.col("price")).alias("price"),
            "order_id",
        )
    )
    stamp = at_instant(at)
    actor = actor_or_default("actor_id")
    changed = sold.select(F.col("ticket_id").alias("id"), actor.alias("_by"))
    new_tickets = tickets.join(changed, "id", "left").select(
        *[
            F.when(F.col("_by").isNotNull(), F.lit(True)).otherwise(F.col("is_sold")).alias("is_sold") if c == "is_sold"
            else F.when(F.col("_by").isNotNull(), stamp).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.coalesce("_by", "updated_by").alias("updated_by") if c == "updated_by"
            else F.col(c)
            for c in SCHEMAS["tickets"].fieldNames()
        ]
    )
    new_orders = sold.select(
        F.col("order_id").alias("id"), "user_id", F.lit("PAID").alias("status"), F.col("price").alias("total"),
        stamp.alias("updated_at"), actor.alias("updated_by"),
        F.lit(None).cast("timestamp").alias("deleted_at"), F.lit(None).cast("bigint").alias("deleted_by"),
    )
    new_items = sold.select(F.col("item_id").alias("id"), "order_id", "ticket_id", "price")
    audit = sold.select(
        "seq", F.lit("orders").alias("table_name"), F.col("order_id").cast("string").alias("row_id"),
        F.lit("INSERT").alias("action"), stamp.alias("changed_at"), actor.alias("changed_by"),
    )
    return SaleRun(outcomes, new_tickets, new_orders, new_items, audit)


def cancel_calls(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("kind") == "cancel_order") & F.col("order_id").isNotNull()).select("seq", "actor_id", "order_id")


@dataclass
class CancelRun:
    summary: DataFrame
    orders: DataFrame
    tickets: DataFrame
    audit: DataFrame


def cancel_orders(calls: DataFrame, orders: DataFrame, order_items: DataFrame, tickets: DataFrame,
                  at: datetime | None = None) -> CancelRun:
    """Cancel the orders named by cancellation calls.

    Each existing order is cancelled once however often it is named: status becomes
    ``REFUNDED`` whatever it was and every existing ticket of its items becomes
    unsold; items and totals stay. Changed rows are stamped with the actor of the
    latest call that touched them. Unknown orders change nothing. ``summary`` is
    ``order_id, previous_status, status, tickets_freed``; ``audit`` has one UPDATE
    row per call on an existing order.
    """
    stamp = at_instant(at)
    known = orders.select(F.col("id").alias("order_id"), F.col("status").alias("previous_status"))
    hits = calls.join(known.select("order_id"), "order_id", "left_semi")
    per_order = hits.groupBy("order_id").agg(F.max_by(actor_or_default("actor_id"), F.col("seq")).alias("_by"),
                                             F.max("seq").alias("_last_seq"))
    item_tickets = (
        order_items.where(F.col("ticket_id").isNotNull()).select("order_id", "ticket_id")
        .join(per_order, "order_id")
        .join(tickets.select(F.col("id").alias("ticket_id")), "ticket_id", "left_semi")
    )
    freed_count = item_tickets.groupBy("order_id").agg(F.countDistinct("ticket_id").alias("tickets_freed"))
    summary = (
        per_order.join(known, "order_id")
        .join(freed_count, "order_id", "left")
        .select("order_id", "previous_status", F.lit("REFUNDED").alias("status"),
                F.coalesce("tickets_freed", F.lit(0)).cast("bigint").alias("tickets_freed"))
    )
    new_orders = _touch(orders, per_order.withColumnRenamed("order_id", "id"), {"status": F.lit("REFUNDED")}, stamp)
    freed = item_tickets.groupBy(F.col("ticket_id").alias("id")).agg(F.max_by("_by", "_last_seq").alias("_by"))
    new_tickets = _touch(tickets, freed, {"is_sold": F.lit(False)}, stamp)
    audit = hits.select(
        "seq", F.lit("orders").alias("table_name"), F.col("order_id").cast("string").alias("row_id"),
        F.lit("UPDATE").alias("action"), stamp.alias("changed_at"), actor_or_default("actor_id").alias("changed_by"),
    )
    return CancelRun(summary, new_orders, new_tickets, audit)


def _touch(target: DataFrame, changes: DataFrame, values: dict, stamp) -> DataFrame:
    """Apply ``values`` to the rows of ``target`` whose id is in ``changes`` (columns
    ``id, _by``) and stamp them with ``updated_at`` and ``updated_by``."""
    joined = target.join(changes.select("id", "_by"), "id", "left")
    hit = F.col("_by").isNotNull()
    cols = []
    for c in target.columns:
        if c in values:
            cols.append(F.when(hit, values[c]).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, stamp).otherwise(F.col(c)).alias(c))
        elif c == "updated_by":
            cols.append(F.when(hit, F.col("_by")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


@dataclass
class ResetRun:
    tickets: DataFrame
    orders: DataFrame
    order_items: DataFrame
    audit: DataFrame


def reset_sales(tickets: DataFrame, orders: DataFrame, order_items: DataFrame, at: datetime | None = None,
                actor: int = 1) -> ResetRun:
    """Empty orders and items and mark every ticket unsold, stamped by ``actor``.

    Results and standings are untouched. ``audit`` has a DELETE row per removed order.
    """
    stamp = at_instant(at)
    by = F.lit(actor).cast("bigint")
    new_tickets = tickets.withColumn("is_sold", F.lit(False)).withColumn("updated_at", stamp).withColumn("updated_by", by)
    audit = orders.select(
        F.lit("orders").alias("table_name"), F.col("id").cast("string").alias("row_id"), F.lit("DELETE").alias("action"),
        stamp.alias("changed_at"), by.alias("changed_by"),
    )
    return ResetRun(new_tickets, orders.where(F.lit(False)), order_items.where(F.lit(False)), audit)
