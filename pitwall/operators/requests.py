"""Apply the application's call log: results, sales and cancellations, in units.

Serial semantics: units (calls sharing a ``unit_id``; a NULL id is a unit of its
own) run one at a time in order of their lowest seq, their calls in seq order, and
a unit applies only if every call succeeds at its turn.

Most checks do not depend on other calls: a result needs a known session; a sale
needs a known ticket and user, an unsold ticket with no order item and a price. A
cancellation always succeeds. The only interaction between units is a ticket that
two of them try to sell: the earliest applied unit takes it, and every later unit
selling it fails. Because a cancelled sale keeps its order item, a sold ticket is
never sold again, so cancellations never change whether a sale can succeed.

So a unit with a static failure is rejected outright, and the remaining
"candidate" units are resolved by rounds on the conflict graph only: accept every
undecided unit that is the earliest remaining unit on all its contested tickets,
then reject every undecided unit that shares a ticket with an accepted one. The
globally earliest undecided unit is accepted in every round, so the rounds end;
their number is the length of the longest chain of conflicts. Each round works on
the contested pairs only and is checkpointed to keep the plan small.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import materialize
from pitwall.functions import actor_or_default, at_instant
from pitwall.operators.joins import lookup_join
from pitwall.operators.numbering import assign_ids, max_id
from pitwall.operators.results import accumulated_standings, upsert_results
from pitwall.operators.sales import sale_checks, ticket_state

LOG_KINDS = ("record_result", "sell_ticket", "cancel_order")
UNIT = ("_lone", "_uid")


def log_calls(requests: DataFrame) -> DataFrame:
    """Result, sale and cancellation calls with their unit key and unit start."""
    calls = requests.where(F.col("kind").isin(*LOG_KINDS)).select(
        "seq", "unit_id", "actor_id", "kind", "session_id", "driver_id", "constructor_id", "position",
        "ticket_id", "user_id", "order_id",
        F.col("unit_id").isNull().alias("_lone"), F.coalesce("unit_id", "seq").alias("_uid"),
    )
    starts = calls.groupBy(*UNIT).agg(F.min("seq").alias("_start"))
    return calls.join(starts, list(UNIT))


def _checked_calls(calls: DataFrame, sessions: DataFrame, tickets: DataFrame, price_tiers: DataFrame,
                   users: DataFrame, order_items: DataFrame) -> DataFrame:
    """Calls with ``_reason``: the failure that does not depend on other units."""
    known_sessions = sessions.select(F.col("id").alias("session_id")).distinct().withColumn("_session_known", F.lit(True))
    checked = lookup_join(sale_checks(calls, ticket_state(tickets, price_tiers, order_items), users), known_sessions, "session_id")
    kind = F.col("kind")
    result_bad = F.col("session_id").isNull() | F.col("driver_id").isNull() | F.col("_session_known").isNull()
    reason = (
        F.when((kind == "record_result") & result_bad, F.lit("invalid_result"))
        .when(kind == "sell_ticket", F.col("static_reason"))
    )
    checked = checked.withColumn("_reason", reason).drop("static_reason", "_session_known")
    # A unit selling one ticket twice fails on the second call: the first sold it.
    sells = (kind == "sell_ticket") & F.col("_reason").isNull()
    firsts = checked.where(sells).groupBy(*UNIT, "ticket_id").agg(F.min("seq").alias("_first"))
    checked = checked.join(firsts, [*UNIT, "ticket_id"], "left")
    repeat = sells & (F.col("seq") != F.col("_first"))
    return checked.withColumn("_reason", F.when(repeat, F.lit("already_sold")).otherwise(F.col("_reason"))).drop("_first")


def _resolve_contested(pairs: DataFrame) -> DataFrame:
    """Accepted unit starts among candidate units that contest tickets.

    ``pairs`` holds ``_start`` (a unit's lowest seq, which identifies it) and
    ``ticket_id`` for every contested ticket a candidate unit sells. Each round is
    one written table: undecided units that head every ticket they sell become
    accepted, and undecided units on a ticket an accepted unit holds are removed.
    A unit's rows are kept or removed together, so its remaining rows are all its
    contested tickets.
    """
    state = materialize(pairs.withColumn("_accepted", F.lit(False)))
    while not state.where(~F.col("_accepted")).isEmpty():
        heads = state.groupBy("ticket_id").agg(F.min("_start").alias("_head"))
        per_unit = (
            state.where(~F.col("_accepted")).join(heads, "ticket_id")
            .groupBy("_start")
            .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_start") == F.col("_head")).alias("_heads"))
        )
        newly = per_unit.where(F.col("_n") == F.col("_heads")).select("_start", F.lit(True).alias("_new"))
        marked = state.join(newly, "_start", "left").select(
            "_start", "ticket_id", (F.col("_accepted") | F.col("_new").isNotNull()).alias("_accepted")
        )
        claimed = marked.where("_accepted").select("ticket_id").distinct()
        losers = marked.where(~F.col("_accepted")).join(claimed, "ticket_id", "left_semi").select("_start").distinct()
        state = materialize(marked.join(losers, "_start", "left_anti"))
    return state.where("_accepted").select("_start").distinct()


def resolve_units(checked: DataFrame) -> DataFrame:
    """Unit starts (``_start``) of the units that apply."""
    failed = checked.where(F.col("_reason").isNotNull()).select("_start").distinct()
    candidates = checked.select("_start").distinct().join(failed, "_start", "left_anti")
    sells = checked.where(F.col("kind") == "sell_ticket").join(candidates, "_start", "left_semi").select("_start", "ticket_id")
    contested = sells.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("_units")).where("_units > 1").select("ticket_id")
    pairs = sells.join(contested, "ticket_id", "left_semi")
    in_conflict = pairs.select("_start").distinct()
    free = candidates.join(in_conflict, "_start", "left_anti")
    return free.unionByName(_resolve_contested(pairs))


@dataclass
class RequestLogRun:
    """Per-call outcomes and the tables after the applied calls."""

    outcomes: DataFrame
    session_results: DataFrame
    standings_drivers: DataFrame
    tickets: DataFrame
    orders: DataFrame
    order_items: DataFrame
    audit: DataFrame
    refunds: DataFrame
    sales: DataFrame
    cancellations: DataFrame


def apply_request_log(
    requests: DataFrame,
    sessions: DataFrame,
    grand_prix: DataFrame,
    tickets: DataFrame,
    price_tiers: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    at: datetime | None = None,
    order_base: int | None = None,
    item_base: int | None = None,
) -> RequestLogRun:
    """Apply result, sale and cancellation calls in units, all or nothing per unit.

    Outcomes are ``seq, kind, applied, reason, order_id``: failing calls of a
    rejected unit keep their reason (``invalid_result``, ``unknown_ticket``,
    ``unknown_user``, ``already_sold``, ``no_price``), the others get
    ``unit_failed``. The k-th applied sale by seq creates order ``order_base + k``
    (default: the largest existing order id) and item ``item_base + k`` likewise. A cancellation succeeds on any order;
    it refunds an order that exists at its turn and frees the order's tickets.
    Changed rows are stamped with ``at`` and the call's actor (default 1). ``refunds`` lists
    the cancellations of orders that the log itself created: ``seq, order_id, sale_seq,
    ticket_id, freed``, where only the first one to run frees the ticket. ``sales`` has the
    applied sales with their ``order_id`` and ``price``, and ``cancellations`` the first call
    (``seq``) that cancelled each order, given or new.
    """
    stamp = at_instant(at)
    calls = log_calls(requests)
    checked = materialize(_checked_calls(calls, sessions, tickets, price_tiers, users, order_items))
    applied_units = materialize(resolve_units(checked).withColumn("_applied", F.lit(True)))
    marked = checked.join(applied_units, "_start", "left").withColumn("_applied", F.coalesce("_applied", F.lit(False)))

    applied_sales = marked.where(F.col("_applied") & (F.col("kind") == "sell_ticket"))
    taken = applied_sales.select("ticket_id", F.col("_start").alias("_taker"))
    base = max_id(orders) if order_base is None else order_base
    item_base = max_id(order_items) if item_base is None else item_base
    numbered = assign_ids(applied_sales.select("seq", "_start", "actor_id", "ticket_id", "user_id", "price"), ["seq"], out="_k")
    sold = materialize(numbered.withColumn("order_id", F.col("_k") + base).withColumn("_item_id", F.col("_k") + item_base))

    lost = (F.col("kind") == "sell_ticket") & F.col("_reason").isNull() & F.col("_taker").isNotNull() & (F.col("_taker") < F.col("_start"))
    outcomes = (
        lookup_join(marked, taken, "ticket_id", "left")
        .join(sold.select("seq", F.col("order_id").alias("_new_order")), "seq", "left")
        .select(
            "seq", "kind", F.col("_applied").alias("applied"),
            F.when(F.col("_applied"), F.lit(None).cast("string"))
            .when(F.col("_reason").isNotNull(), F.col("_reason"))
            .when(lost, F.lit("already_sold"))
            .otherwise(F.lit("unit_failed")).alias("reason"),
            F.col("_new_order").alias("order_id"),
        )
    )

    # Results and standings from applied result calls only.
    applied_results = marked.where(F.col("_applied") & (F.col("kind") == "record_result"))
    session_results = upsert_results(applied_results)
    standings = accumulated_standings(applied_results, sessions, grand_prix)

    # Cancellations: effective when the order exists at the call's turn.
    cancels = marked.where(F.col("_applied") & (F.col("kind") == "cancel_order") & F.col("order_id").isNotNull())
    existing = orders.select(F.col("id").alias("order_id")).withColumn("_existing", F.lit(True))
    new_orders_at = sold.select("order_id", F.col("_start").alias("_s_start"), F.col("seq").alias("_s_seq"), F.col("ticket_id").alias("_s_ticket"))
    effective = (
        cancels.join(existing, "order_id", "left").join(new_orders_at, "order_id", "left")
        .where(
            F.col("_existing").isNotNull()
            | (F.col("_s_start").isNotNull()
               & ((F.col("_s_start") < F.col("_start")) | ((F.col("_s_start") == F.col("_start")) & (F.col("_s_seq") < F.col("seq")))))
        )
        .withColumn("_when", F.struct("_start", "seq"))
        .withColumn("_by", actor_or_default("actor_id"))
    )
    of_new = effective.where(F.col("_s_seq").isNotNull())
    first_cancel = of_new.groupBy("order_id").agg(F.min("_when").alias("_first"))
    refunds = of_new.join(first_cancel, "order_id").select(
        "seq", "order_id", F.col("_s_seq").alias("sale_seq"), F.col("_s_ticket").alias("ticket_id"),
        (F.col("_when") == F.col("_first")).alias("freed"),
    )
    last_cancel = effective.groupBy("order_id").agg(F.max_by("_by", "_when").alias("_c_by"), F.max("_when").alias("_c_when"))

    # Orders: new ones are PAID unless a later cancellation refunded them.
    new_orders = sold.join(last_cancel, "order_id", "left").select(
        F.col("order_id").alias("id"), "user_id",
        F.when(F.col("_c_by").isNotNull(), F.lit("REFUNDED")).otherwise(F.lit("PAID")).alias("status"),
        F.col("price").alias("total"), stamp.alias("updated_at"),
        F.coalesce("_c_by", actor_or_default("actor_id")).alias("updated_by"),
        F.lit(None).cast("timestamp").alias("deleted_at"), F.lit(None).cast("bigint").alias("deleted_by"),
    )
    old = orders.join(last_cancel.withColumnRenamed("order_id", "id"), "id", "left")
    hit = F.col("_c_by").isNotNull()
    updated_orders = old.select(
        *[
            F.when(hit, F.lit("REFUNDED")).otherwise(F.col("status")).alias("status") if c == "status"
            else F.when(hit, stamp).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.when(hit, F.col("_c_by")).otherwise(F.col("updated_by")).alias("updated_by") if c == "updated_by"
            else F.col(c)
            for c in orders.columns
        ]
    ).unionByName(new_orders)

    # Tickets: sold ones become sold; tickets of refunded orders become unsold.
    new_items = sold.select(F.col("_item_id").alias("id"), "order_id", "ticket_id", "price")
    all_items = order_items.unionByName(new_items)
    freed = (
        all_items.where(F.col("ticket_id").isNotNull()).select("order_id", "ticket_id")
        .join(last_cancel, "order_id")
        .groupBy("ticket_id").agg(F.max_by("_c_by", "_c_when").alias("_f_by"))
    )
    sold_by = sold.select("ticket_id", actor_or_default("actor_id").alias("_s_by"))
    t = tickets.join(sold_by.withColumnRenamed("ticket_id", "id"), "id", "left").join(freed.withColumnRenamed("ticket_id", "id"), "id", "left")
    touched = F.col("_s_by").isNotNull() | F.col("_f_by").isNotNull()
    new_tickets = t.select(
        *[
            F.when(F.col("_f_by").isNotNull(), F.lit(False)).when(F.col("_s_by").isNotNull(), F.lit(True)).otherwise(F.col("is_sold")).alias("is_sold") if c == "is_sold"
            else F.when(touched, stamp).otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
            else F.coalesce("_f_by", "_s_by", "updated_by").alias("updated_by") if c == "updated_by"
            else F.col(c)
            for c in tickets.columns
        ]
    )

    audit = sold.select(
        "seq", F.lit("orders").alias("table_name"), F.col("order_id").cast("string").alias("row_id"),
        F.lit("INSERT").alias("action"), stamp.alias("changed_at"), actor_or_default("actor_id").alias("changed_by"),
    ).unionByName(
        effective.select(
            "seq", F.lit("orders").alias("table_name"), F.col("order_id").cast("string").alias("row_id"),
            F.lit("UPDATE").alias("action"), stamp.alias("changed_at"), F.col("_by").alias("changed_by"),
        )
    )
    first_calls = effective.groupBy("order_id").agg(F.min_by("seq", "_when").alias("seq"))
    sales = sold.select("seq", "order_id", "ticket_id", "user_id", "price")
    return RequestLogRun(outcomes, session_results, standings, new_tickets, updated_orders, all_items, audit, refunds, sales, first_calls)


def unit_outcomes(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per unit with a non-NULL id: ``unit_id, calls, first_seq, applied,
    first_reason`` (the reason of its first call not failed by the unit)."""
    units = requests.where(F.col("kind").isin(*LOG_KINDS) & F.col("unit_id").isNotNull()).select("seq", "unit_id")
    joined = units.join(outcomes.select("seq", "applied", "reason"), "seq")
    own = F.when(F.col("reason") != "unit_failed", F.col("seq"))
    return joined.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.min("seq").alias("first_seq"),
        F.bool_and("applied").alias("applied"),
        F.min_by("reason", own).alias("first_reason"),
    )
