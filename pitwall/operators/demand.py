"""What buyers ask for: sales by day, buyers turned away, and tracks with the same fans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import utc_date
from pitwall.operators.requests import RequestLogRun
from pitwall.operators.sales import ticket_state


def daily_sales(run: RequestLogRun, requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales, refunds and net revenue of an applied call log by the UTC date of the calls.

    A refund is the first cancellation that reached an order, counted at the order's total
    (0 if unknown). Orders that ``orders``, the table before the log, has as refunded don't
    count again.
    """
    given = orders.where(~F.col("status").eqNullSafe(F.lit("REFUNDED"))).select(F.col("id").alias("order_id"), "total")
    totals = given.unionByName(run.sales.select("order_id", F.col("price").alias("total")))
    none = F.lit(None).cast("decimal(12,2)")
    sold = run.sales.select("seq", F.col("price").alias("sale"), none.alias("refund"))
    refunded = run.cancellations.join(totals, "order_id").select(
        "seq", none.alias("sale"), F.coalesce("total", F.lit(0)).alias("refund"))
    days = requests.select("seq", utc_date("requested_at").alias("day"))
    by_day = sold.unionByName(refunded).join(days, "seq").groupBy("day").agg(
        F.count("sale").alias("sales"), F.count("refund").alias("refunds"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(name) for c, name in (("sale", "revenue"), ("refund", "refunded"))],
    )
    return by_day.withColumn("net", (F.col("revenue") - F.col("refunded")).cast("decimal(28,2)"))


def unmet_demand(run: RequestLogRun, requests: DataFrame, tickets: DataFrame, users: DataFrame, price_tiers: DataFrame) -> DataFrame:
    """Per session, how many buyers asked for a ticket, how many got one, and what is left.

    A request is a sale call for a known ticket by a known user, applied or not. A buyer with
    one applied request for the session is served, even if the order was cancelled later.
    ``tickets_left`` counts the tickets that another sale could buy after the log. Tickets
    without a session form a group of their own.
    """
    calls = requests.where(F.col("kind") == "sell_ticket").select("seq", "ticket_id", "user_id")
    asked = (
        calls.join(tickets.select(F.col("id").alias("ticket_id"), "session_id"), "ticket_id")
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        .join(run.outcomes.select("seq", "applied"), "seq")
    )
    # One row per buyer first: a session that draws most calls is then counted in parts.
    buyers = asked.groupBy("session_id", "user_id").agg(F.count(F.lit(1)).alias("calls"), F.max("applied").alias("served"))
    demand = buyers.groupBy("session_id").agg(
        F.sum("calls").alias("requests"), F.count(F.lit(1)).alias("buyers"), F.count_if("served").alias("served"))
    on_sale = ticket_state(run.tickets, price_tiers, run.order_items).where(F.col("is_available") & F.col("price").isNotNull())
    left = on_sale.join(tickets.select(F.col("id").alias("ticket_id"), "session_id"), "ticket_id").groupBy(
        F.col("session_id").alias("_session")).agg(F.count(F.lit(1)).alias("_left"))
    return demand.join(left, F.col("session_id").eqNullSafe(F.col("_session")), "left").select(
        "session_id", "requests", "buyers", "served", (F.col("buyers") - F.col("served")).alias("turned_away"),
        F.coalesce("_left", F.lit(0)).cast("bigint").alias("tickets_left"),
    )


def fans(orders: DataFrame, order_items: DataFrame, tickets: DataFrame, sessions: DataFrame, grand_prix: DataFrame,
         tracks: DataFrame, users: DataFrame) -> DataFrame:
    """``user_id, track_id``: known users with a paid ticket for a session at the track, once each."""
    places = (
        sessions.select(F.col("id").alias("session_id"), "grand_prix_id")
        .join(grand_prix.select(F.col("id").alias("grand_prix_id"), "track_id"), "grand_prix_id")
        .join(tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi")
        .select("session_id", "track_id")
    )
    paid = orders.where(F.col("status") == "PAID").select(F.col("id").alias("order_id"), "user_id")
    return (
        order_items.select("order_id", "ticket_id").join(paid, "order_id")
        .join(tickets.select(F.col("id").alias("ticket_id"), "session_id"), "ticket_id")
        .join(places, "session_id").select("user_id", "track_id").distinct()
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    )


def tracks_bought_together(fans: DataFrame) -> DataFrame:
    """Pairs of tracks with common fans, and how much more often they share them than chance
    would have it (``lift``).

    Users with the same set of tracks are counted together before their pairs are made, so the
    work follows the number of different sets, not the number of users.
    """
    sets = fans.groupBy("user_id").agg(F.sort_array(F.collect_set("track_id")).alias("tracks"))
    sets = sets.groupBy("tracks").agg(F.count(F.lit(1)).alias("n"))
    first = sets.select("n", "tracks", F.posexplode("tracks").alias("at", "track_a"))
    pairs = first.select("n", "track_a", F.explode(F.slice("tracks", F.col("at") + 2, F.size("tracks"))).alias("track_b"))
    both = pairs.groupBy("track_a", "track_b").agg(F.sum("n").alias("fans_both"))
    each = fans.groupBy("track_id").agg(F.count(F.lit(1)).alias("fans"))
    total = fans.agg(F.count_distinct("user_id")).first()[0]
    return (
        both.join(each.select(F.col("track_id").alias("track_a"), F.col("fans").alias("fans_a")), "track_a")
        .join(each.select(F.col("track_id").alias("track_b"), F.col("fans").alias("fans_b")), "track_b")
        .select("track_a", "track_b", "fans_a", "fans_b", "fans_both",
                (F.col("fans_both").cast("double") * total / (F.col("fans_a").cast("double") * F.col("fans_b"))).alias("lift"))
    )
