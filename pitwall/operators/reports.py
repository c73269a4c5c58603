"""The reporting views: calendar, standings, sales dashboard and recent changes.

Large fact tables (tickets, order items) are aggregated down to one row per session
before they meet the calendar, so the wide calendar join runs on small inputs and
hot sessions are collapsed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import utc_date


def sessions_extended(sessions: DataFrame, grand_prix: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every session with its grand prix name, track name and country.

    Inner joins, so a session with a NULL or unresolved grand prix or track drops
    out; nothing is filtered for soft deletion and no order is implied.
    """
    gp = grand_prix.select(F.col("id").alias("_gp_id"), F.col("name").alias("grand_prix"), F.col("track_id").alias("_tr_id"))
    tr = tracks.select(F.col("id").alias("_tr_id"), F.col("name").alias("track"), "country")
    return (
        sessions.select("id", "session_type", "session_datetime", F.col("grand_prix_id").alias("_gp_id"))
        .join(gp, "_gp_id")
        .join(tr, "_tr_id")
        .select("id", "session_type", "session_datetime", "grand_prix", "track", "country")
    )


def driver_standings_full(standings: DataFrame, seasons: DataFrame) -> DataFrame:
    """Standings with the season year; rows without a season drop out. The driver is
    given by id. Neither sorted nor ranked."""
    s = seasons.select(F.col("id").alias("season_id"), "year")
    return standings.join(s, "season_id").select("year", "driver_id", "points", "wins")


def _ticket_rows_per_session(tickets: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per session: joined ticket rows, sold and available rows, and item revenue.

    A ticket joined to k items stands for k rows (one when it has none), exactly as
    the row-level left join would produce, but the join runs on per-ticket item
    aggregates, so its keys are unique on both sides.
    """
    per_ticket = order_items.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("_items"), F.sum("price").alias("_revenue")
    )
    t = tickets.select(F.col("id").alias("ticket_id"), "session_id", "is_sold").where(F.col("session_id").isNotNull())
    rows = F.greatest(F.coalesce(F.col("_items"), F.lit(0)), F.lit(1))
    return (
        t.join(per_ticket, "ticket_id", "left")
        .groupBy("session_id")
        .agg(
            F.sum(rows).alias("total_tickets"),
            F.sum(F.when(F.col("is_sold"), rows).otherwise(0)).alias("sold_tickets"),
            F.sum(F.when(~F.col("is_sold"), rows).otherwise(0)).alias("available_tickets"),
            F.sum("_revenue").alias("total_revenue"),
        )
    )


def dashboard_summary(
    grand_prix: DataFrame,
    seasons: DataFrame,
    tracks: DataFrame,
    sessions: DataFrame,
    tickets: DataFrame,
    order_items: DataFrame,
) -> DataFrame:
    """Ticket inventory, sales and revenue per grand prix and session instant.

    Grand prix, season, track and session are joined by equality; tickets and their
    items are left-joined, so a session without tickets shows zeros. Rows group by
    grand prix, season year, track, the session instant and status, so sessions that
    share instant and status merge (NULLs form their own group). Revenue includes
    refunded items. Sorted by season year descending, then grand prix id.
    """
    gp = grand_prix.select(
        F.col("id").alias("grand_prix_id"), F.col("name").alias("grand_prix"),
        F.col("season_id").alias("_season_id"), F.col("track_id").alias("_track_id"),
    )
    s = seasons.select(F.col("id").alias("_season_id"), F.col("year").alias("season_year"))
    t = tracks.select(F.col("id").alias("_track_id"), F.col("name").alias("track_name"), "country")
    ss = sessions.select(
        F.col("id").alias("session_id"), F.col("grand_prix_id"), "session_datetime", "status"
    )
    calendar = gp.join(s, "_season_id").join(t, "_track_id").join(ss, "grand_prix_id")
    per_session = _ticket_rows_per_session(tickets, order_items)
    keys = ["grand_prix_id", "grand_prix", "season_year", "track_name", "country", "session_datetime", "status"]
    out = (
        calendar.join(per_session, "session_id", "left")
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("total_tickets"), F.lit(0)).cast("bigint").alias("total_tickets"),
            F.coalesce(F.sum("sold_tickets"), F.lit(0)).cast("bigint").alias("sold_tickets"),
            F.coalesce(F.sum("available_tickets"), F.lit(0)).cast("bigint").alias("available_tickets"),
            F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
        )
    )
    return out.select(
        "grand_prix_id", "grand_prix", "season_year", "track_name", "country",
        utc_date("session_datetime").alias("session_date"), "status",
        "total_tickets", "sold_tickets", "available_tickets", "total_revenue",
    ).orderBy(F.col("season_year").desc(), F.col("grand_prix_id").asc())


def ticket_sales(tickets: DataFrame, sessions: DataFrame, grand_prix: DataFrame, tracks: DataFrame) -> DataFrame:
    """Sold and total tickets per session type and track name, text compared exactly.

    Tickets whose session, grand prix or track does not resolve drop out, and
    sessions without tickets do not appear. Tickets are counted per session first.
    """
    per_session = (
        tickets.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count_if(F.col("is_sold")).alias("_sold"), F.count(F.lit(1)).alias("_total"))
    )
    gp = grand_prix.select(F.col("id").alias("_gp_id"), F.col("track_id").alias("_tr_id"))
    tr = tracks.select(F.col("id").alias("_tr_id"), F.col("name").alias("track"))
    ss = sessions.select(F.col("id").alias("session_id"), F.col("grand_prix_id").alias("_gp_id"), "session_type")
    return (
        per_session.join(ss, "session_id")
        .join(gp, "_gp_id")
        .join(tr, "_tr_id")
        .groupBy("session_type", "track")
        .agg(F.sum("_sold").cast("bigint").alias("sold"), F.sum("_total").cast("bigint").alias("total"))
    )


def recent_changes(audit_log: DataFrame, users: DataFrame, n: int = 50) -> DataFrame:
    """The latest ``n`` audit entries with the name of the user who made each.

    Order is ``changed_at`` descending with NULL first, then id descending. The top
    rows are picked per partition before a single merge (a top-k, not a full
    sort), and only those ``n`` rows meet the users table; an unknown user gives a
    NULL name.
    """
    top = audit_log.orderBy(F.col("changed_at").desc_nulls_first(), F.col("id").desc()).limit(n)
    u = users.select(F.col("id").alias("changed_by"), F.col("full_name").alias("changed_by_name"))
    # The users scan streams past the n changed_by values (broadcast), leaving at
    # most n user rows for the final left join.
    named = u.join(F.broadcast(top.select("changed_by")), "changed_by", "left_semi")
    return (
        top.join(named, "changed_by", "left")
        .select("id", "table_name", "row_id", "action", "changed_at", "changed_by_name")
    )
