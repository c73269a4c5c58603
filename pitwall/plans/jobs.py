"""Named jobs over a data set folder holding ``<table>.parquet`` for each table.

Every job takes ``(spark, base)`` and returns a DataFrame; jobs that produce new
table states expose them through the ``*_run`` functions, which the command line
runner writes out. Change stamps use :data:`RUN_AT` so that reruns give the same
rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.config import materialize, scratch_path
from pitwall.functions import at_instant
from pitwall.operators import accounts, archive, changes, demand, integrity, leaderboard, race_reports as races, reports, results, sales, search, telemetry
from pitwall.operators.acceptance import LOAD_ORDER, accept_tables
from pitwall.operators.numbering import max_id
from pitwall.operators.ratings import pace_ratings
from pitwall.operators.requests import apply_request_log as apply_log
from pitwall.operators.requests import unit_outcomes as units_of
from pitwall.schemas import LAP_COLUMNS, REQUIRED, SCHEMAS
from pitwall.sources.documents import accepted_with_received, document_violations as doc_violations, load_documents, with_session
from pitwall.sources.tables import TABLE_NAMES, Catalog, table_counts

# The instant stamped on every change these jobs make.
RUN_AT = datetime(2027, 1, 1, tzinfo=timezone.utc)

# Standings recorded before this instant form the existing table; later calls are the new batch.
STANDINGS_CUTOFF = datetime(2026, 7, 1, tzinfo=timezone.utc)

# A new delivery of laps overlaps the laps that are stored already.
LAPS_STORED_UNTIL = datetime(2026, 5, 1, tzinfo=timezone.utc)
LAPS_DELIVERED_FROM = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Files that a stream takes into one micro-batch at most.
STREAM_FILES = 256

# Search terms of the track-name search.
TRACK_SEARCH_TERMS = ("ring", "CIRCUIT", "street circuit", "ø")

# Sessions whose telemetry is purged besides every cancelled session.
PURGED_SESSION_IDS = (1,)


def _cat(spark: SparkSession, base: str) -> Catalog:
    return Catalog(spark, base)


def _subs(c: Catalog) -> DataFrame:
    return results.submissions(c["app_requests"], c["race_sessions"])


def _docs(c: Catalog) -> DataFrame:
    accepted, _ = load_documents(c["telemetry_docs"])
    return accepted


# ---- loading -------------------------------------------------------------------

def load_tables(spark: SparkSession, base: str) -> DataFrame:
    """Row and declared column counts of every table read with its schema."""
    c = _cat(spark, base)
    return table_counts({name: c[name] for name in TABLE_NAMES})


def load_valid_rows_run(spark: SparkSession, base: str) -> tuple[dict[str, DataFrame], DataFrame]:
    c = _cat(spark, base)
    return accept_tables({name: c[name] for name in LOAD_ORDER})


def load_valid_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows that a database with the tables' unique columns and references would reject."""
    return load_valid_rows_run(spark, base)[1]


def load_telemetry_documents(spark: SparkSession, base: str) -> DataFrame:
    """Typed nested telemetry documents that fit the document schema."""
    return _docs(_cat(spark, base))


def document_violations(spark: SparkSession, base: str) -> DataFrame:
    """Every rule each raw telemetry document breaks, with counts."""
    return doc_violations(_cat(spark, base)["telemetry_docs"])


# ---- reports -------------------------------------------------------------------

def dashboard_summary(spark: SparkSession, base: str) -> DataFrame:
    """Ticket inventory, sales and revenue per grand prix and session instant."""
    c = _cat(spark, base)
    return reports.dashboard_summary(c["grand_prix"], c["seasons"], c["tracks"], c["race_sessions"], c["tickets"], c["order_items"])


def ticket_sales_by_track(spark: SparkSession, base: str) -> DataFrame:
    """Sold and total tickets per session type and track name."""
    c = _cat(spark, base)
    return reports.ticket_sales(c["tickets"], c["race_sessions"], c["grand_prix"], c["tracks"])


def sessions_extended(spark: SparkSession, base: str) -> DataFrame:
    """Sessions with grand prix name, track name and country."""
    c = _cat(spark, base)
    return reports.sessions_extended(c["race_sessions"], c["grand_prix"], c["tracks"])


def driver_standings_full(spark: SparkSession, base: str) -> DataFrame:
    """Recorded driver standings with the season year."""
    c = _cat(spark, base)
    standings = results.accumulated_standings(_subs(c), c["race_sessions"], c["grand_prix"])
    return reports.driver_standings_full(standings, c["seasons"])


def _sales_audit(c: Catalog) -> DataFrame:
    run = sales.sell_tickets(sales.sale_calls(c["app_requests"]), c["tickets"], c["price_tiers"], c["users"],
                             c["ticket_orders"], c["order_items"], RUN_AT)
    cancels = sales.cancel_calls(c["app_requests"])
    existing = c["ticket_orders"].select(F.col("id").alias("order_id")).withColumn("_old", F.lit(True))
    created = run.new_orders.select(F.col("id").alias("order_id")).join(
        run.audit.select("seq", F.col("row_id").cast("bigint").alias("order_id")), "order_id"
    ).select("order_id", F.col("seq").alias("_sale_seq"))
    hits = cancels.join(existing, "order_id", "left").join(created, "order_id", "left").where(
        F.col("_old").isNotNull() | (F.col("_sale_seq") < F.col("seq"))
    )
    return run.audit.unionByName(changes.audit_rows(hits, "orders", "UPDATE", RUN_AT, row_id="order_id"))


def audit_sales_changes(spark: SparkSession, base: str) -> DataFrame:
    """Audit rows that processing sale and cancellation calls produces for orders."""
    return _sales_audit(_cat(spark, base))


def recent_changes(spark: SparkSession, base: str) -> DataFrame:
    """The latest 50 order audit entries with the acting user's name."""
    c = _cat(spark, base)
    audit = materialize(_sales_audit(c))
    # Ids count the entries by call order, so the last ones' ids follow from the total.
    last = audit.orderBy(F.desc("seq")).limit(50)
    back = F.row_number().over(Window.orderBy(F.desc("seq")))
    return reports.recent_changes(last.withColumn("id", F.lit(audit.count() + 1) - back), c["users"], 50)


# ---- tickets -------------------------------------------------------------------

def available_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Unsold tickets of scheduled sessions."""
    c = _cat(spark, base)
    return sales.available_tickets(c["tickets"], c["race_sessions"], "Scheduled").select(
        "id", "session_id", "section", "seat_row", "seat", "price_tier_id"
    )


def price_unsold_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Unsold tickets with their tier's base price."""
    c = _cat(spark, base)
    return sales.price_tickets(c["tickets"], c["price_tiers"])


def sell_tickets_run(spark: SparkSession, base: str) -> sales.SaleRun:
    c = _cat(spark, base)
    return sales.sell_tickets(sales.sale_calls(c["app_requests"]), c["tickets"], c["price_tiers"], c["users"],
                              c["ticket_orders"], c["order_items"], RUN_AT)


def sell_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every sale call: the earliest valid call per ticket wins."""
    return sell_tickets_run(spark, base).outcomes


def cancel_orders_run(spark: SparkSession, base: str) -> sales.CancelRun:
    c = _cat(spark, base)
    return sales.cancel_orders(sales.cancel_calls(c["app_requests"]), c["ticket_orders"], c["order_items"], c["tickets"], RUN_AT)


def cancel_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders cancelled by cancellation calls and how many tickets each freed."""
    return cancel_orders_run(spark, base).summary


def reset_sales_run(spark: SparkSession, base: str) -> sales.ResetRun:
    c = _cat(spark, base)
    return sales.reset_sales(c["tickets"], c["ticket_orders"], c["order_items"], RUN_AT)


def reset_sales(spark: SparkSession, base: str) -> DataFrame:
    """Every ticket marked unsold for a fresh run."""
    return reset_sales_run(spark, base).tickets.select("id", "session_id", "price_tier_id", "is_sold", "updated_at", "updated_by")


def diff_ticket_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Which tickets processing the sale calls inserted, deleted or changed."""
    c = _cat(spark, base)
    after = sell_tickets_run(spark, base).tickets
    return changes.diff_snapshots(c["tickets"], after, "id")


# ---- request log ---------------------------------------------------------------

def apply_request_log_run(spark: SparkSession, base: str):
    c = _cat(spark, base)
    return apply_log(c["app_requests"], c["race_sessions"], c["grand_prix"], c["tickets"], c["price_tiers"],
                     c["users"], c["ticket_orders"], c["order_items"], RUN_AT)


def apply_request_log(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every result, sale and cancellation call, applied in units."""
    return apply_request_log_run(spark, base).outcomes


def cancel_after_sales(spark: SparkSession, base: str) -> DataFrame:
    """Cancellations of orders that the call log itself created, with the ticket each frees."""
    return apply_request_log_run(spark, base).refunds


def unit_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Whether each unit of work applied, with the reason it failed."""
    c = _cat(spark, base)
    return units_of(c["app_requests"], apply_request_log_run(spark, base).outcomes)


def standings_after_requests(spark: SparkSession, base: str) -> DataFrame:
    """Driver standings built only from the result calls the applied call log
    accepted: calls of rejected units add nothing."""
    return apply_request_log_run(spark, base).standings_drivers


def dashboard_after_requests(spark: SparkSession, base: str) -> DataFrame:
    """The sales dashboard on the state the applied call log leaves."""
    c = _cat(spark, base)
    run = apply_request_log_run(spark, base)
    return reports.dashboard_summary(c["grand_prix"], c["seasons"], c["tracks"], c["race_sessions"], run.tickets, run.order_items)


def daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales, refunds and net revenue of the applied call log per day."""
    c = _cat(spark, base)
    return demand.daily_sales(apply_request_log_run(spark, base), c["app_requests"], c["ticket_orders"])


def unmet_demand(spark: SparkSession, base: str) -> DataFrame:
    """Buyers served and turned away per session, and the tickets left for sale."""
    c = _cat(spark, base)
    return demand.unmet_demand(apply_request_log_run(spark, base), c["app_requests"], c["tickets"], c["users"], c["price_tiers"])


def tracks_bought_together(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of tracks that draw the same fans."""
    c = _cat(spark, base)
    # Three counts are taken of the fans; keep one copy.
    fans = materialize(demand.fans(c["ticket_orders"], c["order_items"], c["tickets"], c["race_sessions"], c["grand_prix"], c["tracks"], c["users"]))
    return demand.tracks_bought_together(fans)


def fresh_sales_run_run(spark: SparkSession, base: str):
    c = _cat(spark, base)
    reset = sales.reset_sales(c["tickets"], c["ticket_orders"], c["order_items"], RUN_AT)
    run = apply_log(c["app_requests"], c["race_sessions"], c["grand_prix"], reset.tickets, c["price_tiers"],
                    c["users"], reset.orders, reset.order_items, RUN_AT,
                    order_base=max_id(c["ticket_orders"]), item_base=max_id(c["order_items"]))
    return reset, run


def fresh_sales_run(spark: SparkSession, base: str) -> DataFrame:
    """Reset all sales, then apply the call log in units; one outcome per call."""
    return fresh_sales_run_run(spark, base)[1].outcomes


# ---- results and standings -----------------------------------------------------

def score_results(spark: SparkSession, base: str) -> DataFrame:
    """Points of every result submission."""
    calls = results.result_calls(_cat(spark, base)["app_requests"])
    return results.score_results(calls).select("seq", "position", "points")


def with_season(spark: SparkSession, base: str) -> DataFrame:
    """Season of every result submission through its session and grand prix."""
    c = _cat(spark, base)
    calls = results.result_calls(c["app_requests"]).select("seq", "session_id")
    return results.with_season(calls, c["race_sessions"], c["grand_prix"]).select("seq", "session_id", "season_id")


def upsert_results(spark: SparkSession, base: str) -> DataFrame:
    """Final session results: latest position, first constructor."""
    return results.upsert_results(_subs(_cat(spark, base))).select(
        "session_id", "driver_id", "constructor_id", "position", "points", "submissions"
    )


def record_results(spark: SparkSession, base: str) -> DataFrame:
    """Driver standings where every submission counts, repeats included."""
    c = _cat(spark, base)
    return results.accumulated_standings(_subs(c), c["race_sessions"], c["grand_prix"])


def accumulate_standings(spark: SparkSession, base: str) -> DataFrame:
    """Existing standings merged with a later batch of submissions."""
    c = _cat(spark, base)
    subs = _subs(c)
    cutoff = at_instant(STANDINGS_CUTOFF)
    existing = results.accumulated_standings(subs.where(F.col("requested_at") < cutoff), c["race_sessions"], c["grand_prix"])
    batch = subs.where(F.col("requested_at") >= cutoff)
    return results.accumulate_standings(existing, batch, c["race_sessions"], c["grand_prix"])


def _final_results(c: Catalog) -> DataFrame:
    return results.upsert_results(_subs(c))


def rebuild_standings(spark: SparkSession, base: str) -> DataFrame:
    """Driver standings from final results, each counted once."""
    c = _cat(spark, base)
    return results.rebuild_standings(_final_results(c), c["race_sessions"], c["grand_prix"])


def championship_progress(spark: SparkSession, base: str) -> DataFrame:
    """Points, wins and the leader of each season after every session."""
    c = _cat(spark, base)
    return results.championship_progress(_final_results(c), c["race_sessions"], c["grand_prix"])


def team_standings(spark: SparkSession, base: str) -> DataFrame:
    """Constructor standings per season from final results."""
    c = _cat(spark, base)
    return results.rebuild_standings(_final_results(c), c["race_sessions"], c["grand_prix"], key="constructor_id")


def standings_drift(spark: SparkSession, base: str) -> DataFrame:
    """Drivers whose accumulated standings differ from rebuilt ones."""
    c = _cat(spark, base)
    acc = results.accumulated_standings(_subs(c), c["race_sessions"], c["grand_prix"])
    reb = results.rebuild_standings(_final_results(c), c["race_sessions"], c["grand_prix"])
    return results.standings_drift(acc, reb)


def season_top3(spark: SparkSession, base: str) -> DataFrame:
    """Top three drivers of every season from rebuilt standings."""
    c = _cat(spark, base)
    return results.season_top(results.rebuild_standings(_final_results(c), c["race_sessions"], c["grand_prix"]), 3)


def assign_result_ids(spark: SparkSession, base: str) -> DataFrame:
    """Stable ascending ids for new result rows, by first submission."""
    return results.result_ids(_subs(_cat(spark, base)), above=0)


# ---- leaderboards --------------------------------------------------------------

def _boards(c: Catalog) -> DataFrame:
    return leaderboard.replay(c["app_requests"])


def replay_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Every board's members and scores after replaying all calls."""
    return _boards(_cat(spark, base))


def set_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each member's score from its latest set call."""
    return leaderboard.set_scores(_cat(spark, base)["app_requests"])


def add_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each member's sum of increments."""
    return leaderboard.add_scores(_cat(spark, base)["app_requests"])


def drop_boards(spark: SparkSession, base: str) -> DataFrame:
    """Boards that still hold members at the end, with member counts."""
    return leaderboard.board_sizes(_boards(_cat(spark, base)))


def top_range(spark: SparkSession, base: str) -> DataFrame:
    """Top three members of every board."""
    return leaderboard.top_range(_boards(_cat(spark, base)), 0, 2)


def member_rank(spark: SparkSession, base: str) -> DataFrame:
    """Zero-based rank of every member ever written, NULL when gone."""
    c = _cat(spark, base)
    return leaderboard.member_rank(_boards(c), leaderboard.member_requests(c["app_requests"]))


def member_score(spark: SparkSession, base: str) -> DataFrame:
    """Score of every member ever written, NULL when gone."""
    c = _cat(spark, base)
    return leaderboard.member_score(_boards(c), leaderboard.member_requests(c["app_requests"]))


# ---- telemetry -----------------------------------------------------------------

def lap_history(spark: SparkSession, base: str) -> DataFrame:
    """All laps of every (session, driver) named by a result submission."""
    c = _cat(spark, base)
    return telemetry.lap_history(c["lap_times"], telemetry.request_keys(c["app_requests"]))


def lap_history_by_session(spark: SparkSession, base: str) -> DataFrame:
    """Every lap of every session with a submitted result, all drivers, with lap times."""
    c = _cat(spark, base)
    calls = c["app_requests"].where("kind = 'record_result' and session_id is not null")
    laps = c["lap_times"].join(calls.select("session_id").distinct(), "session_id", "left_semi")
    total = F.col("sector_1") + F.col("sector_2") + F.col("sector_3")
    return laps.select(*c["lap_times"].columns, total.cast("decimal(8,3)").alias("lap_time"))


def typed_setups(spark: SparkSession, base: str) -> DataFrame:
    """The known fields of every accepted document's car setup as typed columns."""
    return telemetry.setup_values(_docs(_cat(spark, base)))


def tyre_stints(spark: SparkSession, base: str) -> DataFrame:
    """Every driver's runs of laps on one tyre, with their length and median lap."""
    return telemetry.tyre_stints(telemetry.dedupe_laps(_cat(spark, base)["lap_times"]))


def race_trace(spark: SparkSession, base: str) -> DataFrame:
    """Position, gap to the first and places gained, lap by lap."""
    return telemetry.race_trace(_cat(spark, base)["lap_times"])


def find_documents(spark: SparkSession, base: str) -> DataFrame:
    """First loaded telemetry document of every requested key."""
    c = _cat(spark, base)
    return telemetry.find_documents(c["telemetry_docs"], telemetry.request_keys(c["app_requests"]))


def setup_fields(spark: SparkSession, base: str) -> DataFrame:
    """Car setup fields of every accepted document as name and JSON value."""
    return telemetry.setup_fields(_docs(_cat(spark, base)))


def flatten_laps(spark: SparkSession, base: str) -> DataFrame:
    """One row per lap of every accepted document."""
    return telemetry.flatten_laps(_docs(_cat(spark, base)))


def pace_series(spark: SparkSession, base: str) -> DataFrame:
    """Lap time of every delivered lap."""
    return telemetry.pace_series(_cat(spark, base)["lap_times"])


def _purged_ids(c: Catalog) -> DataFrame:
    sessions = c["race_sessions"]
    return sessions.where((F.col("status") == "Cancelled") | F.col("id").isin(*PURGED_SESSION_IDS)).select("id").unionByName(
        c.spark.createDataFrame([(i,) for i in PURGED_SESSION_IDS], "id bigint")
    ).distinct()


def purge_sessions_run(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    c = _cat(spark, base)
    return telemetry.purge_sessions(c["lap_times"], _docs(c), _purged_ids(c))


def purge_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Flat laps left after purging session 1 and every cancelled session."""
    return purge_sessions_run(spark, base)[0]


def dedupe_laps(spark: SparkSession, base: str) -> DataFrame:
    """Laps without redeliveries: the lowest-id copy of each."""
    return telemetry.dedupe_laps(_cat(spark, base)["lap_times"])


def fastest_laps(spark: SparkSession, base: str) -> DataFrame:
    """Each driver's fastest complete lap per session and position by it."""
    return telemetry.fastest_laps(_cat(spark, base)["lap_times"])


def driver_pace_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every driver's typical lap on one scale, whichever sessions they drove in."""
    return pace_ratings(telemetry.fastest_laps(_cat(spark, base)["lap_times"]))


def race_reports(spark: SparkSession, base: str) -> DataFrame:
    """Result, pace, tyres and car setup of every driver's session in one row."""
    c = _cat(spark, base)
    return races.race_reports(_final_results(c), c["lap_times"], _docs(c), sessions_extended(spark, base))


def setup_pace(spark: SparkSession, base: str) -> DataFrame:
    """How far cars with each engine mode and wing level were from the fastest lap."""
    c = _cat(spark, base)
    return races.setup_pace(c["lap_times"], _docs(c))


def archive_telemetry_run(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Laps and raw documents with the season whose archive they belong to."""
    c = _cat(spark, base)
    past = archive.past_sessions(c["race_sessions"], c["grand_prix"], c["seasons"])
    docs = with_session(c["telemetry_docs"])
    return archive.with_archive(c["lap_times"], past), archive.with_archive(docs, past).drop("session_id")


def archive_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Laps and documents that belong to the archive of each past season, and those that stay live."""
    return archive.archive_counts(*archive_telemetry_run(spark, base), _cat(spark, base)["seasons"])


def lap_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per session."""
    return telemetry.lap_time_quantiles(_cat(spark, base)["lap_times"])


def shape_consistency(spark: SparkSession, base: str) -> DataFrame:
    """Keys whose first document disagrees with the deduplicated flat laps."""
    c = _cat(spark, base)
    # The first documents feed three branches of the comparison; keep one copy.
    firsts = materialize(telemetry.first_documents(_docs(c)))
    return telemetry.shape_consistency(telemetry.dedupe_laps(c["lap_times"]), firsts)


def backfill_laps_from_documents(spark: SparkSession, base: str) -> DataFrame:
    """Laps only the documents hold, with new ids above the current maximum."""
    c = _cat(spark, base)
    docs = materialize(telemetry.first_documents(accepted_with_received(c["telemetry_docs"])))
    return telemetry.backfill_laps(c["lap_times"], docs, above=max_id(c["lap_times"]))


def append_lap_delivery(spark: SparkSession, base: str) -> DataFrame:
    """The laps stored before :data:`LAPS_STORED_UNTIL` with those that the delivery since
    :data:`LAPS_DELIVERED_FROM` adds."""
    laps = _cat(spark, base)["lap_times"]
    at = F.col("recorded_at")
    stored, delivery = laps.where(at < at_instant(LAPS_STORED_UNTIL)), laps.where(at >= at_instant(LAPS_DELIVERED_FROM))
    return stored.unionByName(telemetry.new_laps(stored, delivery))


def write_clustered_laps(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The flat laps rewritten clustered by key; returns the written table."""
    out = path or scratch_path(spark, "clustered-laps")
    telemetry.write_clustered(_cat(spark, base)["lap_times"], out)
    return spark.read.parquet(out).select(*LAP_COLUMNS)


def store_laps_both_shapes(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Flat laps and nested documents written clustered by key; returns the documents."""
    c = _cat(spark, base)
    out = path or scratch_path(spark, "laps-both-shapes")
    telemetry.write_clustered(c["lap_times"], f"{out}/flat")
    nested = telemetry.nest_laps(c["lap_times"], telemetry.first_setups(_docs(c)))
    telemetry.write_clustered(nested, f"{out}/documents", sort_by=())
    return spark.read.parquet(f"{out}/documents").select("session_id", "driver_id", "car_setup", "laps")


# ---- search --------------------------------------------------------------------

def sessions_of_active_season(spark: SparkSession, base: str) -> DataFrame:
    """Sessions of the grand prix of the active season."""
    c = _cat(spark, base)
    gp = search.active_grand_prix(c["grand_prix"], c["seasons"])
    return search.sessions_of(c["race_sessions"], gp).select("id", "grand_prix_id", "session_type", "session_datetime", "status")


def search_track_names(spark: SparkSession, base: str) -> DataFrame:
    """Tracks whose name contains a search term, ignoring case."""
    return search.search_names(_cat(spark, base)["tracks"], TRACK_SEARCH_TERMS)


def similar_track_names(spark: SparkSession, base: str) -> DataFrame:
    """Tracks whose names are trigram-similar to each track name."""
    tracks = _cat(spark, base)["tracks"]
    return search.similar_names(tracks.select(F.col("name").alias("term")), tracks, 0.3)


# ---- changes -------------------------------------------------------------------

def with_actor(spark: SparkSession, base: str) -> DataFrame:
    """The actor of every call, default 1."""
    return changes.with_actor(_cat(spark, base)["app_requests"])


def touch_cancelled_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders after status updates from cancellation calls, stamped."""
    c = _cat(spark, base)
    updates = sales.cancel_calls(c["app_requests"])
    new = changes.update_rows(c["ticket_orders"], updates, {"status": F.lit("REFUNDED")}, update_key="order_id", at=RUN_AT)
    return new.select("id", "user_id", "status", "total", "updated_at", "updated_by")


def soft_delete_users_run(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    users = _cat(spark, base)["users"]
    return changes.soft_delete(users, F.col("is_active") == F.lit(False), RUN_AT, 1, "users")


def soft_delete_users(spark: SparkSession, base: str) -> DataFrame:
    """Inactive users soft-deleted: stamps and whether each row is still live."""
    users, _ = soft_delete_users_run(spark, base)
    return users.select("id", "deleted_at", "deleted_by", F.col("deleted_at").isNull().alias("live"))


def merge_duplicate_users_run(spark: SparkSession, base: str) -> accounts.MergeRun:
    c = _cat(spark, base)
    return accounts.merge_duplicate_users(c["users"], c["ticket_orders"], RUN_AT)


def merge_duplicate_users(spark: SparkSession, base: str) -> DataFrame:
    """The account that each account was merged into, and the orders it holds now."""
    run = merge_duplicate_users_run(spark, base)
    return accounts.merge_summary(run.users, run.merged, run.orders)


SOFT_DELETE_TABLES = ("tracks", "seasons", "price_tiers", "grand_prix", "race_sessions", "users", "tickets", "ticket_orders")


def live_rows(spark: SparkSession, base: str) -> DataFrame:
    """Live and soft-deleted row counts of every table with soft deletion."""
    c = _cat(spark, base)
    return changes.live_rows({t: c[t] for t in SOFT_DELETE_TABLES})


# ---- integrity -----------------------------------------------------------------

def _all_tables(c: Catalog) -> dict[str, DataFrame]:
    return {t: c[t] for t in TABLE_NAMES}


def integrity_report(spark: SparkSession, base: str) -> DataFrame:
    """Every row that breaks a uniqueness or reference rule."""
    return integrity.integrity_report(_all_tables(_cat(spark, base)))


def orphan_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per reference, rows and values pointing at a missing parent."""
    return integrity.orphan_counts(_all_tables(_cat(spark, base)))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Natural-key values held by more than one row."""
    c = _cat(spark, base)
    parts = [integrity.duplicate_keys(c[t], key, t) for t, key in integrity.NATURAL_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_emails(spark: SparkSession, base: str) -> DataFrame:
    """Groups of users whose emails are equal ignoring case."""
    return integrity.duplicate_emails(_cat(spark, base)["users"])


def blocked_deletes(spark: SparkSession, base: str) -> DataFrame:
    """Requested deletions that other rows still refer to."""
    c = _cat(spark, base)
    requested = [
        ("race_sessions", c["race_sessions"].where(F.col("status") == "Cancelled")),
        ("ticket_orders", c["ticket_orders"].where(F.col("status") == "PENDING")),
        ("tickets", c["tickets"].where(F.col("deleted_at").isNotNull())),
    ]
    kids = [
        ("race_sessions", "tickets.session_id", c["tickets"], "session_id"),
        ("ticket_orders", "order_items.order_id", c["order_items"], "order_id"),
        ("tickets", "order_items.ticket_id", c["order_items"], "ticket_id"),
    ]
    return integrity.blocked_deletes(requested, kids)


def invalid_values(spark: SparkSession, base: str) -> DataFrame:
    """Required columns left NULL and stored values that do not fit their declared
    type, over every table as stored."""
    c = _cat(spark, base)
    parts = [
        integrity.invalid_values(c.raw(t), t, SCHEMAS[t], REQUIRED.get(t, ()), "seq" if t in ("app_requests", "telemetry_docs") else "id")
        for t in TABLE_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invalid_requests(spark: SparkSession, base: str) -> DataFrame:
    """Calls missing a needed argument or of an unknown kind."""
    return integrity.invalid_requests(_cat(spark, base)["app_requests"])


def ticket_item_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Tickets whose sold flag disagrees with their order items."""
    c = _cat(spark, base)
    return integrity.ticket_item_mismatch(c["tickets"], c["order_items"], c["ticket_orders"])


def order_total_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Orders whose total differs from the sum of their item prices."""
    c = _cat(spark, base)
    return integrity.order_total_mismatch(c["ticket_orders"], c["order_items"])


# ---- streams -------------------------------------------------------------------
# Each stream job reads its table as a stream, processes everything available in
# micro-batches under a fresh state folder, and returns the state it ends in.

def live_standings(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Driver standings kept current as result submissions stream in."""
    c = _cat(spark, base)
    standings, _ = live_standings_run(spark, c, root or scratch_path(spark, "live-standings"))
    return standings


def live_standings_run(spark: SparkSession, c: Catalog, root: str):
    from pitwall.streaming.standings import run_live_standings

    return run_live_standings(spark, c.stream("app_requests", STREAM_FILES), c["race_sessions"], c["grand_prix"], root)


def live_leaderboard(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every board's top ten kept current as score calls stream in."""
    from pitwall.streaming.leaderboards import run_live_leaderboard

    c = _cat(spark, base)
    _, top = run_live_leaderboard(spark, c.stream("app_requests", STREAM_FILES), root or scratch_path(spark, "live-leaderboard"))
    return top


def live_ticket_sales(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Outcome of every sale call, sold as the calls stream in."""
    from pitwall.streaming.sales import run_live_ticket_sales

    c = _cat(spark, base)
    return run_live_ticket_sales(
        spark, c.stream("app_requests", STREAM_FILES), c["tickets"], c["price_tiers"], c["users"], c["ticket_orders"],
        c["order_items"], root or scratch_path(spark, "live-ticket-sales"), RUN_AT,
    )


def ingest_laps_stream(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """One document per session and driver, folded from the streamed laps."""
    from pitwall.streaming.laps import run_ingest_laps

    c = _cat(spark, base)
    return run_ingest_laps(
        spark, c.stream("lap_times", STREAM_FILES), telemetry.first_setups(_docs(c)), root or scratch_path(spark, "ingest-laps")
    )
