"""Race results and championship standings.

Result submissions come as a table of calls with ``seq`` giving call order. The
latest submission of a (session, driver) wins the result; every submission adds its
points to the season standings, so resubmissions count again, and the rebuilt
standings count each final result once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions import points_for, win_for
from pitwall.operators.numbering import assign_ids

# Sorts after every session that has a time.
LAST_INSTANT = datetime(9999, 12, 31, tzinfo=timezone.utc)

SUBMISSION_COLUMNS = ("seq", "session_id", "driver_id", "constructor_id", "position")


def result_calls(requests: DataFrame) -> DataFrame:
    """All calls of kind ``record_result``, valid or not."""
    return requests.where(F.col("kind") == "record_result")


def submissions(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Valid result submissions: both ids given and the session exists."""
    known = sessions.select(F.col("id").alias("session_id"))
    return (
        result_calls(requests)
        .where(F.col("session_id").isNotNull() & F.col("driver_id").isNotNull())
        .join(known, "session_id", "left_semi")
    )


def score_results(results: DataFrame, position: str = "position") -> DataFrame:
    """``results`` with ``points`` by the championship rule (NULL scores 0)."""
    return results.withColumn("points", points_for(position))


def with_season(results: DataFrame, sessions: DataFrame, grand_prix: DataFrame) -> DataFrame:
    """``results`` with ``season_id`` found through session and grand prix.

    Left joins: a NULL or unknown session or grand prix gives a NULL season, as a
    lookup that finds no row does.
    """
    ss = sessions.select(F.col("id").alias("session_id"), F.col("grand_prix_id").alias("_gp_id"))
    gp = grand_prix.select(F.col("id").alias("_gp_id"), "season_id")
    return results.join(ss, "session_id", "left").join(gp, "_gp_id", "left").drop("_gp_id")


def upsert_results(subs: DataFrame) -> DataFrame:
    """One result per (session, driver) after all submissions.

    The highest-seq submission gives position and points; the lowest-seq one gives
    the constructor, which later submissions never change (NULL included). ``id`` is
    the first submission's seq, unique and stable. One grouped aggregation with
    map-side partial aggregation, so a key submitted very often is not a hot spot.
    """
    latest = F.max_by(F.col("position"), F.col("seq"))
    first_constructor = F.min_by(F.col("constructor_id"), F.col("seq"))
    out = subs.groupBy("session_id", "driver_id").agg(
        F.min("seq").alias("id"),
        first_constructor.alias("constructor_id"),
        latest.alias("position"),
        F.count(F.lit(1)).alias("submissions"),
    )
    return out.withColumn("points", points_for("position")).select(
        "id", "session_id", "driver_id", "constructor_id", "position", "points", "submissions"
    )


def result_ids(subs: DataFrame, above: int = 0) -> DataFrame:
    """Stable ascending ids for new result rows, numbered by first submission."""
    firsts = subs.groupBy("session_id", "driver_id").agg(F.min("seq").alias("first_seq"))
    return assign_ids(firsts, ["first_seq"], above=above).select("session_id", "driver_id", "id", "first_seq")


def _standings(rows: DataFrame, key: str, wins: F.Column) -> DataFrame:
    return (
        rows.where(F.col("season_id").isNotNull())
        .groupBy("season_id", key)
        .agg(F.sum("points").cast("int").alias("points"), F.sum(wins).cast("int").alias("wins"))
    )


def accumulated_standings(subs: DataFrame, sessions: DataFrame, grand_prix: DataFrame) -> DataFrame:
    """Driver standings where every submission adds its points and win, repeats too.

    Submissions without a season are kept out. A NULL position is 0 points, no win.
    """
    rows = with_season(subs, sessions, grand_prix).withColumn("points", points_for("position"))
    return _standings(rows, "driver_id", win_for("position"))


def record_results(subs: DataFrame, sessions: DataFrame, grand_prix: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Record submissions on empty tables: (session_results, standings_drivers)."""
    return upsert_results(subs), accumulated_standings(subs, sessions, grand_prix)


def accumulate_standings(standings: DataFrame, batch: DataFrame, sessions: DataFrame, grand_prix: DataFrame) -> DataFrame:
    """Merge a batch of submissions into existing standings: add points and wins per
    (season, driver), creating rows for new keys.

    The batch is aggregated first, so the full outer join sees one row per key on
    each side.
    """
    delta = accumulated_standings(batch, sessions, grand_prix).select(
        "season_id", "driver_id", F.col("points").alias("_dp"), F.col("wins").alias("_dw")
    )
    merged = standings.join(delta, ["season_id", "driver_id"], "full")
    return merged.select(
        "season_id", "driver_id",
        (F.coalesce("points", F.lit(0)) + F.coalesce("_dp", F.lit(0))).cast("int").alias("points"),
        (F.coalesce("wins", F.lit(0)) + F.coalesce("_dw", F.lit(0))).cast("int").alias("wins"),
    )


def rebuild_standings(results: DataFrame, sessions: DataFrame, grand_prix: DataFrame, key: str = "driver_id") -> DataFrame:
    """Standings recomputed from final results, so each result counts once.

    With ``key="constructor_id"`` these are the team standings; results with a NULL
    key are left out.
    """
    rows = with_season(results.where(F.col(key).isNotNull()), sessions, grand_prix)
    return _standings(rows, key, win_for("position"))


def standings_drift(accumulated: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Keys whose accumulated and rebuilt standings differ; a missing side is 0."""
    a = accumulated.select("season_id", "driver_id", F.col("points").alias("accumulated_points"), F.col("wins").alias("accumulated_wins"))
    r = rebuilt.select("season_id", "driver_id", F.col("points").alias("rebuilt_points"), F.col("wins").alias("rebuilt_wins"))
    cols = ["accumulated_points", "rebuilt_points", "accumulated_wins", "rebuilt_wins"]
    both = a.join(r, ["season_id", "driver_id"], "full").select(
        "season_id", "driver_id", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in cols]
    )
    return both.where(
        (F.col("accumulated_points") != F.col("rebuilt_points")) | (F.col("accumulated_wins") != F.col("rebuilt_wins"))
    )


def season_top(standings: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` drivers of every season, ranked as leaderboards rank members:
    points descending, then the driver id as decimal text, descending byte by byte.

    ``row_number() <= k`` is planned as a window group limit, which keeps only the
    top ``k`` per season within each task before the shuffle.
    """
    w = Window.partitionBy("season_id").orderBy(F.col("points").desc(), F.col("driver_id").cast("string").desc())
    return (
        standings.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("season_id", F.col("position").cast("int"), "driver_id", "points")
    )


def championship_progress(results: DataFrame, sessions: DataFrame, grand_prix: DataFrame) -> DataFrame:
    """For each final result: the driver's points and wins in the season so far, and who led
    the season after that session.

    A season's sessions follow each other by time (NULL last), then id. All drivers with a
    result so far can lead, also those who missed the session. Of equal points, the greater
    driver id as text leads, as on leaderboards.
    """
    when = sessions.select(F.col("id").alias("session_id"), F.coalesce("session_datetime", F.lit(LAST_INSTANT)).alias("_at"))
    rows = with_season(results, sessions, grand_prix).where("season_id is not null").join(when, "session_id")
    rows = rows.withColumn("_turn", F.struct("_at", "session_id"))
    so_far = Window.partitionBy("season_id", "driver_id").orderBy("_turn")
    totals = rows.select(
        "session_id", "driver_id", "season_id", "_turn",
        F.sum("points").over(so_far).cast("int").alias("points"), F.sum(win_for("position")).over(so_far).cast("int").alias("wins"),
    )
    # Points never fall, so the best total ever reached in a season is its leader's current
    # one. Each session first gives its best, so one row per session enters the last window.
    best = totals.groupBy("season_id", "_turn").agg(F.max(F.struct("points", F.col("driver_id").cast("string").alias("name"))).alias("_best"))
    ahead = F.max("_best").over(Window.partitionBy("season_id").orderBy("_turn"))
    leaders = best.select("season_id", "_turn", ahead.alias("_lead"))
    return totals.join(leaders, ["season_id", "_turn"]).select(
        "session_id", "driver_id", "season_id", "points", "wins",
        F.col("_lead.name").cast("bigint").alias("leader_id"), F.col("_lead.points").alias("leader_points"),
    )
