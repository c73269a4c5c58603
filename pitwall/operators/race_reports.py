"""Results, laps and car setups of a driver's session brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.telemetry import KEY, SETUP_FIELDS, dedupe_laps, fastest_laps, first_documents, setup_values, tyre_stints


def car_setups(docs: DataFrame) -> DataFrame:
    """Engine mode and wing level per key, from its first loaded document."""
    fields = {name: SETUP_FIELDS[name] for name in ("engine", "wing")}
    return setup_values(first_documents(docs.select("seq", *KEY, "car_setup")), fields).drop("seq")


def race_reports(results: DataFrame, laps: DataFrame, docs: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per session and driver that has a result, a lap or an accepted document.

    ``sessions`` names the sessions (grand prix, track, type and time); a session it lacks
    leaves these NULL. So do columns whose source has no row for the key, but that ``laps``
    and ``stints`` are then 0. Laps delivered again count once.
    """
    once = dedupe_laps(laps)
    key = list(KEY)
    counted = once.groupBy(*KEY).agg(F.count(F.lit(1)).alias("laps"))
    best = fastest_laps(once).select(*KEY, "best_lap", F.col("position").alias("pace_position"))
    stints = tyre_stints(once).groupBy(*KEY).agg(F.count(F.lit(1)).alias("stints"))
    pace = counted.join(best, key, "left").join(stints, key, "left")
    official = results.select(*KEY, "constructor_id", "position", "points")
    every = official.join(pace, key, "full").join(car_setups(docs), key, "full")
    named = sessions.select(F.col("id").alias("session_id"), "grand_prix", "track", "session_type", "session_datetime")
    zero = F.lit(0).cast("bigint")
    return every.join(named, "session_id", "left").select(
        *KEY, "grand_prix", "track", "session_type", "session_datetime", "constructor_id", "position", "points",
        F.coalesce("laps", zero).alias("laps"), "best_lap", "pace_position", F.coalesce("stints", zero).alias("stints"), "engine", "wing",
    )


def setup_pace(laps: DataFrame, docs: DataFrame) -> DataFrame:
    """How far cars with each engine mode and wing level were from their session's fastest lap.

    Cars with a complete lap and an accepted document count; the fastest lap is that of all
    cars in the session. Case of the engine mode doesn't matter, spaces do.
    """
    session = Window.partitionBy("session_id")
    gaps = fastest_laps(laps).select(*KEY, (F.col("best_lap") - F.min("best_lap").over(session)).cast("decimal(9,3)").alias("gap"))
    cars = gaps.join(car_setups(docs), list(KEY))
    return cars.groupBy(F.lower("engine").alias("engine"), "wing").agg(
        F.count(F.lit(1)).alias("cars"), F.avg(F.col("gap").cast("double")).alias("mean_gap"), F.min("gap").alias("best_gap"))
