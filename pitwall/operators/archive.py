"""Moving the telemetry of past seasons out of the live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def past_sessions(sessions: DataFrame, grand_prix: DataFrame, seasons: DataFrame) -> DataFrame:
    """``session_id, season_id`` of the sessions whose season is known and not active."""
    past = seasons.where(~F.coalesce("is_active", F.lit(False))).select(F.col("id").alias("season_id"))
    races = grand_prix.select(F.col("id").alias("grand_prix_id"), "season_id").join(past, "season_id")
    return sessions.select(F.col("id").alias("session_id"), "grand_prix_id").join(races, "grand_prix_id").select("session_id", "season_id")


def with_archive(rows: DataFrame, past: DataFrame, session: str = "session_id") -> DataFrame:
    """``rows`` with ``season_id``, the season whose archive they belong to; NULL if they stay live."""
    return rows.join(past.withColumnRenamed("session_id", session), session, "left").select(*rows.columns, "season_id")


def archive_counts(laps: DataFrame, documents: DataFrame, seasons: DataFrame) -> DataFrame:
    """Laps and documents per ``season_id``, with the season's year. What stays live is the row
    without a season, which is there even if nothing does."""
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    none = F.lit(None).cast("bigint")
    parts = laps.select("season_id", one.alias("laps"), zero.alias("documents")).unionByName(
        documents.select("season_id", zero.alias("laps"), one.alias("documents"))
    ).unionByName(laps.sparkSession.range(1).select(none.alias("season_id"), zero.alias("laps"), zero.alias("documents")))
    counts = parts.groupBy("season_id").agg(F.sum("laps").alias("laps"), F.sum("documents").alias("documents"))
    years = seasons.select(F.col("id").alias("season_id"), "year")
    return counts.join(years, "season_id", "left").select("season_id", "year", "laps", "documents")
