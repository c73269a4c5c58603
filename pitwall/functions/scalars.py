"""Scalar column expressions: the points rule, actors, instants and lap times."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Championship points for finishing positions 1 to 10; every other position scores 0.
POINTS_BY_POSITION = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

# The actor recorded for a change when a call names none (the administrator).
DEFAULT_ACTOR = 1

_MICROS_PER_DAY = 86_400_000_000


def points_for(position: Column | str) -> Column:
    """Points scored by a finishing position; NULL and out-of-range positions give 0.

    A ``CASE`` chain rather than an array lookup, so that position 0 or a negative
    position cannot index from the end or raise under ANSI mode.
    """
    pos = F.col(position) if isinstance(position, str) else position
    expr = F.when(pos == 1, F.lit(POINTS_BY_POSITION[0]))
    for place, points in enumerate(POINTS_BY_POSITION[1:], start=2):
        expr = expr.when(pos == place, F.lit(points))
    return expr.otherwise(F.lit(0)).cast("int")


def win_for(position: Column | str) -> Column:
    """1 for a win (position 1), else 0; a NULL position is not a win."""
    pos = F.col(position) if isinstance(position, str) else position
    return F.when(pos == 1, F.lit(1)).otherwise(F.lit(0)).cast("int")


def actor_or_default(actor: Column | str = "actor_id", default: int = DEFAULT_ACTOR) -> Column:
    """Who made a change: the call's actor, or the default actor when it names none."""
    col = F.col(actor) if isinstance(actor, str) else actor
    return F.coalesce(col, F.lit(default).cast("bigint"))


def at_instant(at: datetime | Column | None = None) -> Column:
    """A timestamp column for a change stamp: a fixed instant, or the current time."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, Column):
        return at
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    micros = int(round(at.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """The calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int"))


def lap_time(s1: str = "sector_1", s2: str = "sector_2", s3: str = "sector_3") -> Column:
    """Sum of the three sector times, exact in DECIMAL(8,3); NULL if one is missing."""
    return (F.col(s1) + F.col(s2) + F.col(s3)).cast("decimal(8,3)")
