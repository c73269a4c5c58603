"""Column expressions shared by the operators."""

from pitwall.functions.scalars import (
    actor_or_default,
    at_instant,
    lap_time,
    points_for,
    utc_date,
    win_for,
)
from pitwall.functions.text import trigrams

__all__ = [
    "actor_or_default",
    "at_instant",
    "lap_time",
    "points_for",
    "trigrams",
    "utc_date",
    "win_for",
]
