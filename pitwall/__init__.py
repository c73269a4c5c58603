"""Event-operations analytics on Spark: ticket sales and revenue, race results and
championship standings, call-log processing, change auditing, integrity checks,
name search, lap telemetry in flat and nested form, and leaderboards, in batch and
as streams. Every operator takes and returns DataFrames."""

__version__ = "0.1.0"
