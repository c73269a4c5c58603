"""Structured Streaming jobs that keep leaderboards, standings, sales and lap
documents current as calls and laps arrive, ending in the batch result."""
