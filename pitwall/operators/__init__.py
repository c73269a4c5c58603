"""DataFrame operators: reports, results, sales, call logs, changes, integrity
checks, search, telemetry, leaderboards and distributed numbering."""
