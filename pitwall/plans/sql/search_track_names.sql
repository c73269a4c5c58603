-- Tracks whose lower-cased name contains a lower-cased search term.
SELECT q.term, t.id AS track_id, t.name
FROM (VALUES ('ring'), ('CIRCUIT'), ('street circuit'), ('ø')) AS q(term)
JOIN tracks t ON contains(lower(t.name), lower(q.term))
