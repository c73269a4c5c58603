-- Flat laps left after removing session 1 and every cancelled session.
SELECT * FROM lap_times
WHERE session_id NOT IN (SELECT id FROM race_sessions WHERE status = 'Cancelled' UNION SELECT 1)
