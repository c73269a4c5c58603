-- Season of every result submission through its session and grand prix.
SELECT r.seq, r.session_id, gp.season_id
FROM app_requests r
LEFT JOIN race_sessions s ON s.id = r.session_id
LEFT JOIN grand_prix gp ON gp.id = s.grand_prix_id
WHERE r.kind = 'record_result'
