-- Standings before the cutoff merged with the later batch: equal to recording every submission.
WITH subs AS (
  SELECT r.* FROM app_requests r
  WHERE r.kind = 'record_result' AND r.session_id IS NOT NULL AND r.driver_id IS NOT NULL
    AND r.session_id IN (SELECT id FROM race_sessions)
)
SELECT gp.season_id, subs.driver_id,
       CAST(sum(CASE subs.position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
                WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END) AS INTEGER) AS points,
       CAST(count(*) FILTER (WHERE subs.position = 1) AS INTEGER) AS wins
FROM subs JOIN race_sessions s ON s.id = subs.session_id JOIN grand_prix gp ON gp.id = s.grand_prix_id
WHERE gp.season_id IS NOT NULL
GROUP BY 1, 2
