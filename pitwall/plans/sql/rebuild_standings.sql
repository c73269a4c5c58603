-- Driver standings from final results, each result counted once.
WITH subs AS (
  SELECT r.* FROM app_requests r
  WHERE r.kind = 'record_result' AND r.session_id IS NOT NULL AND r.driver_id IS NOT NULL
    AND r.session_id IN (SELECT id FROM race_sessions)
), final AS (
  SELECT session_id, driver_id, arg_max_null(position, seq) AS position FROM subs GROUP BY 1, 2
)
SELECT gp.season_id, f.driver_id,
       CAST(sum(CASE f.position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
                WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END) AS INTEGER) AS points,
       CAST(count(*) FILTER (WHERE f.position = 1) AS INTEGER) AS wins
FROM final f JOIN race_sessions s ON s.id = f.session_id JOIN grand_prix gp ON gp.id = s.grand_prix_id
WHERE gp.season_id IS NOT NULL
GROUP BY 1, 2
