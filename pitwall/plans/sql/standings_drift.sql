-- Keys where accumulated standings differ from standings rebuilt from final results.
WITH subs AS (
  SELECT r.*, gp.season_id,
         CASE r.position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
              WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END AS points
  FROM app_requests r JOIN race_sessions s ON s.id = r.session_id LEFT JOIN grand_prix gp ON gp.id = s.grand_prix_id
  WHERE r.kind = 'record_result' AND r.session_id IS NOT NULL AND r.driver_id IS NOT NULL
), acc AS (
  SELECT season_id, driver_id, sum(points) AS points, count(*) FILTER (WHERE position = 1) AS wins
  FROM subs WHERE season_id IS NOT NULL GROUP BY 1, 2
), final AS (
  SELECT season_id, session_id, driver_id, arg_max_null(points, seq) AS points, arg_max_null(position, seq) AS position
  FROM subs GROUP BY 1, 2, 3
), reb AS (
  SELECT season_id, driver_id, sum(points) AS points, count(*) FILTER (WHERE position = 1) AS wins
  FROM final WHERE season_id IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(a.season_id, r.season_id) AS season_id, coalesce(a.driver_id, r.driver_id) AS driver_id,
       CAST(coalesce(a.points, 0) AS INTEGER) AS accumulated_points, CAST(coalesce(r.points, 0) AS INTEGER) AS rebuilt_points,
       CAST(coalesce(a.wins, 0) AS INTEGER) AS accumulated_wins, CAST(coalesce(r.wins, 0) AS INTEGER) AS rebuilt_wins
FROM acc a FULL OUTER JOIN reb r ON a.season_id = r.season_id AND a.driver_id = r.driver_id
WHERE coalesce(a.points, 0) <> coalesce(r.points, 0) OR coalesce(a.wins, 0) <> coalesce(r.wins, 0)
