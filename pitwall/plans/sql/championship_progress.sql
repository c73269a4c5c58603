-- After every session of a season: each driver's totals so far, and the best of all drivers seen by then.
WITH subs AS (
  SELECT r.* FROM app_requests r
  WHERE r.kind = 'record_result' AND r.session_id IS NOT NULL AND r.driver_id IS NOT NULL
), final AS (
  SELECT session_id, driver_id, arg_max_null(position, seq) AS position FROM subs GROUP BY 1, 2
), scored AS (
  SELECT f.*, gp.season_id, coalesce(s.session_datetime, TIMESTAMP '9999-12-31') AS starts,
         CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
              WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END AS scored
  FROM final f JOIN race_sessions s ON s.id = f.session_id JOIN grand_prix gp ON gp.id = s.grand_prix_id
  WHERE gp.season_id IS NOT NULL
), places AS (
  SELECT season_id, session_id, row_number() OVER (PARTITION BY season_id ORDER BY starts, session_id) AS place
  FROM (SELECT DISTINCT season_id, session_id, starts FROM scored)
), placed AS (
  SELECT s.*, p.place FROM scored s JOIN places p USING (season_id, session_id)
), totals AS (
  SELECT p.season_id, p.session_id, p.place, d.driver_id, sum(d.scored) AS points, count(*) FILTER (d.position = 1) AS wins
  FROM places p JOIN placed d ON d.season_id = p.season_id AND d.place <= p.place GROUP BY ALL
), leaders AS (
  SELECT season_id, session_id, driver_id AS leader_id, points AS leader_points FROM totals
  QUALIFY row_number() OVER (PARTITION BY season_id, session_id ORDER BY points DESC, CAST(driver_id AS VARCHAR) DESC) = 1
)
SELECT s.session_id, s.driver_id, s.season_id, t.points, t.wins, l.leader_id, l.leader_points
FROM scored s JOIN totals t USING (season_id, session_id, driver_id) JOIN leaders l USING (season_id, session_id)
