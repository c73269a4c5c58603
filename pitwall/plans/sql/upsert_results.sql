-- Final results per (session, driver): latest position, first constructor.
WITH subs AS (
  SELECT r.* FROM app_requests r
  WHERE r.kind = 'record_result' AND r.session_id IS NOT NULL AND r.driver_id IS NOT NULL
    AND r.session_id IN (SELECT id FROM race_sessions)
), final AS (
  SELECT session_id, driver_id, arg_min_null(constructor_id, seq) AS constructor_id,
         arg_max_null(position, seq) AS position, count(*) AS submissions
  FROM subs GROUP BY 1, 2
)
SELECT session_id, driver_id, constructor_id, position,
       CAST(CASE position WHEN 1 THEN 25 WHEN 2 THEN 18 WHEN 3 THEN 15 WHEN 4 THEN 12 WHEN 5 THEN 10
            WHEN 6 THEN 8 WHEN 7 THEN 6 WHEN 8 THEN 4 WHEN 9 THEN 2 WHEN 10 THEN 1 ELSE 0 END AS INTEGER) AS points,
       submissions
FROM final
