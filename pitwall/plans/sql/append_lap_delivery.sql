-- Stored laps, then delivered ones whose content is neither stored nor delivered under a lower id.
WITH stored AS (
  SELECT * FROM lap_times WHERE recorded_at < TIMESTAMP '2026-05-01'
), delivery AS (
  SELECT min(id) AS id, session_id, driver_id, lap_number, sector_1, sector_2, sector_3, tyre_compound, recorded_at
  FROM lap_times WHERE recorded_at >= TIMESTAMP '2026-01-01' GROUP BY ALL
)
SELECT * FROM stored
UNION ALL
SELECT d.* FROM delivery d
WHERE (session_id, driver_id, lap_number, coalesce(sector_1, -1), coalesce(sector_2, -1), coalesce(sector_3, -1), coalesce(tyre_compound, '?'), recorded_at)
  NOT IN (SELECT (session_id, driver_id, lap_number, coalesce(sector_1, -1), coalesce(sector_2, -1), coalesce(sector_3, -1), coalesce(tyre_compound, '?'), recorded_at) FROM stored)
