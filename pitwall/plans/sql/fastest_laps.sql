-- Fastest complete lap per (session, driver) and the driver's position in the session by it.
WITH t AS (
  SELECT session_id, driver_id, sector_1 + sector_2 + sector_3 AS lap FROM lap_times
  WHERE sector_1 IS NOT NULL AND sector_2 IS NOT NULL AND sector_3 IS NOT NULL
), best AS (
  SELECT session_id, driver_id, CAST(min(lap) AS DECIMAL(8,3)) AS best_lap, count(*) AS laps FROM t GROUP BY 1, 2
)
SELECT session_id, driver_id, best_lap, laps,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY best_lap, driver_id) AS INTEGER) AS position
FROM best
