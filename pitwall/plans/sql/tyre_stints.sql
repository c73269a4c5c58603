-- Runs of one tyre: laps keep the difference between their place among all laps and among those of the tyre.
WITH laps AS (
  SELECT session_id, driver_id, lap_number, min(id) AS id, sector_1 + sector_2 + sector_3 AS t, upper(trim(tyre_compound, ' ')) AS tyre
  FROM lap_times WHERE tyre_compound IS NOT NULL
  GROUP BY session_id, driver_id, lap_number, sector_1, sector_2, sector_3, tyre_compound, recorded_at
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, driver_id ORDER BY lap_number, id)
          - row_number() OVER (PARTITION BY session_id, driver_id, tyre ORDER BY lap_number, id) AS run
  FROM laps
), stints AS (
  SELECT session_id, driver_id, tyre, run, min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS laps,
         median(CAST(t AS DOUBLE)) AS median_lap, min((lap_number, id)) AS begin
  FROM runs GROUP BY session_id, driver_id, tyre, run
)
SELECT session_id, driver_id, row_number() OVER (PARTITION BY session_id, driver_id ORDER BY begin) AS stint,
       tyre, first_lap, last_lap, laps, median_lap
FROM stints
