-- Lap time of every delivered lap, exact in decimal.
SELECT id, session_id, driver_id, lap_number, CAST(sector_1 + sector_2 + sector_3 AS DECIMAL(8,3)) AS lap_time
FROM lap_times
