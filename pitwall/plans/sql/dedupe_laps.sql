-- Laps without redeliveries: the lowest id of every set equal in all other columns.
SELECT min(id) AS id, session_id, driver_id, lap_number, sector_1, sector_2, sector_3, tyre_compound, recorded_at
FROM lap_times
GROUP BY session_id, driver_id, lap_number, sector_1, sector_2, sector_3, tyre_compound, recorded_at
