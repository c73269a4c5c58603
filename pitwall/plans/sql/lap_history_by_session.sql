SELECT l.*, CAST(sector_1 + sector_2 + sector_3 AS DECIMAL(8, 3)) AS lap_time
FROM lap_times l
WHERE session_id IN (SELECT session_id FROM app_requests WHERE kind = 'record_result' AND session_id IS NOT NULL)
