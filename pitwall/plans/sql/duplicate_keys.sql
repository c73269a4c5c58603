-- Natural-key values held by more than one row; keys with a NULL never collide.
SELECT 'tickets' AS table_name, concat_ws('|', session_id, section, seat_row, seat) AS key_value,
       count(*) AS rows, min(id) AS min_id, max(id) AS max_id
FROM tickets WHERE session_id IS NOT NULL AND section IS NOT NULL AND seat_row IS NOT NULL AND seat IS NOT NULL
GROUP BY session_id, section, seat_row, seat HAVING count(*) > 1
UNION ALL
SELECT 'lap_times', concat_ws('|', session_id, driver_id, lap_number), count(*), min(id), max(id)
FROM lap_times WHERE session_id IS NOT NULL AND driver_id IS NOT NULL AND lap_number IS NOT NULL
GROUP BY session_id, driver_id, lap_number HAVING count(*) > 1
UNION ALL
SELECT 'order_items', CAST(ticket_id AS VARCHAR), count(*), min(id), max(id)
FROM order_items WHERE ticket_id IS NOT NULL GROUP BY ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'seasons', CAST(year AS VARCHAR), count(*), min(id), max(id)
FROM seasons WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1
