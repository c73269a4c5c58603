-- Order of the drivers on every lap, by the time they finished it.
WITH once AS (
  SELECT session_id, driver_id, lap_number, arg_min(recorded_at, id) AS ended FROM lap_times GROUP BY 1, 2, 3
), placed AS (
  SELECT *, row_number() OVER lap AS position, (epoch_us(ended) - min(epoch_us(ended)) OVER (PARTITION BY session_id, lap_number)) / 1000000.0 AS gap
  FROM once WINDOW lap AS (PARTITION BY session_id, lap_number ORDER BY ended, driver_id)
)
SELECT session_id, driver_id, lap_number, position, gap,
       lag(position) OVER (PARTITION BY session_id, driver_id ORDER BY lap_number) - position AS gained
FROM placed
