-- Every lap of the (session, driver) keys named by result submissions.
SELECT l.* FROM lap_times l
WHERE (l.session_id, l.driver_id) IN (
  SELECT (session_id, driver_id) FROM app_requests
  WHERE kind = 'record_result' AND session_id IS NOT NULL AND driver_id IS NOT NULL)
