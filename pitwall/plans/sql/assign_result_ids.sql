-- Ids 1, 2, 3, ... for new result keys in order of first submission.
WITH firsts AS (
  SELECT session_id, driver_id, min(seq) AS first_seq FROM app_requests
  WHERE kind = 'record_result' AND session_id IS NOT NULL AND driver_id IS NOT NULL
    AND session_id IN (SELECT id FROM race_sessions)
  GROUP BY 1, 2
)
SELECT session_id, driver_id, row_number() OVER (ORDER BY first_seq) AS id, first_seq FROM firsts
