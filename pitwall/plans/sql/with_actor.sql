-- The actor of every call: actor_id, or 1 when none is given.
SELECT seq, coalesce(actor_id, 1) AS actor FROM app_requests
