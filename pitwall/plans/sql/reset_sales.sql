-- Every ticket unsold, stamped at 2027-01-01 by actor 1.
SELECT id, session_id, price_tier_id, false AS is_sold, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS updated_at, CAST(1 AS BIGINT) AS updated_by
FROM tickets
