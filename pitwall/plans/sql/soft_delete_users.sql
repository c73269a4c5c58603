-- Inactive users soft-deleted at 2027-01-01 by actor 1; earlier stamps kept.
SELECT id,
       CASE WHEN is_active = false AND deleted_at IS NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE deleted_at END AS deleted_at,
       CASE WHEN is_active = false AND deleted_at IS NULL THEN CAST(1 AS BIGINT) ELSE deleted_by END AS deleted_by,
       (deleted_at IS NULL AND is_active IS DISTINCT FROM false) AS live
FROM users
