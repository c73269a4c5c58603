-- Live and soft-deleted rows of every table that supports soft deletion.
SELECT 'tracks' AS table_name, count(*) FILTER (WHERE deleted_at IS NULL) AS live_rows, count(*) FILTER (WHERE deleted_at IS NOT NULL) AS deleted_rows FROM tracks
UNION ALL SELECT 'seasons', count(*) FILTER (WHERE deleted_at IS NULL), count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM seasons
UNION ALL SELECT 'price_tiers', count(*) FILTER (WHERE deleted_at IS NULL), count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM price_tiers
UNION ALL SELECT 'grand_prix', count(*) FILTER (WHERE deleted_at IS NULL), count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM grand_prix
UNION ALL SELECT 'race_sessions', count(*) FILTER (WHERE deleted_at IS NULL), count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM race_sessions
UNION ALL SELECT 'users', count(*) FILTER (WHERE deleted_at IS NULL), count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM users
UNION ALL SELECT 'tickets', count(*) FILTER (WHERE deleted_at IS NULL), count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM tickets
UNION ALL SELECT 'ticket_orders', count(*) FILTER (WHERE deleted_at IS NULL), count(*) FILTER (WHERE deleted_at IS NOT NULL) FROM ticket_orders
