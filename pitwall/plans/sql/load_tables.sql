-- Rows and declared columns of every table.
SELECT 'tracks' AS table_name, count(*) AS rows, 10 AS columns FROM tracks
UNION ALL SELECT 'seasons', count(*), 8 FROM seasons
UNION ALL SELECT 'price_tiers', count(*), 8 FROM price_tiers
UNION ALL SELECT 'grand_prix', count(*), 10 FROM grand_prix
UNION ALL SELECT 'race_sessions', count(*), 10 FROM race_sessions
UNION ALL SELECT 'users', count(*), 9 FROM users
UNION ALL SELECT 'tickets', count(*), 11 FROM tickets
UNION ALL SELECT 'ticket_orders', count(*), 8 FROM ticket_orders
UNION ALL SELECT 'order_items', count(*), 4 FROM order_items
UNION ALL SELECT 'app_requests', count(*), 15 FROM app_requests
UNION ALL SELECT 'lap_times', count(*), 9 FROM lap_times
UNION ALL SELECT 'telemetry_docs', count(*), 3 FROM telemetry_docs
