-- Every row breaking a uniqueness or reference rule, with the offending value.
SELECT 'users' AS table_name, id AS row_id, 'duplicate_email' AS rule, email AS value FROM users
WHERE lower(email) IN (SELECT lower(email) FROM users GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'order_items', id, 'duplicate_ticket_item', CAST(ticket_id AS VARCHAR) FROM order_items
WHERE ticket_id IN (SELECT ticket_id FROM order_items WHERE ticket_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'seasons', id, 'duplicate_year', CAST(year AS VARCHAR) FROM seasons
WHERE year IN (SELECT year FROM seasons GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'grand_prix', id, 'orphan:grand_prix.season_id', CAST(season_id AS VARCHAR) FROM grand_prix WHERE season_id IS NOT NULL AND season_id NOT IN (SELECT id FROM seasons)
UNION ALL
SELECT 'grand_prix', id, 'orphan:grand_prix.track_id', CAST(track_id AS VARCHAR) FROM grand_prix WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM tracks)
UNION ALL
SELECT 'price_tiers', id, 'orphan:price_tiers.track_id', CAST(track_id AS VARCHAR) FROM price_tiers WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM tracks)
UNION ALL
SELECT 'race_sessions', id, 'orphan:race_sessions.grand_prix_id', CAST(grand_prix_id AS VARCHAR) FROM race_sessions WHERE grand_prix_id IS NOT NULL AND grand_prix_id NOT IN (SELECT id FROM grand_prix)
UNION ALL
SELECT 'tickets', id, 'orphan:tickets.session_id', CAST(session_id AS VARCHAR) FROM tickets WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT id FROM race_sessions)
UNION ALL
SELECT 'tickets', id, 'orphan:tickets.price_tier_id', CAST(price_tier_id AS VARCHAR) FROM tickets WHERE price_tier_id IS NOT NULL AND price_tier_id NOT IN (SELECT id FROM price_tiers)
UNION ALL
SELECT 'ticket_orders', id, 'orphan:ticket_orders.user_id', CAST(user_id AS VARCHAR) FROM ticket_orders WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'order_items', id, 'orphan:order_items.order_id', CAST(order_id AS VARCHAR) FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM ticket_orders)
UNION ALL
SELECT 'order_items', id, 'orphan:order_items.ticket_id', CAST(ticket_id AS VARCHAR) FROM order_items WHERE ticket_id IS NOT NULL AND ticket_id NOT IN (SELECT id FROM tickets)
