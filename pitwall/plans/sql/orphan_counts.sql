-- Per reference: rows whose non-NULL value has no parent, and distinct such values.
SELECT 'grand_prix.season_id' AS reference, count(*) AS orphans, count(DISTINCT c.season_id) AS values
FROM grand_prix c WHERE c.season_id IS NOT NULL AND c.season_id NOT IN (SELECT id FROM seasons)
UNION ALL
SELECT 'grand_prix.track_id' AS reference, count(*) AS orphans, count(DISTINCT c.track_id) AS values
FROM grand_prix c WHERE c.track_id IS NOT NULL AND c.track_id NOT IN (SELECT id FROM tracks)
UNION ALL
SELECT 'price_tiers.track_id' AS reference, count(*) AS orphans, count(DISTINCT c.track_id) AS values
FROM price_tiers c WHERE c.track_id IS NOT NULL AND c.track_id NOT IN (SELECT id FROM tracks)
UNION ALL
SELECT 'race_sessions.grand_prix_id' AS reference, count(*) AS orphans, count(DISTINCT c.grand_prix_id) AS values
FROM race_sessions c WHERE c.grand_prix_id IS NOT NULL AND c.grand_prix_id NOT IN (SELECT id FROM grand_prix)
UNION ALL
SELECT 'tickets.session_id' AS reference, count(*) AS orphans, count(DISTINCT c.session_id) AS values
FROM tickets c WHERE c.session_id IS NOT NULL AND c.session_id NOT IN (SELECT id FROM race_sessions)
UNION ALL
SELECT 'tickets.price_tier_id' AS reference, count(*) AS orphans, count(DISTINCT c.price_tier_id) AS values
FROM tickets c WHERE c.price_tier_id IS NOT NULL AND c.price_tier_id NOT IN (SELECT id FROM price_tiers)
UNION ALL
SELECT 'ticket_orders.user_id' AS reference, count(*) AS orphans, count(DISTINCT c.user_id) AS values
FROM ticket_orders c WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'order_items.order_id' AS reference, count(*) AS orphans, count(DISTINCT c.order_id) AS values
FROM order_items c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT id FROM ticket_orders)
UNION ALL
SELECT 'order_items.ticket_id' AS reference, count(*) AS orphans, count(DISTINCT c.ticket_id) AS values
FROM order_items c WHERE c.ticket_id IS NOT NULL AND c.ticket_id NOT IN (SELECT id FROM tickets)
