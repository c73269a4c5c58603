-- Requested deletions that other rows still refer to, per child reference.
SELECT 'race_sessions' AS table_name, s.id, 'tickets.session_id' AS child, count(*) AS children
FROM race_sessions s JOIN tickets t ON t.session_id = s.id WHERE s.status = 'Cancelled' GROUP BY s.id
UNION ALL
SELECT 'ticket_orders', o.id, 'order_items.order_id', count(*)
FROM ticket_orders o JOIN order_items i ON i.order_id = o.id WHERE o.status = 'PENDING' GROUP BY o.id
UNION ALL
SELECT 'tickets', t.id, 'order_items.ticket_id', count(*)
FROM tickets t JOIN order_items i ON i.ticket_id = t.id WHERE t.deleted_at IS NOT NULL GROUP BY t.id
