-- Orders named by cancellation calls that exist, with the tickets their items free.
WITH named AS (
  SELECT DISTINCT order_id FROM app_requests WHERE kind = 'cancel_order' AND order_id IS NOT NULL
)
SELECT o.id AS order_id, o.status AS previous_status, 'REFUNDED' AS status,
       (SELECT count(DISTINCT i.ticket_id) FROM order_items i JOIN tickets t ON t.id = i.ticket_id WHERE i.order_id = o.id) AS tickets_freed
FROM ticket_orders o JOIN named n ON n.order_id = o.id
