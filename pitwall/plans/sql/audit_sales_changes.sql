-- Audit rows for orders: an INSERT per sale, an UPDATE per cancellation of an order that exists by then.
WITH calls AS (
  SELECT seq, actor_id, ticket_id, user_id FROM app_requests WHERE kind = 'sell_ticket'
), checked AS (
  SELECT c.*, pt.base_price AS price,
         CASE WHEN c.ticket_id IS NULL OR t.id IS NULL THEN 'unknown_ticket'
              WHEN c.user_id IS NULL OR c.user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
              WHEN t.is_sold IS DISTINCT FROM false
                   OR c.ticket_id IN (SELECT ticket_id FROM order_items WHERE ticket_id IS NOT NULL) THEN 'already_sold'
              WHEN pt.base_price IS NULL THEN 'no_price' END AS static_reason
  FROM calls c LEFT JOIN tickets t ON t.id = c.ticket_id LEFT JOIN price_tiers pt ON pt.id = t.price_tier_id
), decided AS (
  SELECT c.*,
         c.static_reason IS NULL AND NOT EXISTS (
           SELECT 1 FROM checked e WHERE e.ticket_id = c.ticket_id AND e.seq < c.seq AND e.static_reason IS NULL) AS sold
  FROM checked c
), outcomes AS (
  SELECT seq, actor_id, ticket_id, user_id, sold,
         CASE WHEN NOT sold THEN coalesce(static_reason, 'already_sold') END AS reason,
         CASE WHEN sold THEN price END AS price,
         CASE WHEN sold THEN (SELECT coalesce(max(id), 0) FROM ticket_orders)
                             + row_number() OVER (PARTITION BY sold ORDER BY seq) END AS order_id
  FROM decided
), audit AS (
  SELECT seq, 'orders' AS table_name, CAST(order_id AS VARCHAR) AS row_id, 'INSERT' AS action,
         TIMESTAMPTZ '2027-01-01 00:00:00+00' AS changed_at, coalesce(actor_id, 1) AS changed_by
  FROM outcomes WHERE sold
  UNION ALL
  SELECT r.seq, 'orders', CAST(r.order_id AS VARCHAR), 'UPDATE', TIMESTAMPTZ '2027-01-01 00:00:00+00', coalesce(r.actor_id, 1)
  FROM app_requests r
  WHERE r.kind = 'cancel_order' AND r.order_id IS NOT NULL
    AND (r.order_id IN (SELECT id FROM ticket_orders)
         OR EXISTS (SELECT 1 FROM outcomes o WHERE o.sold AND o.order_id = r.order_id AND o.seq < r.seq))
)
SELECT * FROM audit
