-- Orders after cancellation status updates, stamped with the latest update's actor.
WITH upd AS (
  SELECT order_id, arg_max_null(coalesce(actor_id, 1), seq) AS actor FROM app_requests
  WHERE kind = 'cancel_order' AND order_id IS NOT NULL GROUP BY 1
)
SELECT o.id, o.user_id, CASE WHEN u.order_id IS NOT NULL THEN 'REFUNDED' ELSE o.status END AS status, o.total,
       CASE WHEN u.order_id IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE o.updated_at END AS updated_at,
       CASE WHEN u.order_id IS NOT NULL THEN u.actor ELSE o.updated_by END AS updated_by
FROM ticket_orders o LEFT JOIN upd u ON u.order_id = o.id
