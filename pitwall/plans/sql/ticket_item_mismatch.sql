-- Tickets whose sold flag disagrees with the order items that refer to them.
WITH per AS (
  SELECT i.ticket_id, count(*) AS items, count(*) FILTER (WHERE o.status = 'PAID') AS paid,
         bool_and(coalesce(o.status = 'REFUNDED', false)) AS all_refunded
  FROM order_items i LEFT JOIN ticket_orders o ON o.id = i.order_id
  WHERE i.ticket_id IS NOT NULL GROUP BY i.ticket_id
), r AS (
  SELECT t.id AS ticket_id,
         CASE WHEN t.is_sold IS NULL THEN 'unknown_sold_state'
              WHEN t.is_sold AND coalesce(p.items, 0) = 0 THEN 'sold_without_item'
              WHEN NOT t.is_sold AND coalesce(p.paid, 0) > 0 THEN 'unsold_with_paid_item'
              WHEN NOT t.is_sold AND coalesce(p.items, 0) > 0 AND p.all_refunded THEN 'freed_after_refund' END AS rule,
         coalesce(p.items, 0) AS items
  FROM tickets t LEFT JOIN per p ON p.ticket_id = t.id
)
SELECT ticket_id, rule, items FROM r WHERE rule IS NOT NULL
