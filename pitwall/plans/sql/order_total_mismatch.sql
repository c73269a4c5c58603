-- Orders whose stored total is NULL or differs from the sum of item prices.
WITH per AS (SELECT order_id, sum(price) AS s, count(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY 1)
SELECT o.id AS order_id, o.status, o.total, CAST(coalesce(p.s, 0) AS DECIMAL(28,2)) AS items_total, coalesce(p.n, 0) AS items
FROM ticket_orders o LEFT JOIN per p ON p.order_id = o.id
WHERE o.total IS NULL OR o.total <> coalesce(p.s, 0)
