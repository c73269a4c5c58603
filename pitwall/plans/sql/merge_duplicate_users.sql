-- Accounts ranked within their address: live ones first, then by id.
WITH kept AS (
  SELECT id, first_value(id) OVER (PARTITION BY lower(email) ORDER BY deleted_at IS NOT NULL, id) AS kept_id FROM users
), moved AS (
  SELECT k.kept_id AS id, count(*) AS orders FROM ticket_orders o JOIN kept k ON k.id = o.user_id GROUP BY 1
)
SELECT k.id, k.kept_id, CASE WHEN k.id = k.kept_id THEN coalesce(m.orders, 0) ELSE 0 END AS orders
FROM kept k LEFT JOIN moved m ON m.id = k.id
