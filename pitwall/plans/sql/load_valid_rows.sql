-- Rows a database would reject, table by table: a rejected row counts as absent for its
-- children and never makes a later row a duplicate.
WITH bad_seasons AS (
  SELECT id, 'duplicate:year' AS reason FROM seasons s WHERE EXISTS (SELECT 1 FROM seasons o WHERE o.year = s.year AND o.id < s.id)
), bad_users AS (
  SELECT id, 'duplicate:email' AS reason FROM users QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY id) > 1
), bad_tiers AS (
  SELECT id, 'missing_parent:track_id' AS reason FROM price_tiers WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM tracks)
), bad_prix AS (
  SELECT * FROM (SELECT id, CASE
    WHEN season_id IS NOT NULL AND (season_id NOT IN (SELECT id FROM seasons) OR season_id IN (SELECT id FROM bad_seasons)) THEN 'missing_parent:season_id'
    WHEN track_id IS NOT NULL AND track_id NOT IN (SELECT id FROM tracks) THEN 'missing_parent:track_id' END AS reason FROM grand_prix)
  WHERE reason IS NOT NULL
), bad_sessions AS (
  SELECT id, 'missing_parent:grand_prix_id' AS reason FROM race_sessions
  WHERE grand_prix_id IS NOT NULL AND (grand_prix_id NOT IN (SELECT id FROM grand_prix) OR grand_prix_id IN (SELECT id FROM bad_prix))
), bad_tickets AS (
  SELECT * FROM (SELECT id, CASE
    WHEN session_id IS NOT NULL AND (session_id NOT IN (SELECT id FROM race_sessions) OR session_id IN (SELECT id FROM bad_sessions)) THEN 'missing_parent:session_id'
    WHEN price_tier_id IS NOT NULL AND (price_tier_id NOT IN (SELECT id FROM price_tiers) OR price_tier_id IN (SELECT id FROM bad_tiers)) THEN 'missing_parent:price_tier_id'
    END AS reason FROM tickets)
  WHERE reason IS NOT NULL
), bad_orders AS (
  SELECT id, 'missing_parent:user_id' AS reason FROM ticket_orders
  WHERE user_id IS NOT NULL AND (user_id NOT IN (SELECT id FROM users) OR user_id IN (SELECT id FROM bad_users))
), items AS (
  SELECT id, ticket_id, CASE
    WHEN order_id IS NOT NULL AND (order_id NOT IN (SELECT id FROM ticket_orders) OR order_id IN (SELECT id FROM bad_orders)) THEN 'missing_parent:order_id'
    WHEN ticket_id IS NOT NULL AND (ticket_id NOT IN (SELECT id FROM tickets) OR ticket_id IN (SELECT id FROM bad_tickets)) THEN 'missing_parent:ticket_id'
    END AS missing FROM order_items
), bad_items AS (
  SELECT id, CASE WHEN ticket_id IS NOT NULL AND id > min(CASE WHEN missing IS NULL THEN id END) OVER (PARTITION BY ticket_id)
    THEN 'duplicate:ticket_id' ELSE missing END AS reason FROM items
)
SELECT 'seasons' AS table_name, id AS row_id, reason FROM bad_seasons
UNION ALL SELECT 'users', id, reason FROM bad_users
UNION ALL SELECT 'price_tiers', id, reason FROM bad_tiers
UNION ALL SELECT 'grand_prix', id, reason FROM bad_prix
UNION ALL SELECT 'race_sessions', id, reason FROM bad_sessions
UNION ALL SELECT 'tickets', id, reason FROM bad_tickets
UNION ALL SELECT 'ticket_orders', id, reason FROM bad_orders
UNION ALL SELECT 'order_items', id, reason FROM bad_items WHERE reason IS NOT NULL
