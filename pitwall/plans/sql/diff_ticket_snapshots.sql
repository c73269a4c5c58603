-- Tickets changed by processing the sale calls, with the changed columns.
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
), after AS (
  SELECT t.id, t.session_id, t.section, t.seat_row, t.seat, t.price_tier_id,
         CASE WHEN o.seq IS NOT NULL THEN true ELSE t.is_sold END AS is_sold,
         CASE WHEN o.seq IS NOT NULL THEN TIMESTAMPTZ '2027-01-01 00:00:00+00' ELSE t.updated_at END AS updated_at,
         CASE WHEN o.seq IS NOT NULL THEN coalesce(o.actor_id, 1) ELSE t.updated_by END AS updated_by, t.deleted_at, t.deleted_by
  FROM tickets t LEFT JOIN outcomes o ON o.ticket_id = t.id AND o.sold
), diff AS (
  SELECT b.id, list_filter([
    CASE WHEN b.deleted_at IS DISTINCT FROM a.deleted_at THEN 'deleted_at' END,
    CASE WHEN b.deleted_by IS DISTINCT FROM a.deleted_by THEN 'deleted_by' END,
    CASE WHEN b.is_sold IS DISTINCT FROM a.is_sold THEN 'is_sold' END,
    CASE WHEN b.price_tier_id IS DISTINCT FROM a.price_tier_id THEN 'price_tier_id' END,
    CASE WHEN b.seat IS DISTINCT FROM a.seat THEN 'seat' END,
    CASE WHEN b.seat_row IS DISTINCT FROM a.seat_row THEN 'seat_row' END,
    CASE WHEN b.section IS DISTINCT FROM a.section THEN 'section' END,
    CASE WHEN b.session_id IS DISTINCT FROM a.session_id THEN 'session_id' END,
    CASE WHEN b.updated_at IS DISTINCT FROM a.updated_at THEN 'updated_at' END,
    CASE WHEN b.updated_by IS DISTINCT FROM a.updated_by THEN 'updated_by' END], lambda x: x IS NOT NULL) AS changed_columns
  FROM tickets b JOIN after a ON a.id = b.id
)
SELECT id, 'UPDATE' AS action, changed_columns FROM diff WHERE len(changed_columns) > 0
