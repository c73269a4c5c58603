-- Unsold tickets with their tier's base price.
SELECT t.id AS ticket_id, t.session_id, t.price_tier_id, pt.base_price
FROM tickets t JOIN price_tiers pt ON pt.id = t.price_tier_id
WHERE t.is_sold = false
