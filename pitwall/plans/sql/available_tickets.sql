-- Unsold tickets of sessions with status exactly 'Scheduled'.
SELECT t.id, t.session_id, t.section, t.seat_row, t.seat, t.price_tier_id
FROM tickets t
WHERE t.is_sold = false AND t.session_id IN (SELECT id FROM race_sessions WHERE status = 'Scheduled')
