-- Fans of two tracks, found by joining the fans with themselves.
WITH fans AS (
  SELECT DISTINCT o.user_id, g.track_id
  FROM ticket_orders o
  JOIN users u ON u.id = o.user_id
  JOIN order_items i ON i.order_id = o.id
  JOIN tickets t ON t.id = i.ticket_id
  JOIN race_sessions s ON s.id = t.session_id
  JOIN grand_prix g ON g.id = s.grand_prix_id
  JOIN tracks r ON r.id = g.track_id
  WHERE o.status = 'PAID'
), each AS (SELECT track_id, count(*) AS fans FROM fans GROUP BY 1),
both_tracks AS (
  SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS fans_both
  FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.track_id < b.track_id GROUP BY 1, 2
)
SELECT track_a, track_b, a.fans AS fans_a, b.fans AS fans_b, fans_both,
       CAST(fans_both AS DOUBLE) * (SELECT count(DISTINCT user_id) FROM fans) / (a.fans * b.fans) AS lift
FROM both_tracks JOIN each a ON a.track_id = track_a JOIN each b ON b.track_id = track_b
