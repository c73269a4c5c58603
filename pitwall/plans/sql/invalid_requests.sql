-- Calls missing an argument their kind needs, or of an unknown kind.
SELECT seq, kind, 'unknown_kind' AS rule FROM app_requests
WHERE kind IS NULL OR kind NOT IN ('record_result', 'sell_ticket', 'cancel_order', 'set_score', 'add_score', 'drop_board')
UNION ALL SELECT seq, kind, 'missing:session_id' FROM app_requests WHERE kind = 'record_result' AND session_id IS NULL
UNION ALL SELECT seq, kind, 'missing:driver_id' FROM app_requests WHERE kind = 'record_result' AND driver_id IS NULL
UNION ALL SELECT seq, kind, 'missing:ticket_id' FROM app_requests WHERE kind = 'sell_ticket' AND ticket_id IS NULL
UNION ALL SELECT seq, kind, 'missing:user_id' FROM app_requests WHERE kind = 'sell_ticket' AND user_id IS NULL
UNION ALL SELECT seq, kind, 'missing:order_id' FROM app_requests WHERE kind = 'cancel_order' AND order_id IS NULL
UNION ALL SELECT seq, kind, 'missing:board' FROM app_requests WHERE kind IN ('set_score', 'add_score', 'drop_board') AND board IS NULL
UNION ALL SELECT seq, kind, 'missing:member' FROM app_requests WHERE kind IN ('set_score', 'add_score') AND member IS NULL
UNION ALL SELECT seq, kind, 'missing:score' FROM app_requests WHERE kind IN ('set_score', 'add_score') AND score IS NULL
