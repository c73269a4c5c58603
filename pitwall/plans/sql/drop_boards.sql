-- Boards that still hold members after the replay, with member counts.
WITH final AS (
WITH calls AS (
  SELECT seq, kind, board, member, score FROM app_requests
  WHERE kind IN ('set_score', 'add_score') AND board IS NOT NULL AND member IS NOT NULL AND score IS NOT NULL
), drops AS (
  SELECT board, max(seq) AS drop_seq FROM app_requests WHERE kind = 'drop_board' AND board IS NOT NULL GROUP BY 1
), live AS (
  SELECT c.* FROM calls c LEFT JOIN drops d ON d.board = c.board WHERE d.drop_seq IS NULL OR c.seq > d.drop_seq
), last_set AS (
  SELECT board, member, max(seq) FILTER (WHERE kind = 'set_score') AS set_seq FROM live GROUP BY 1, 2
)
SELECT l.board, l.member,
       coalesce(max(CASE WHEN l.kind = 'set_score' AND l.seq = s.set_seq THEN l.score END), 0)
       + coalesce(sum(CASE WHEN l.kind = 'add_score' AND (s.set_seq IS NULL OR l.seq > s.set_seq) THEN l.score END), 0) AS score
FROM live l JOIN last_set s ON s.board = l.board AND s.member = l.member
GROUP BY 1, 2
)
SELECT board, count(*) AS members FROM final GROUP BY board
