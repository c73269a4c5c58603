-- Each (board, member) with the score of its latest set call.
SELECT board, member, arg_max_null(score, seq) AS score FROM app_requests
WHERE kind = 'set_score' AND board IS NOT NULL AND member IS NOT NULL AND score IS NOT NULL
GROUP BY 1, 2
