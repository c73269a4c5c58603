-- Each (board, member) with the sum of its increments.
SELECT board, member, sum(score) AS score FROM app_requests
WHERE kind = 'add_score' AND board IS NOT NULL AND member IS NOT NULL AND score IS NOT NULL
GROUP BY 1, 2
