-- Tracks whose name shares at least 30% of its trigrams with a search term (every distinct name as a term).
WITH texts AS (
  SELECT DISTINCT name AS text FROM tracks WHERE name IS NOT NULL
), words AS (
  SELECT text, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS w FROM texts
), grams AS (
  SELECT DISTINCT text, substr('  ' || w || ' ', i, 3) AS g
  FROM words, range(1, length(w) + 2) AS r(i)
), sizes AS (
  SELECT text, count(*) AS n FROM grams GROUP BY text
), shared AS (
  SELECT a.text AS term, b.text AS name, count(*) AS k
  FROM grams a JOIN grams b ON a.g = b.g GROUP BY a.text, b.text
)
SELECT s.term, t.id AS track_id, s.k / (sa.n + sb.n - s.k) AS similarity
FROM shared s
JOIN sizes sa ON sa.text = s.term
JOIN sizes sb ON sb.text = s.name
JOIN tracks t ON t.name = s.name
WHERE s.k / (sa.n + sb.n - s.k) >= 0.3
