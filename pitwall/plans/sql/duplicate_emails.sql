-- Groups of users whose emails are equal ignoring case, spaces kept.
SELECT lower(email) AS email_key, count(*) AS users, list_sort(list(id)) AS ids
FROM users GROUP BY lower(email) HAVING count(*) >= 2
