-- Users per first name (case and trailing spaces ignored) with the earliest creation time.
SELECT min(u.first_name) AS first_name, to_timestamp(min(u.created_at)) AS time, count(u.username) AS n
FROM ci_users AS u
GROUP BY lower(rtrim(u.first_name))
