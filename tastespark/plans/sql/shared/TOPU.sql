-- The 25 most active users, ties by smaller id.
SELECT user_id FROM (SELECT user_id, count(*) AS n FROM R GROUP BY user_id ORDER BY n DESC, user_id LIMIT 25)
