-- Known users with at least one tip, and their tip count.
SELECT u.user_id, u.name, t.tip_count
FROM (SELECT user_id, any_value(name) AS name FROM users GROUP BY user_id) u
JOIN (SELECT user_id, count(*) AS tip_count FROM tip GROUP BY user_id) t ON u.user_id = t.user_id
