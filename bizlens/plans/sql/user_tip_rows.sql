-- Rows of users LEFT JOIN tip, counted per users.user_id (NULL id counts 0).
WITH u AS ({typed_users}), t AS ({typed_tip})
SELECT count(u.user_id) AS user_count
FROM u LEFT JOIN t ON u.user_id = t.user_id
GROUP BY u.user_id
