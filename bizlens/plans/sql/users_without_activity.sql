-- Users who wrote neither a review nor a tip.
SELECT DISTINCT ON (user_id) user_id, name FROM users u
WHERE NOT EXISTS (SELECT 1 FROM review r WHERE r.user_id = u.user_id)
  AND NOT EXISTS (SELECT 1 FROM tip t WHERE t.user_id = u.user_id)
