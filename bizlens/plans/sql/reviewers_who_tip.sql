-- User ids in both review and tip, with distinct reviews and distinct tips.
SELECT r.user_id, r.reviews, t.tips
FROM (SELECT user_id, count(DISTINCT review_id) AS reviews FROM review WHERE user_id IS NOT NULL GROUP BY 1) r
JOIN (SELECT user_id, count(*) AS tips FROM (SELECT DISTINCT * FROM tip) WHERE user_id IS NOT NULL GROUP BY 1) t
  ON r.user_id = t.user_id
