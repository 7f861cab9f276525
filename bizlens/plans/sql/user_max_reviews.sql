-- Largest declared review count per user id.
WITH u AS ({typed_users})
SELECT max(review_count) AS max_reviews, user_id FROM u GROUP BY user_id
