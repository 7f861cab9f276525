-- All users tied for the highest declared review count.
SELECT DISTINCT user_id, name, review_count FROM users
WHERE review_count = (SELECT max(review_count) FROM users)
