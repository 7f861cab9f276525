-- Users with at least five five-star reviews for at least three businesses on one day.
WITH r AS (
  SELECT DISTINCT review_id, user_id, business_id, stars,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
  FROM review)
SELECT user_id, day, count(*) AS five_star_reviews, count(DISTINCT business_id) AS businesses
FROM r WHERE day IS NOT NULL AND user_id IS NOT NULL AND stars = 5.0
GROUP BY user_id, day HAVING count(*) >= 5 AND count(DISTINCT business_id) >= 3
