-- Per known business: reviews, reviewers, mean stars, first and last review day.
WITH r AS (
  SELECT DISTINCT review_id, business_id, user_id, stars,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
  FROM review)
SELECT b.business_id, count(r.review_id) AS reviews, count(DISTINCT r.user_id) AS reviewers,
       avg(r.stars) AS avg_stars, min(r.day) AS first_day, max(r.day) AS last_day
FROM (SELECT DISTINCT business_id FROM business) b LEFT JOIN r ON b.business_id = r.business_id
GROUP BY b.business_id
