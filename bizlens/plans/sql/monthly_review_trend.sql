-- Reviews and mean stars per business and month, with a running total.
WITH r AS (
  SELECT DISTINCT review_id, business_id, stars,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
  FROM review),
m AS (SELECT business_id, strftime(day, '%Y-%m') AS month, count(*) AS reviews, avg(stars) AS avg_stars
      FROM r WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT business_id, month, reviews, avg_stars,
       CAST(sum(reviews) OVER (PARTITION BY business_id ORDER BY month) AS BIGINT) AS cumulative_reviews
FROM m
