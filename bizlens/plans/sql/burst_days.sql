-- Business days with far more reviews than the business's usual active day.
WITH r AS (
  SELECT DISTINCT review_id, business_id,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
  FROM review),
d AS (SELECT business_id, day, count(*) AS reviews FROM r WHERE day IS NOT NULL GROUP BY 1, 2),
s AS (SELECT business_id, avg(reviews) AS mean_daily, stddev_pop(reviews) AS sd_daily FROM d GROUP BY 1)
SELECT d.business_id, d.day, d.reviews, s.mean_daily, s.sd_daily
FROM d JOIN s USING (business_id)
WHERE d.reviews >= 5 AND d.reviews > s.mean_daily + 3 * s.sd_daily
