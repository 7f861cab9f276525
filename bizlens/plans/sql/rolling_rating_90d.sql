-- Per timed review: its business's review count and mean stars over the last 90 days.
WITH r AS (
  SELECT * FROM (
    SELECT DISTINCT review_id, business_id, stars,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM review)
  WHERE ts IS NOT NULL AND stars IS NOT NULL)
SELECT a.review_id, a.business_id, a.ts, count(*) AS window_reviews, avg(b.stars) AS window_avg_stars
FROM r a JOIN r b ON a.business_id = b.business_id AND b.ts <= a.ts AND b.ts >= a.ts - INTERVAL 90 DAY
GROUP BY a.review_id, a.business_id, a.ts
