-- Per business: the review time that best parts its reviews into two levels of stars.
WITH r AS (
  SELECT * FROM (
    SELECT DISTINCT review_id, business_id, CAST(stars AS DECIMAL(20, 15)) AS stars,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM review WHERE stars BETWEEN 1 AND 5)
  WHERE ts IS NOT NULL),
t AS (
  SELECT business_id, ts AS turned_at,
         count(*) OVER earlier AS reviews_before, count(*) OVER later AS reviews_after,
         CAST(sum(stars) OVER earlier AS DOUBLE) / count(*) OVER earlier AS stars_before,
         CAST(sum(stars) OVER later AS DOUBLE) / count(*) OVER later AS stars_after
  FROM r
  WINDOW earlier AS (PARTITION BY business_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING),
         later AS (PARTITION BY business_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
s AS (
  SELECT *, round((stars_after - stars_before) * (stars_after - stars_before)
                  * (reviews_before * reviews_after / (reviews_before + reviews_after)), 6) AS strength
  FROM t WHERE reviews_before >= 10 AND reviews_after >= 10)
SELECT DISTINCT ON (business_id) * FROM s ORDER BY business_id, strength DESC, turned_at
