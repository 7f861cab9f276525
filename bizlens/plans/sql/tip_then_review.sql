-- Per timed review: the author's latest tip at the same business at or before it.
WITH r AS (
  SELECT * FROM (
    SELECT DISTINCT review_id, user_id, business_id,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM review) WHERE ts IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL),
t AS (
  SELECT * FROM (
    SELECT user_id, business_id,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM (SELECT DISTINCT * FROM tip)) WHERE ts IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL)
SELECT r.review_id, r.user_id, r.business_id, r.ts AS review_ts, max(t.ts) AS last_tip_ts,
       count(t.ts) AS tips_before, epoch(r.ts - max(t.ts)) / 3600.0 AS hours_between
FROM r LEFT JOIN t ON r.user_id = t.user_id AND r.business_id = t.business_id AND t.ts <= r.ts
GROUP BY r.review_id, r.user_id, r.business_id, r.ts
