-- Per distinct timed tip: the business's next review at or after it, and the hours until then.
WITH r AS (
  SELECT * FROM (
    SELECT DISTINCT review_id, business_id,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM review) WHERE ts IS NOT NULL AND business_id IS NOT NULL),
t AS (
  SELECT DISTINCT business_id, user_id, ts, text FROM (
    SELECT business_id, user_id, text,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM tip) WHERE ts IS NOT NULL AND business_id IS NOT NULL)
SELECT t.business_id, t.user_id, t.ts AS tip_ts, t.text, min(r.ts) AS next_review_ts,
       epoch(min(r.ts) - t.ts) / 3600.0 AS hours_until_review
FROM t LEFT JOIN r ON r.business_id = t.business_id AND r.ts >= t.ts
GROUP BY t.business_id, t.user_id, t.ts, t.text
