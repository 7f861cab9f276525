-- The twenty most recent reviews, ties by review_id.
WITH r AS (
  SELECT * FROM (
    SELECT DISTINCT review_id, business_id, stars, text,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM review) WHERE ts IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, review_id) AS INTEGER) AS rank, review_id, business_id, stars, ts, text
FROM r ORDER BY ts DESC, review_id LIMIT 20
