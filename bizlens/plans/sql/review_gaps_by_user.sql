-- Each timed review with its position in the user's history and the gap in days.
WITH r AS (
  SELECT * FROM (
    SELECT DISTINCT review_id, user_id,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM review) WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT user_id, review_id, ts,
       CAST(row_number() OVER w AS INTEGER) AS review_number,
       lag(review_id) OVER w AS prev_review_id,
       epoch(ts - lag(ts) OVER w) / 86400.0 AS gap_days
FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts, review_id)
