-- Reviews per year and month of their day (NULL when the date has none).
WITH r AS (
  SELECT DISTINCT review_id,
         CASE WHEN regexp_matches(substr(date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
  FROM review)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*) AS rows FROM r GROUP BY 1, 2
