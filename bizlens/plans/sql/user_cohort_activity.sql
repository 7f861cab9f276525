-- Users of each joining-year cohort who reviewed in each year.
WITH u AS (SELECT user_id, year(day) AS cohort_year FROM (
             SELECT DISTINCT ON (user_id) user_id,
               CASE WHEN regexp_matches(substr(member_since, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(member_since, 1, 10) AS DATE) END AS day
             FROM users) WHERE day IS NOT NULL),
s AS (SELECT cohort_year, count(*) AS cohort_size FROM u GROUP BY 1),
a AS (SELECT DISTINCT user_id, year(day) AS activity_year FROM (
        SELECT user_id, CASE WHEN regexp_matches(substr(date, 1, 10), '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day
        FROM review) WHERE day IS NOT NULL AND user_id IS NOT NULL)
SELECT CAST(u.cohort_year AS INTEGER) AS cohort_year, CAST(a.activity_year AS INTEGER) AS activity_year,
       s.cohort_size, count(*) AS active_users
FROM a JOIN u ON a.user_id = u.user_id JOIN s ON u.cohort_year = s.cohort_year
GROUP BY 1, 2, 3
