-- Each timed review with the author's friends who reviewed the business before it.
WITH l AS ({_friend_lists}),
e AS (SELECT src AS u, dst AS f FROM l UNION SELECT dst, src FROM l),
r AS (
  SELECT * FROM (
    SELECT DISTINCT review_id, user_id, business_id, stars,
      CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN TRY_STRPTIME(date, '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN TRY_STRPTIME(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts
    FROM review) WHERE ts IS NOT NULL),
told AS (SELECT e.u, r.* FROM e JOIN r ON r.user_id = e.f)
SELECT r.review_id, r.user_id, r.business_id, r.ts, r.stars, count(DISTINCT told.user_id) AS friends_before, avg(told.stars) AS friend_avg_stars
FROM r LEFT JOIN told ON told.u = r.user_id AND told.business_id = r.business_id AND told.ts < r.ts
GROUP BY r.review_id, r.user_id, r.business_id, r.ts, r.stars
