-- Per user, the mean difference between the user's stars and each reviewed business's mean stars.
WITH r AS (
  SELECT review_id, any_value(user_id) AS user_id, any_value(business_id) AS business_id, any_value(stars) AS stars
  FROM review GROUP BY review_id
), counted AS (
  SELECT *, avg(stars) OVER (PARTITION BY business_id) AS mean_stars FROM r WHERE stars IS NOT NULL
), per_user AS (
  SELECT user_id, count(*) AS reviews, avg(stars) AS avg_stars, avg(mean_stars) AS expected_stars
  FROM counted GROUP BY user_id
)
SELECT user_id, reviews, avg_stars, expected_stars,
       CASE WHEN abs(avg_stars - expected_stars) < 1e-9 THEN 0.0 ELSE avg_stars - expected_stars END AS bias
FROM per_user WHERE user_id IS NOT NULL
