-- Reviews per whole star level per business.
SELECT business_id,
       count(*) FILTER (WHERE stars = 1.0) AS stars_1, count(*) FILTER (WHERE stars = 2.0) AS stars_2,
       count(*) FILTER (WHERE stars = 3.0) AS stars_3, count(*) FILTER (WHERE stars = 4.0) AS stars_4,
       count(*) FILTER (WHERE stars = 5.0) AS stars_5,
       count(*) FILTER (WHERE stars IS NULL OR stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS stars_other
FROM (SELECT DISTINCT review_id, business_id, stars FROM review)
GROUP BY business_id
